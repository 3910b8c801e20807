"""Strict parsing of the vendor's ISO 8601 UTC times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor time format: 2024-01-02T23:59:59.999Z (always milliseconds, always Z).
ISO_MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def parse_utc_millis(text) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS.sssZ`` to a timestamp.

    Anything else, including impossible dates such as 30 February, is NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(text, F.lit(ISO_MILLIS_FORMAT))
    return F.when(text.rlike(ISO_MILLIS_PATTERN), parsed)
