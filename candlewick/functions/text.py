"""Text clean-up for exported CSV lines (plain string functions, no regex)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(text) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    text = _col(text)
    no_bom = F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text)))
    no_bom = no_bom.otherwise(text)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)
                  ).otherwise(no_bom)


def unquote(value) -> Column:
    """Strip one pair of surrounding double quotes, if present."""
    v = _col(value)
    quoted = (F.length(v) >= 2) & v.startswith('"') & v.endswith('"')
    return F.when(quoted, v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)
