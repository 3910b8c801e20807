"""Null-safe numeric expressions.

Spark's ANSI mode raises on ``x / 0`` and ``try_cast`` lets ``inf``/``NaN``
through, so every ratio goes through ``try_divide`` and every parsed or
derived value through :func:`finite_or_null`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NULL for NaN and +-infinity, the value otherwise."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None)).otherwise(c)


def parse_decimal(text) -> Column:
    """Parse text as a finite double; malformed text, NaN and overflow give NULL."""
    text = _col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(value)).cast("double")


def _positive_finite_ratio(a, b) -> Column:
    ratio = F.try_divide(_col(a), _col(b))
    return F.when((ratio > 0) & (ratio < F.lit(_INF)), ratio)


def log_ratio(a, b) -> Column:
    """ln(a / b), NULL unless the ratio is a positive finite number."""
    return F.ln(_positive_finite_ratio(a, b))


def simple_return(a, b) -> Column:
    """a / b - 1, NULL unless the ratio is a positive finite number."""
    return _positive_finite_ratio(a, b) - F.lit(1.0)


def sigmoid(z) -> Column:
    """Logistic function; large negative logits give 0 rather than an error."""
    z = _col(z)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def softplus(z) -> Column:
    """ln(1 + e^z) without overflow: max(z, 0) + ln(1 + e^-|z|)."""
    z = _col(z)
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
