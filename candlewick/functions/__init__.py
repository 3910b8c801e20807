"""Column expressions shared by the operators (all JVM-side built-ins)."""

from candlewick.functions.numeric import (
    finite_or_null,
    log_ratio,
    parse_decimal,
    sigmoid,
    simple_return,
    softplus,
)
from candlewick.functions.text import clean_line, unquote
from candlewick.functions.timeparse import parse_utc_millis

__all__ = [
    "clean_line",
    "finite_or_null",
    "log_ratio",
    "parse_decimal",
    "parse_utc_millis",
    "sigmoid",
    "simple_return",
    "softplus",
    "unquote",
]
