"""Column-level helpers built from Spark's native expressions only."""

from platecheck.functions.parse import lenient_double, lenient_timestamp
from platecheck.functions.rounding import rounded_mean, rounded_ratio
from platecheck.functions.text import (
    WHITESPACE_CLASS,
    digits_only,
    full_match,
    is_blank,
    squish,
    strip,
)

__all__ = [
    "WHITESPACE_CLASS",
    "digits_only",
    "full_match",
    "is_blank",
    "lenient_double",
    "lenient_timestamp",
    "rounded_mean",
    "rounded_ratio",
    "squish",
    "strip",
]
