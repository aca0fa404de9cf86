"""Lenient parsers: anything that is not the expected literal becomes NULL.

The session runs with ANSI mode on, so every cast is a ``try_cast`` behind a
regular expression.  The expression guards matter: Spark would otherwise
accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal floats as numbers, and a
bare ``2024`` or ``2024-2-1`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platecheck.functions.text import full_match, strip

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_LITERAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# yyyy-MM-dd, optionally followed by 'T' or one space and HH:mm, with
# optional :ss and fraction.
ISO_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"


def lenient_double(c: Column | str) -> Column:
    """Parse a plain decimal literal (after stripping) as a double."""
    s = strip(c)
    return F.when(full_match(s, DECIMAL_LITERAL), s.try_cast("double"))


def lenient_timestamp(c: Column | str) -> Column:
    """Parse an ISO date or date-time (after stripping) as ``timestamp_ntz``.

    Impossible calendar dates such as 2024-02-30 and out-of-range times give
    NULL because the cast validates them.
    """
    s = strip(c)
    return F.when(full_match(s, ISO_DATETIME), s.try_cast("timestamp_ntz"))
