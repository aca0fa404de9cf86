"""Exact rounding of ratios and means, half away from zero.

Spark's decimal division keeps only six fractional digits and rounds, so
``round(a / b, 1)`` can round twice (12.3499996 -> 12.350000 -> 12.4).  These
helpers round in integer arithmetic instead: for integers ``n`` and ``d > 0``,
``round(n / d, s) = sign(n) * ((2 * |n| * 10^s + d) div (2 * d)) / 10^s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(numer: Column, denom: Column, scale: int = 1, factor: int = 100) -> Column:
    """``round(factor * numer / denom, scale)`` as a double; NULL when denom is 0.

    ``numer`` and ``denom`` must be integer-valued (counts).
    """
    n = numer.cast("decimal(38,0)") * F.lit(factor)
    d = denom.cast("decimal(38,0)")
    return _rounded_quotient(n, d, scale)


def rounded_mean(total_tenths: Column, count: Column, scale: int) -> Column:
    """Mean of values stored with one decimal, rounded to ``scale`` places.

    ``total_tenths`` is the sum of the values times ten (an integer), so the
    mean is ``total_tenths / (10 * count)``.
    """
    n = total_tenths.cast("decimal(38,0)")
    d = count.cast("decimal(38,0)") * F.lit(10)
    return _rounded_quotient(n, d, scale)


def _rounded_quotient(n: Column, d: Column, scale: int) -> Column:
    p = 10**scale
    magnitude = _div(F.abs(n) * F.lit(2 * p) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("double") / F.lit(float(p))
    return F.when(d != 0, value)
