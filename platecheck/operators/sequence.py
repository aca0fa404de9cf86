"""Dense surrogate keys (1..n in the order of a unique column) without a
single-partition sort.

Rows are cut into ranges of the ordering column that hold about as many rows
each, so every numbering task is bounded no matter how the values are spread;
gaps between them, however wide, cost nothing.  Each range is numbered with
``row_number`` in its own task, and a small table of per-range counts gives
each range its starting offset.  The ids depend only on the values, never on
partitioning or task order, so a recomputed task after a lost executor
produces the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_RANGE = 250_000
#: More rows than this many default ranges hold make the ranges larger, not more.
MAX_RANGES = 1000


def value_bounds(df: DataFrame, col: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> tuple[int, ...] | None:
    """Ascending values of an integer column with about ``rows_per_range`` rows
    between neighbours, from its least to its greatest; None for an empty frame.

    Call it on a cheap frame (for example the raw ``_row_id`` column of a
    pull) rather than on the frame being numbered, so the heavy plan is not
    run an extra time; any superset of the values works.
    """
    steps = [i / MAX_RANGES for i in range(MAX_RANGES + 1)]
    row = df.agg(F.count(col).alias("n"), F.percentile_approx(col, steps, 10 * MAX_RANGES).alias("at")).first()
    if not row["n"]:
        return None
    return tuple(sorted({*row["at"][:: max(1, MAX_RANGES * rows_per_range // row["n"])], row["at"][-1]}))


def _range_of(value: Column, cuts: Sequence[int], first: int = 0) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, plus ``first``; found by halving."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(value < F.lit(cuts[half]), _range_of(value, cuts[:half], first)).otherwise(
        _range_of(value, cuts[half + 1 :], first + half + 1)
    )


def number_rows(
    df: DataFrame, order_col: str, id_col: str, bounds: tuple[int, ...] | None, rows_per_range: int | None = None
) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending ``order_col`` (which must be unique).

    ``bounds`` are the ends of the ranges, from :func:`value_bounds` on the
    source rows.  For values without wide gaps, the least and the greatest
    are enough if ``rows_per_range`` says how wide the ranges shall be.
    """
    lo, *cuts, hi = bounds if bounds and len(bounds) > 1 else (0, 0)
    if rows_per_range:
        cuts = sorted({*cuts, *range(lo + rows_per_range, hi + 1, rows_per_range)})
    keyed = df.withColumn("_range", _range_of(F.col(order_col), cuts))
    numbered = keyed.withColumn("_pos", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    if not cuts:
        return numbered.withColumn(id_col, F.col("_pos").cast("long")).drop("_range", "_pos")
    # Counted before the rows are shuffled, so that only counts are sent.
    counts = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the running total runs in one task over that small table.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_range")
    return out.withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("long")).drop("_range", "_pos", "_offset")
