"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_k: int = 14) -> DataFrame:
    """(key, distinct estimate as double, exact row count) per key.

    DataSketches HLL sketches are built per task and merged, so memory per
    group is bounded by ``2^lg_k`` registers whatever the data.  Small
    groups are counted exactly (the sketch keeps a list of hash coupons
    until it fills), and large ones have a relative standard error of about
    ``1.04 / sqrt(2^lg_k)`` (0.8% at the default).
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("distinct_estimate"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def approx_quantiles(value: Column, probs: list[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles that occur in the data (relative rank
    error about 1 / ``accuracy``), merged from per-task sketches."""
    return F.percentile_approx(value, probs, accuracy)


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Values whose estimated frequency is at least ``support`` of all rows.

    One aggregation with a frequent-items sketch of at most ``counters``
    values, built per task and merged; estimates are off by a few
    ``rows / counters`` at most.  NULLs count as rows but aren't reported.
    Returns (value, estimate as double, rows).
    """
    most = int(1 / support) + 1
    text = F.col(col).cast("string")
    top = df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.call_function("approx_top_k", text, F.lit(most), F.lit(counters)).alias("top"),
    )
    return top.select("rows", F.explode("top").alias("t")).select(
        F.col("t.item").alias("value"), F.col("t.count").cast("double").alias("estimate"), "rows"
    ).where(F.col("value").isNotNull() & (F.col("estimate") >= F.col("rows") * F.lit(support)))
