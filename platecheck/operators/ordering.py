"""Per-group ordered operations that stay bounded when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last_key(*cols: str) -> list[Column]:
    """Sort-key columns that order ``cols`` ascending with NULLs last, also
    inside a struct (where Spark would put NULLs first)."""
    out: list[Column] = []
    for c in cols:
        out.extend([F.col(c).isNull(), F.col(c)])
    return out


def with_next_value(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    chunk: Column,
    out_col: str = "next_value",
) -> DataFrame:
    """Add ``out_col`` = ``value`` of the following row of the same ``group``
    in ascending ``order`` (NULLs last); NULL for the group's last row.

    ``order`` must be a total order within the group, and ``chunk`` a
    function of the leading order column (e.g. its month) that never
    decreases along it.  Rows are windowed per (group, chunk), so a group
    with a large share of all rows is spread over many tasks; the last row
    of each chunk takes the first value of the group's next non-empty chunk
    from a small table with one row per (group, chunk).
    """
    keys = asc_nulls_last_key(*order)
    keyed = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(*keys)
    keyed = keyed.withColumn("_next", F.lead(F.col(value)).over(in_chunk)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(in_chunk).isNull()
    )
    heads = keyed.groupBy(group, "_chunk").agg(
        F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], F.col(value).alias("_v")))
        .getField("_v")
        .alias("_head")
    )
    following = Window.partitionBy(group).orderBy("_chunk")
    heads = heads.select(group, "_chunk", F.lead("_head").over(following).alias("_next_head"))
    joined = keyed.join(heads, [group, "_chunk"], "left")
    nxt = F.when(F.col("_is_last"), F.col("_next_head")).otherwise(F.col("_next"))
    return joined.withColumn(out_col, nxt).drop("_chunk", "_next", "_is_last", "_next_head")


def latest_by(df: DataFrame, group: str, order: list[str], cols: list[str], nulls_last: list[str]) -> DataFrame:
    """One row per ``group``: ``cols`` of the row that sorts last in
    ascending ``order``, where the columns in ``nulls_last`` put NULLs last.

    A ``max`` over a struct led by the order keys, so it aggregates
    partially before the shuffle.
    """
    keys: list[Column] = []
    for c in order:
        keys.extend([F.col(c).isNull(), F.col(c)] if c in nulls_last else [F.col(c)])
    picked = F.max(
        F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c).alias(c) for c in cols])
    ).alias("_pick")
    return df.groupBy(group).agg(picked).select(group, *[F.col(f"_pick.{c}").alias(c) for c in cols])
