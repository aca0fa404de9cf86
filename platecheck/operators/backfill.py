"""Fill missing values from the first non-null value of the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of a key's rows that need a value, and of its other rows.
SPREAD, REST = 8, 1024


def first_non_null_by_group(df: DataFrame, key: list[str], order_col: str, cols: list[str]) -> DataFrame:
    """One row per non-null ``key``: for each column, the value of the row
    with the least ``order_col`` among rows where that column is not NULL.

    ``min`` over a struct that leads with ``order_col`` picks the first row;
    ``when`` turns rows without a value into NULLs, which ``min`` skips.  It
    is a plain aggregation, so partial aggregates are built before the
    shuffle and a hot key costs one row per input task.
    """
    firsts = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(c).alias("v"))))
        .getField("v")
        .alias(f"_first_{c}")
        for c in cols
    ]
    return df.dropna(subset=key).groupBy(*key).agg(*firsts)


def backfill_from_group(
    df: DataFrame, key: list[str], order_col: str, cols: list[str], donors_from: DataFrame | None = None
) -> DataFrame:
    """Fill NULLs in ``cols`` with the group's first non-null value.

    Groups are rows with equal, non-null ``key``; the donor is the row with
    the least ``order_col``, earlier or later than the filled row.  Existing
    values stay, and rows whose key is NULL are never filled.

    The donors table has one row per key.  It is repeated ``SPREAD`` times, and
    the rows of a key that need a value are dealt over the repeats; all other
    rows get a part of their own that has no donor.  So a key with a large
    share of the rows is never joined in one task.  The table grows with the
    number of groups, so both sides are shuffled and it is never broadcast.

    ``donors_from`` may name a cheaper frame with the same first values per
    key - for example the raw rows before exact copies were collapsed, which
    holds the same first value per key (a copy's representative carries the
    same values and the least ``order_col`` of its copies) and needs only the
    key, order and filled columns.
    """
    donors = first_non_null_by_group(df if donors_from is None else donors_from, key, order_col, cols)
    place = F.xxhash64(order_col)
    needy = F.coalesce(*[F.when(F.col(c).isNull(), True) for c in cols], F.lit(False))
    part = F.when(needy, F.pmod(place, F.lit(SPREAD))).otherwise(-1 - F.pmod(place, F.lit(REST)))
    dealt = donors.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>")))
    joined = df.withColumn("_part", part).join(dealt.hint("shuffle_hash"), on=[*key, "_part"], how="left").drop("_part")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_first_{c}")) for c in cols})
    return filled.drop(*[f"_first_{c}" for c in cols]).select(*df.columns)
