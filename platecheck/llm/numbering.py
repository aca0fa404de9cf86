"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2 ... within each group, as long.

    A group is dealt by a hash of the ``order`` columns into as many parts as
    the session has shuffle partitions; parts are numbered on their own and
    then shifted by the sizes of the parts before them.  So a group with most
    of the rows is still shared by all tasks, and a recomputed task gives the
    same numbers.  ``df`` is read twice; stage it if it is dear.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(*group, "_part").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    own = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_own", own).join(shifts, [*group, "_part"])
        .withColumn(name, (F.col("_shift") + F.col("_own")).cast("long"))
        .select(*df.columns, name)
    )
