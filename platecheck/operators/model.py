"""The star schema: restaurant dimension, inspection and violation facts.

Every "pick one row per key" rule is an aggregation of a struct whose first
fields are the ordering, so the choice is made by partial aggregation before
the shuffle (a restaurant with a huge share of rows costs one partial row
per input task) instead of sorting whole key groups in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.operators.sequence import number_rows
from platecheck.schemas import DIM_RESTAURANT_ATTRS, INSPECTION_KEY, ROW_ID


def with_inspection_day(df: DataFrame) -> DataFrame:
    """Truncate the inspection date to a day, as the warehouse stores it."""
    return df.withColumn("inspection_date", F.to_date("inspection_date"))


def build_dim_restaurant(kept_rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per restaurant (and values of ``within``), taken whole from its latest kept row.

    Latest = greatest inspection day (NULL ranks oldest), ties to the greatest
    ``_row_id``.  NULLs on that row stay NULL.  Coordinates are rounded half
    up to six decimals.
    """
    ordered = F.struct(
        F.to_date("inspection_date").alias("d"),
        F.col(ROW_ID).alias("r"),
        *[F.col(c) for c in DIM_RESTAURANT_ATTRS],
    )
    latest = kept_rows.groupBy(*within, "camis").agg(F.max(ordered).alias("_latest"))
    return latest.select(
        *within,
        "camis",
        *[F.col(f"_latest.{c}").alias(c) for c in DIM_RESTAURANT_ATTRS if c not in ("latitude", "longitude")],
        F.col("_latest.latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("_latest.longitude").cast("decimal(9,6)").alias("longitude"),
    )


INSPECTION_ATTRS = ["action", "score", "grade", "grade_date", "is_closed", "is_uninspected"]


def first_inspection_rows(kept_rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per inspection key (NULLs equal) and values of ``within``, the one with the least
    ``_row_id``, still carrying that ``_row_id``."""
    day = with_inspection_day(kept_rows)
    first = day.groupBy(*within, *INSPECTION_KEY).agg(
        F.min(F.struct(F.col(ROW_ID).alias("r"), *[F.col(c) for c in INSPECTION_ATTRS])).alias("_first")
    )
    return first.select(
        F.col("_first.r").alias(ROW_ID),
        *within,
        *INSPECTION_KEY,
        "_first.action",
        F.col("_first.score").cast("decimal(5,1)").alias("score"),
        "_first.grade",
        F.to_date("_first.grade_date").alias("grade_date"),
        "_first.is_closed",
        "_first.is_uninspected",
    )


def build_fct_inspection(kept_rows: DataFrame, bounds: tuple[int, ...] | None) -> DataFrame:
    """The inspection fact, ``inspection_id`` numbering keys by first row."""
    first = first_inspection_rows(kept_rows)
    numbered = number_rows(first, ROW_ID, "inspection_id", bounds)
    return numbered.select(
        "inspection_id", *INSPECTION_KEY, "action", "score", "grade", "grade_date", "is_closed", "is_uninspected"
    )


def build_fct_violation(kept_rows: DataFrame, bounds: tuple[int, ...] | None) -> DataFrame:
    """One row per kept row with a violation code (no dedup), numbered by
    source order."""
    rows = with_inspection_day(kept_rows).where(F.col("violation_code").isNotNull())
    shaped = rows.select(
        F.col(ROW_ID).alias("source_row_id"),
        *INSPECTION_KEY,
        "violation_code",
        "violation_description",
        "critical_flag",
        "is_critical",
    )
    numbered = number_rows(shaped, "source_row_id", "violation_id", bounds)
    return numbered.select(
        "violation_id",
        "source_row_id",
        *INSPECTION_KEY,
        "violation_code",
        "violation_description",
        "critical_flag",
        "is_critical",
    )
