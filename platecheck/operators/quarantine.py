"""Routing cleaned rows into kept and quarantined, and shaping the
quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecheck.operators.sequence import number_rows
from platecheck.schemas import CLEANED_COLS, LOAD_DATE, ROW_ID

REJECT_REASONS = ["invalid_camis", "invalid_inspection_date", "future_inspection_date"]


def as_of_midnight(load_date: Column | str = LOAD_DATE) -> Column:
    """Midnight starting the pull's day, as ``timestamp_ntz``."""
    c = F.col(load_date) if isinstance(load_date, str) else load_date
    return F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd"))


def reject_reason(as_of: Column) -> Column:
    """The first reason that applies, or NULL for a kept row.

    invalid_camis: the cleaned id is NULL; invalid_inspection_date: no date
    and not an uninspected restaurant; future_inspection_date: later than
    ``as_of`` (exactly ``as_of`` is kept).
    """
    date = F.col("inspection_date")
    return (
        F.when(F.col("camis").isNull(), F.lit(REJECT_REASONS[0]))
        .when(date.isNull() & ~F.col("is_uninspected"), F.lit(REJECT_REASONS[1]))
        .when(date > as_of, F.lit(REJECT_REASONS[2]))
    )


def route(df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add ``reject_reason``; ``as_of`` defaults to each row's pull day."""
    return df.withColumn("reject_reason", reject_reason(as_of if as_of is not None else as_of_midnight()))


def kept(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("reject_reason").isNotNull())


def date_text(ts: Column) -> Column:
    """'yyyy-MM-dd', plus ' HH:mm:ss' only when the time is not midnight."""
    day = F.date_format(ts, "yyyy-MM-dd")
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(ts == F.to_timestamp_ntz(F.to_date(ts)), day).otherwise(full)


def record_json(df: DataFrame, cols: list[str] | None = None) -> Column:
    """JSON object of the cleaned values plus the reason; NULLs are written
    as JSON null (never NaN, never dropped)."""
    cols = cols or [c for c in CLEANED_COLS if c in df.columns] + ["reject_reason"]
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def quarantine_records(rejected_rows: DataFrame, bounds: tuple[int, ...] | None) -> DataFrame:
    """One row per rejected row, numbered 1..n by source order.

    ``bounds`` cut the ``_row_id`` values into ranges (see
    :func:`platecheck.operators.sequence.value_bounds`).
    """
    shaped = rejected_rows.select(
        F.col(ROW_ID).alias("source_row_id"),
        F.col("camis"),
        F.col("dba"),
        date_text(F.col("inspection_date")).alias("inspection_date"),
        F.col("reject_reason"),
        record_json(rejected_rows).alias("raw_record"),
    )
    numbered = number_rows(shaped, "source_row_id", "quarantine_id", bounds)
    return numbered.select(
        "quarantine_id", "source_row_id", "camis", "dba", "inspection_date", "reject_reason", "raw_record"
    )
