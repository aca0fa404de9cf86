"""Jobs that build and account for the warehouse tables of the latest pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators import cleaning, model, quality, structure
from platecheck.operators.quarantine import rejected, route
from platecheck.operators.quality import one_row, require_ok
from platecheck.plans.analytics import grades_by_borough_of
from platecheck.plans.pipeline import PullRows
from platecheck.schemas import INSPECTION_KEY, ROW_ID


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of exact copies in the latest pull: the first
    ``_row_id`` of the group and the number of copies."""
    return structure.dedup_exact_rows(PullRows.latest(spark, data_dir).structured, ROW_ID, keep=[])


def route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept (NULL) or the first reject reason for each deduplicated row."""
    p = PullRows.latest(spark, data_dir)
    return p.routed.select(ROW_ID, "reject_reason")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: rejected rows with reason and JSON copy."""
    return PullRows.latest(spark, data_dir).quarantine()


def build_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant dimension built from the latest pull."""
    return PullRows.latest(spark, data_dir).dim_restaurant()


def build_fct_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspection fact built from the latest pull."""
    return PullRows.latest(spark, data_dir).fct_inspection()


def build_fct_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violation fact built from the latest pull."""
    return PullRows.latest(spark, data_dir).fct_violation()


def pull_grades_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades by borough of the newest pull before it is published: the
    dirty feed deduplicated, cleaned, routed and modelled, then the A, B and
    C counts per current borough.  Lets a refresh be previewed end to end."""
    p = PullRows.latest(spark, data_dir)
    kept_rows = p.kept
    return grades_by_borough_of(model.first_inspection_rows(kept_rows), model.build_dim_restaurant(kept_rows))


def reconciliation(pull_rows: PullRows) -> DataFrame:
    """One row: raw rows counted directly, duplicates, quarantined, kept, ok.

    Groups of copies are counted before cleaning and routing, so a row lost
    by either shows.
    """
    raw = one_row(
        pull_rows.raw.agg(F.count(F.lit(1)).alias("raw_rows")), pull_rows.deduplicated.agg(F.count(F.lit(1)).alias("_groups"))
    )
    routed = pull_rows.routed.agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("reject_reason").isNull()).alias("kept"),
    )
    both = one_row(raw, routed)
    duplicates = F.col("raw_rows") - F.col("_groups")
    return both.select(
        F.col("raw_rows").cast("long"),
        duplicates.cast("long").alias("duplicates"),
        F.col("quarantined").cast("long"),
        F.col("kept").cast("long"),
        (F.col("kept") + F.col("quarantined") + duplicates == F.col("raw_rows")).alias("ok"),
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str, enforce: bool = True) -> DataFrame:
    """Every raw row of the latest pull is kept, quarantined or a duplicate;
    raises :class:`GateError` when the counts do not add up."""
    report = reconciliation(PullRows.latest(spark, data_dir))
    return require_ok(spark, report, "row reconciliation") if enforce else report


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per reason, most frequent first."""
    p = PullRows.latest(spark, data_dir)
    values = cleaning.clean_values(p.deduplicated)
    counts = rejected(route(values)).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("reject_reason").asc())


def violation_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with neither violation code nor description, with a
    code only and with a description only."""
    rows = cleaning.clean_values(PullRows.latest(spark, data_dir).deduplicated)
    code = F.col("violation_code").isNotNull()
    desc = F.col("violation_description").isNotNull()
    return rows.agg(
        F.count_if(~code & ~desc).cast("long").alias("no_violation"),
        F.count_if(code & ~desc).cast("long").alias("code_only"),
        F.count_if(~code & desc).cast("long").alias("description_only"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of one refresh of the latest pull, one row per metric.

    The deduplicated, routed rows are read once: they are counted per
    inspection, and the inspections' counts are summed.
    """
    kept = F.col("reject_reason").isNull()
    totals = ["raw_rows", "null_raw_camis", "camis_missing", "null_inspection_dates", "quarantine_rows"]
    counters = {name: c for name, c in quality.run_counters().items() if name in totals}
    each = model.with_inspection_day(PullRows.latest(spark, data_dir).audited).groupBy(kept.alias("kept"), *INSPECTION_KEY).agg(
        *[c.alias(name) for name, c in counters.items()],
        F.count_if(F.col("violation_code").isNotNull()).alias("violations"),
        F.min_by("is_uninspected", ROW_ID).alias("uninspected"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    values = {
        "raw_rows": total("raw_rows"),
        "null_raw_camis": total("null_raw_camis"),
        "invalid_camis": total("camis_missing"),
        "null_inspection_dates": total("null_inspection_dates"),
        "uninspected_inspections": F.count_if(F.col("kept") & F.col("uninspected")),
        "dim_restaurant_rows": F.count_distinct(F.when(F.col("kept"), F.col("camis"))),
        "fct_inspection_rows": F.count_if(F.col("kept")),
        "fct_violation_rows": F.coalesce(F.sum(F.when(F.col("kept"), F.col("violations"))), F.lit(0)),
        "quarantine_rows": total("quarantine_rows"),
    }
    return each.agg(*[c.cast("long").alias(name) for name, c in values.items()]).unpivot([], list(values), "metric", "value")
