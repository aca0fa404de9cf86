"""Quality reports over the latest pull and gates over the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platecheck.functions.parse import lenient_timestamp
from platecheck.functions.text import full_match, strip
from platecheck.operators import quality
from platecheck.operators.quality import require_ok
from platecheck.operators.quarantine import as_of_midnight
from platecheck.operators.structure import nested_columns, normalize_column_names
from platecheck.plans.pipeline import PullRows
from platecheck.schemas import CLEANED_COLS, INSPECTION_KEY, LENGTH_LIMITS, VALID_FLAGS, VALID_GRADES
from platecheck.sources.tables import read_table


# ------------------------------------------------------- latest pull reports


def strict_camis_check(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Raw ids of the latest pull: missing, all-digit and other.

    ``ok`` is true only when every id is digits.  With ``enforce`` the check
    raises :class:`~platecheck.operators.quality.GateError` instead of
    returning a failing report.
    """
    raw = PullRows.latest(spark, data_dir).raw
    digits = F.coalesce(full_match(strip(F.col("camis")), "[0-9]+"), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("camis").isNull()).cast("long").alias("null_ids"),
        F.count_if(digits).cast("long").alias("digit_ids"),
    )
    report = counts.select(
        "rows",
        "null_ids",
        "digit_ids",
        (F.col("rows") - F.col("null_ids") - F.col("digit_ids")).alias("other_ids"),
        (F.col("digit_ids") == F.col("rows")).alias("ok"),
    )
    return require_ok(spark, report, "strict id check") if enforce else report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen pass/fail checks over the deduplicated, cleaned rows of the
    latest pull, before quarantine; ``as_of`` is the pull's midnight."""
    p = PullRows.latest(spark, data_dir)
    return quality.quality_checks(p.cleaned, as_of_midnight())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs per cleaned column of the deduplicated latest pull."""
    p = PullRows.latest(spark, data_dir)
    return quality.null_profile(p.cleaned, CLEANED_COLS)


def unparseable_date_samples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent raw values of grade_date and record_date that
    do not parse, per column; ties by value in code-point order."""
    rows = PullRows.latest(spark, data_dir).deduplicated
    cols = ["grade_date", "record_date"]
    long_form = rows.select(*cols).unpivot([], cols, "column_name", "raw_value")
    failing = long_form.where(F.col("raw_value").isNotNull() & lenient_timestamp(F.col("raw_value")).isNull())
    # Counted over deduplicated rows: copies of one raw row count once.
    counted = failing.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("column_name").orderBy(
        F.col("occurrences").desc(), F.col("raw_value").cast("binary").asc()
    )
    top = counted.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return top.select("column_name", "raw_value", F.col("occurrences").cast("long"))


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning rule changed in one run of the latest pull.

    One row per counter (metric, value): nested columns and duplicates
    dropped, ids nulled and missing, names backfilled and still missing,
    boroughs, zips and coordinate pairs nulled, phones missing, uninspected,
    unparseable and future dates, closures, negative scores, grades nulled,
    and secondary dates failing or already missing.  All come from one pass
    over the deduplicated rows.
    """
    p = PullRows.latest(spark, data_dir)
    counters = quality.cleaning_counters()
    both = p.audited.agg(*[c.alias(name) for name, c in counters.items()])
    both = both.withColumn("nested_columns_dropped", F.lit(len(nested_columns(normalize_column_names(p.raw)))).cast("long"))
    return both.unpivot([], both.columns, "metric", "value")


# ------------------------------------------------------- published warehouse


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, f"published_{name}")


def grain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    restaurants = _published(spark, data_dir, "restaurant")
    inspections = _published(spark, data_dir, "inspection")
    return quality.grain_report(restaurants, "published_restaurant", ["camis"]).unionByName(
        quality.grain_report(inspections, "published_inspection", INSPECTION_KEY)
    )


def check_grain_uniqueness(spark: SparkSession, data_dir: str, enforce: bool = True) -> DataFrame:
    """Restaurant ids and inspection keys (NULLs equal) must be unique in
    the published warehouse; raises when either is not."""
    report = grain_checks(spark, data_dir)
    return require_ok(spark, report, "grain uniqueness") if enforce else report


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    restaurants = _published(spark, data_dir, "restaurant")
    return quality.orphan_report(
        _published(spark, data_dir, "inspection"), "published_inspection", restaurants
    ).unionByName(quality.orphan_report(_published(spark, data_dir, "violation"), "published_violation", restaurants))


def check_referential_integrity(spark: SparkSession, data_dir: str, enforce: bool = True) -> DataFrame:
    """Every published fact row must reference a published restaurant."""
    report = referential_checks(spark, data_dir)
    return require_ok(spark, report, "referential integrity") if enforce else report


def column_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    restaurant = _published(spark, data_dir, "restaurant")
    inspection = _published(spark, data_dir, "inspection")
    violation = _published(spark, data_dir, "violation")
    r_checks = {
        **quality.not_null_checks(["camis", "loaded_at"]),
        **quality.length_checks(LENGTH_LIMITS["dim_restaurant"]),
    }
    i_checks = {
        **quality.not_null_checks(["inspection_id", "camis", "is_uninspected", "loaded_at"]),
        **quality.length_checks(LENGTH_LIMITS["fct_inspection"]),
        "score_non_negative": F.coalesce(F.col("score") < 0, F.lit(False)),
        "grade_valid": quality.domain_violation("grade", VALID_GRADES),
    }
    v_checks = {
        **quality.not_null_checks(["violation_id", "camis", "violation_code", "loaded_at"]),
        **quality.length_checks(LENGTH_LIMITS["fct_violation"]),
        "critical_flag_valid": quality.domain_violation("critical_flag", VALID_FLAGS),
    }
    return (
        quality.constraint_report(restaurant, "published_restaurant", r_checks)
        .unionByName(quality.constraint_report(inspection, "published_inspection", i_checks))
        .unionByName(quality.constraint_report(violation, "published_violation", v_checks))
    )


def check_column_constraints(spark: SparkSession, data_dir: str, enforce: bool = True) -> DataFrame:
    """NOT NULL, length and CHECK constraints of the published warehouse,
    counted per table and constraint; raises when any is broken."""
    report = column_constraint_checks(spark, data_dir)
    return require_ok(spark, report, "column constraints") if enforce else report


CHECK_GRAIN_UNIQUENESS_SQL = """
WITH r AS (SELECT camis, count(*) AS n FROM published_restaurant GROUP BY camis),
i AS (SELECT count(*) AS n FROM published_inspection
      GROUP BY camis, inspection_date, inspection_program, inspection_type)
SELECT 'published_restaurant' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows, count(*) FILTER (WHERE n > 1) = 0 AS ok FROM r
UNION ALL
SELECT 'published_inspection', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT),
       CAST(coalesce(sum(n - 1), 0) AS BIGINT), count(*) FILTER (WHERE n > 1) = 0 FROM i
"""

CHECK_REFERENTIAL_INTEGRITY_SQL = """
WITH o AS (
    SELECT 'published_inspection' AS table_name, camis FROM published_inspection f
    WHERE NOT EXISTS (SELECT 1 FROM published_restaurant r WHERE r.camis = f.camis)
    UNION ALL
    SELECT 'published_violation', camis FROM published_violation f
    WHERE NOT EXISTS (SELECT 1 FROM published_restaurant r WHERE r.camis = f.camis)
), t AS (SELECT 'published_inspection' AS table_name UNION ALL SELECT 'published_violation')
SELECT t.table_name, CAST(count(o.table_name) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT o.camis) AS BIGINT) AS orphan_ids, count(o.table_name) = 0 AS ok
FROM t LEFT JOIN o ON o.table_name = t.table_name GROUP BY t.table_name
"""


def _constraint_rows(table: str, checks: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, "
        f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM {table}"
        for name, pred in checks
    )


def _nn(cols: list[str]) -> list[tuple[str, str]]:
    return [(f"{c}_not_null", f"{c} IS NULL") for c in cols]


def _len(limits: dict[str, int]) -> list[tuple[str, str]]:
    return [(f"{c}_length", f"coalesce(length({c}) > {n}, false)") for c, n in limits.items()]


CHECK_COLUMN_CONSTRAINTS_SQL = f"""
WITH c AS (
    {_constraint_rows("published_restaurant", _nn(["camis", "loaded_at"])
                      + _len({"camis": 12, "boro": 20, "building": 50, "zipcode": 5, "phone": 12}))}
    UNION ALL
    {_constraint_rows("published_inspection", _nn(["inspection_id", "camis", "is_uninspected", "loaded_at"])
                      + _len({"camis": 12, "grade": 1})
                      + [("score_non_negative", "coalesce(score < 0, false)"),
                         ("grade_valid", "grade IS NOT NULL AND grade NOT IN ('A', 'B', 'C', 'N', 'P', 'Z')")])}
    UNION ALL
    {_constraint_rows("published_violation", _nn(["violation_id", "camis", "violation_code", "loaded_at"])
                      + _len({"camis": 12, "violation_code": 10, "critical_flag": 20})
                      + [("critical_flag_valid",
                          "critical_flag IS NOT NULL AND critical_flag NOT IN "
                          "('Critical', 'Not Critical', 'Not Applicable')")])}
)
SELECT table_name, constraint_name, violations, violations = 0 AS ok FROM c
"""
