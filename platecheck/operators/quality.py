"""Data-quality gates, reports and profiles.

Each check is an aggregation that returns a small DataFrame.  Counters of
one table are folded into a single ``agg`` (one pass), and report rows come
from ``unpivot`` rather than a driver-side loop.  Gates additionally raise
:class:`GateError` through :func:`require_ok`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.functions.rounding import rounded_ratio
from platecheck.functions.text import full_match, is_blank
from platecheck.operators.quarantine import REJECT_REASONS, as_of_midnight
from platecheck.operators.structure import text_print
from platecheck.schemas import (
    LAT_RANGE,
    LON_RANGE,
    VALID_BOROS,
    VALID_FLAGS,
    VALID_GRADES,
)


class GateError(RuntimeError):
    """A data-quality gate failed; the refresh must not publish."""


def one_row(*frames: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (an equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def one_row_lookup(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast; its size is fixed, so this is safe at
    any scale.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(single_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def require_ok(spark: SparkSession, report: DataFrame, what: str, ok_col: str = "ok") -> DataFrame:
    """Evaluate a small report; raise when any row is not ok, else return it.

    The report is computed once on the cluster and its few rows come back
    as a local DataFrame, so callers do not run the plan a second time.
    """
    rows = report.collect()
    bad = [r.asDict() for r in rows if not r[ok_col]]
    if bad:
        raise GateError(f"{what} failed: {bad}")
    return spark.createDataFrame(rows, report.schema)


def _counts_to_rows(agg: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return agg.unpivot([], names, name_col, value_col)


# ---------------------------------------------------------------- warehouse


def grain_report(table: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """duplicate_keys (key values in more than one row) and excess_rows
    (rows minus distinct keys) for one table; NULLs in keys are equal."""
    per_key = table.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("excess_rows"),
    ).withColumn("ok", F.col("duplicate_keys") == 0)


def orphan_report(fact: DataFrame, table_name: str, dim: DataFrame) -> DataFrame:
    """Fact rows whose camis is in no dimension row (NULL is an orphan).

    Fact rows are first counted per camis (partial aggregation, so a
    restaurant with a huge share of rows is one row per task), then the
    per-restaurant counts are left-anti joined to the dimension's keys.
    """
    keys = dim.select("camis").where(F.col("camis").isNotNull()).distinct()
    per_id = fact.groupBy("camis").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_id.join(keys, "camis", "left_anti")
    return orphans.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count("camis").cast("long").alias("orphan_ids"),
    ).withColumn("ok", F.col("orphan_rows") == 0)


def constraint_report(table: DataFrame, table_name: str, checks: dict[str, Column]) -> DataFrame:
    """(table_name, constraint_name, violations, ok); ``checks`` maps a
    constraint name to a predicate that is true for a violating row."""
    counts = table.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in checks.items()])
    rows = _counts_to_rows(counts, list(checks), "constraint_name", "violations")
    return rows.select(
        F.lit(table_name).alias("table_name"),
        "constraint_name",
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("ok"),
    )


def not_null_checks(cols: list[str]) -> dict[str, Column]:
    return {f"{c}_not_null": F.col(c).isNull() for c in cols}


def length_checks(limits: dict[str, int]) -> dict[str, Column]:
    """Length in characters; NULL passes."""
    return {f"{c}_length": F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in limits.items()}


def domain_violation(c: str, allowed: list[str]) -> Column:
    """True when the value is not NULL and outside ``allowed``."""
    return F.col(c).isNotNull() & ~F.col(c).isin(allowed)


# ----------------------------------------------------------- cleaned rows


def quality_checks(cleaned: DataFrame, as_of: Column, exclude: tuple[str, ...] = ("_row_id", "copies")) -> DataFrame:
    """Fourteen named pass/fail checks over cleaned rows (before quarantine).

    NULLs pass except in the two id checks.  ``no_exact_duplicates`` counts
    rows minus distinct rows over every cleaned column but ``exclude``.
    Rows are grouped once (partial aggregation first, so a block of copies is
    pre-counted in each task) and all checks are summed over the groups.
    """
    cols = [c for c in cleaned.columns if c not in exclude]
    strings = [f.name for f in cleaned.schema.fields if f.name in cols and isinstance(f.dataType, T.StringType)]
    blank_any = F.lit(False)
    for c in strings:
        blank_any = blank_any | F.coalesce(is_blank(F.col(c)), F.lit(False))
    date = F.col("inspection_date")
    checks = {
        "camis_not_null": F.col("camis").isNull(),
        "camis_digits": ~F.coalesce(full_match(F.col("camis"), "[0-9]+"), F.lit(False)),
        "zipcode_five_digits": F.col("zipcode").isNotNull() & ~full_match(F.col("zipcode"), "[0-9]{5}"),
        "phone_formatted": F.col("phone").isNotNull() & ~full_match(F.col("phone"), "[0-9]{3}-[0-9]{3}-[0-9]{4}"),
        "grade_valid": domain_violation("grade", VALID_GRADES),
        "boro_valid": domain_violation("boro", VALID_BOROS),
        "score_non_negative": F.coalesce(F.col("score") < 0, F.lit(False)),
        "critical_flag_valid": domain_violation("critical_flag", VALID_FLAGS),
        "no_1900_dates": F.coalesce(F.year(date) == 1900, F.lit(False)),
        "no_future_dates": F.coalesce(date > as_of, F.lit(False)),
        "latitude_in_range": F.coalesce(~F.col("latitude").between(*LAT_RANGE), F.lit(False)),
        "longitude_in_range": F.coalesce(~F.col("longitude").between(*LON_RANGE), F.lit(False)),
        "no_blank_strings": blank_any,
    }
    # One shuffle: group identical cleaned rows, then every check is a sum
    # of group sizes, because equal rows fail the same checks.  The failed
    # checks are the bits of one number; a hash stands for the texts.
    failed = F.lit(0)
    for i, pred in enumerate(checks.values()):
        failed = failed + F.when(pred, F.lit(1 << i)).otherwise(F.lit(0))
    texts, others = text_print(cleaned, cols)
    groups = cleaned.select(texts.alias("_print"), failed.alias("_failed"), *others).groupBy("_print", "_failed", *others)
    groups = groups.agg(F.count(F.lit(1)).alias("_n"))
    fails = lambda i: F.col("_failed").bitwiseAND(F.lit(1 << i)) != 0
    sums = [F.coalesce(F.sum(F.when(fails(i), F.col("_n"))), F.lit(0)).cast("long").alias(name) for i, name in enumerate(checks)]
    dup = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("no_exact_duplicates")
    counts = groups.agg(*sums, dup)
    names = list(checks) + ["no_exact_duplicates"]
    out = _counts_to_rows(counts, names, "check_name", "failures").select("check_name", F.col("failures").cast("long"))
    return out.withColumn("passed", F.col("failures") == 0)


def null_profile(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Percentage of NULLs per column (rounded half up to one decimal),
    highest first, ties by column name."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long_form = counts.unpivot(["_rows"], cols, "column_name", "_nulls")
    profiled = long_form.select(
        "column_name", rounded_ratio(F.col("_nulls"), F.col("_rows"), 1).alias("null_pct")
    )
    return profiled.orderBy(F.col("null_pct").desc_nulls_last(), F.col("column_name").asc())


def cleaning_counters() -> dict[str, Column]:
    """Aggregates that count what cleaning changed and left open.

    For deduplicated rows with ``copies`` and the ``changes`` of
    :func:`platecheck.operators.cleaning.clean_values`.
    """
    changed = lambda flag: F.count_if(F.col(f"changes.{flag}"))
    return {
        "camis_nulled": changed("camis_nulled"),
        "boro_nulled": changed("boro_nulled"),
        "zipcode_nulled": changed("zipcode_nulled"),
        "grade_nulled": changed("grade_nulled"),
        "score_negative": changed("score_negative"),
        "inspection_date_unparseable": changed("inspection_date_nulled"),
        "grade_date_failed": changed("grade_date_nulled"),
        "grade_date_missing": changed("grade_date_missing"),
        "record_date_failed": changed("record_date_nulled"),
        "record_date_missing": changed("record_date_missing"),
        "duplicates_dropped": F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)),
        "camis_missing": F.count_if(F.col("camis").isNull()),
        "coordinate_pairs_missing": F.count_if(F.col("latitude").isNull()),
        "phone_missing": F.count_if(F.col("phone").isNull()),
        "uninspected": F.count_if(F.col("is_uninspected")),
        "inspection_date_future": F.count_if(F.col("inspection_date") > as_of_midnight()),
        "closures": F.count_if(F.col("is_closed")),
        "dba_still_missing": F.count_if(F.col("dba").isNull()),
        "dba_backfilled": F.count_if(F.col("changes.dba_missing") & F.col("dba").isNotNull()),
    }


def run_counters() -> dict[str, Column]:
    """Aggregates over the routed rows of one refresh: input, rejects by reason and :func:`cleaning_counters`."""
    copies = F.col("copies")
    return {
        "raw_rows": F.coalesce(F.sum(copies), F.lit(0)),
        "null_raw_camis": F.coalesce(F.sum(F.when(F.col("camis").isNull() & ~F.col("changes.camis_nulled"), copies)), F.lit(0)),
        "null_inspection_dates": F.count_if(F.col("inspection_date").isNull() & ~F.col("is_uninspected")),
        "quarantine_rows": F.count_if(F.col("reject_reason").isNotNull()),
        **{f"rejected_{reason}": F.count_if(F.col("reject_reason") == reason) for reason in REJECT_REASONS},
        "no_violation": F.count_if(F.col("violation_code").isNull() & F.col("violation_description").isNull()),
        "code_only": F.count_if(F.col("violation_code").isNotNull() & F.col("violation_description").isNull()),
        "description_only": F.count_if(F.col("violation_code").isNull() & F.col("violation_description").isNotNull()),
        "camis_blank": F.count_if(F.col("changes.camis_blank")),
        **cleaning_counters(),
    }
