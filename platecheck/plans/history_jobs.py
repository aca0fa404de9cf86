"""Jobs that look across raw pulls, warehouse versions and inspections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platecheck.functions.parse import lenient_timestamp
from platecheck.functions.rounding import rounded_ratio
from platecheck.operators import cleaning, model
from platecheck.operators.structure import dedup_exact_rows, structure
from platecheck.plans.pipeline import PullRows
from platecheck.schemas import INSPECTION_KEY, LOAD_DATE, ROW_ID
from platecheck.sinks.versioned import VersionedWarehouse, default_root, version_states
from platecheck.sources.snapshots import read_feed
from platecheck.sources.tables import read_table

HISTORY_COLS = ["dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description", "latitude", "longitude"]


def all_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feed's pulls and the archived ones."""
    return read_feed(spark, data_dir).unionByName(read_table(spark, data_dir, "archived_pulls"))


def pulls_apart(spark: SparkSession, data_dir: str, columns: list[str]) -> PullRows:
    """All pulls in one plan, each cleaned and routed on its own, with the values of the raw ``columns``."""
    return PullRows(all_pulls(spark, data_dir), None, within=(LOAD_DATE,), columns=tuple(columns))


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of a restaurant's attributes over the pulls, with its span and what changed."""
    states = pulls_apart(spark, data_dir, ["camis", "inspection_date", *HISTORY_COLS]).dim_restaurant().select(LOAD_DATE, "camis", *HISTORY_COLS)
    order = Window.partitionBy("camis").orderBy(LOAD_DATE)
    now = F.struct(*HISTORY_COLS)
    compared = states.withColumn("_before", F.lag(now).over(order))
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in HISTORY_COLS]), lambda c: c.isNotNull()
    )
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed)
    kept = compared.withColumn("changed_columns", changed).where("_before IS NULL OR size(changed_columns) > 0")
    return kept.select(
        "camis", F.col(LOAD_DATE).alias("valid_from"), F.lead(LOAD_DATE).over(order).alias("valid_to"), *HISTORY_COLS, "changed_columns"
    )


def inspection_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose score or grade differs from the latest earlier pull that has them."""
    pulls = pulls_apart(spark, data_dir, ["camis", "inspection_date", "inspection_type", "score", "grade"])
    rows = model.first_inspection_rows(pulls.kept, pulls.within).select(LOAD_DATE, *INSPECTION_KEY, "score", "grade")
    order = Window.partitionBy(*INSPECTION_KEY).orderBy(LOAD_DATE)
    before = rows.withColumn("_b", F.lag(F.struct(LOAD_DATE, "score", "grade")).over(order)).where("_b IS NOT NULL")
    return before.where("NOT (score <=> _b.score AND grade <=> _b.grade)").select(
        LOAD_DATE, F.col("_b.load_date").alias("previous_load_date"), *INSPECTION_KEY,
        F.col("_b.score").alias("old_score"), F.col("score").alias("new_score"),
        F.col("_b.grade").alias("old_grade"), F.col("grade").alias("new_grade"),
    )


def late_rows_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows recorded after their inspection date, by pull and lag, to size a lookback window."""
    rows = dedup_exact_rows(structure(all_pulls(spark, data_dir)), ROW_ID)
    date, _ = cleaning.inspection_date(F.col("inspection_date"))
    lag = F.datediff(lenient_timestamp("record_date").cast("date"), date.cast("date"))
    band = F.when(F.col("lag") <= 7, "1-7").when(F.col("lag") <= 30, "8-30").when(F.col("lag") <= 90, "31-90")
    band = F.when(F.col("lag") >= 1, band.when(F.col("lag") <= 365, "91-365").otherwise("366+"))
    counts = rows.select(LOAD_DATE, lag.alias("lag")).where("lag IS NOT NULL").groupBy(LOAD_DATE, band.alias("lag_band")).count()
    total = F.sum("count").over(Window.partitionBy(LOAD_DATE))
    return counts.withColumn("_total", total).where("lag_band IS NOT NULL").select(
        LOAD_DATE, "lag_band", F.col("count").alias("late_rows"), rounded_ratio(F.col("count"), F.col("_total"), scale=2).alias("pct_of_pull")
    )


def version_history(commits: DataFrame) -> DataFrame:
    """Tables of committed versions with their growth.

    ``commits`` has a row per committed version: ``store_id``, ``version``,
    ``committed_at``, ``load_date`` and ``tables``, an array of (table_name,
    row_count).
    """
    order = Window.partitionBy("store_id").orderBy("version")
    placed = commits.withColumn("_before", F.lag("tables").over(order)).withColumn("is_current", F.lead("version").over(order).isNull())
    count = lambda tables, name: F.array_max(F.transform(F.filter(tables, lambda t: t["table_name"] == name), lambda t: t["row_count"]))
    names = F.array_distinct(F.filter("tables.table_name", lambda n: n.isNotNull()))
    each = placed.withColumn("table_name", F.explode(names))
    now, before = count(F.col("tables"), F.col("table_name")), count(F.col("_before"), F.col("table_name"))
    return each.select(
        "store_id", "version", "table_name", "committed_at", "load_date", now.alias("row_count"), (now - before).alias("row_change"), "is_current"
    )


def warehouse_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed versions of all stores with commit times, table sizes and growth."""
    committed = read_table(spark, data_dir, "warehouse_commits").where("status = 'committed'")
    first = committed.groupBy("store_id", "version").agg(
        F.min_by(F.struct(F.col("recorded_at").alias("committed_at"), "load_date", "tables"), F.struct("recorded_at", "record_id")).alias("r")
    )
    return version_history(first.select("store_id", "version", "r.*"))


def published_version_history(store: VersionedWarehouse) -> DataFrame:
    """The same for the versions that refreshes committed to ``store``, by commit number; the store's id is a hash of its path."""
    tables = F.collect_list(F.struct("table_name", "row_count")).alias("tables")
    commits = store.commits().groupBy("number", "version").agg(F.min("committed_at").alias("committed_at"), tables)
    pull_date = F.nullif(F.regexp_extract("version", r"_(\d{4}-\d{2}-\d{2})[._]", 1), F.lit(""))
    return version_history(commits.select(
        F.xxhash64(F.lit(store.root)).alias("store_id"), F.col("number").alias("version"), "committed_at", pull_date.alias("load_date"), "tables"
    ))


def expire_warehouse_versions(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, grace_days: float = 7,
                              root: str | None = None) -> DataFrame:
    """Which versions of all stores are still needed, and which expired.

    The refresh job's own store, at ``root``, follows the same rule: its
    expired versions are removed (see :meth:`VersionedWarehouse.expire`).
    """
    VersionedWarehouse(spark, root or default_root(spark)).expire(grace_days=grace_days)
    return version_states(read_table(spark, data_dir, "warehouse_commits"), as_of, grace_days)


def reinspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every initial inspection with the re-inspection that followed it, if any."""
    rows = read_table(spark, data_dir, "published_inspection").where(
        "inspection_date IS NOT NULL AND inspection_type IN ('Initial Inspection', 'Re-inspection')"
    )
    key = ["camis", "inspection_program"]
    initial = F.col("inspection_type") == "Initial Inspection"
    # One row per date first, so that a restaurant's window holds dates, not inspections.
    again = F.struct("inspection_id", "inspection_date", "score", "grade")
    dates = rows.groupBy(*key, "inspection_date").agg(
        F.bool_or(initial).alias("initial"), F.min(F.when(~initial, again)).alias("again")
    )
    ahead = Window.partitionBy(*key).orderBy("inspection_date").rowsBetween(1, Window.unboundedFollowing)
    follow = dates.select(
        *key, "inspection_date", "initial", F.first("again", ignorenulls=True).over(ahead).alias("f"),
        F.min(F.when(F.col("initial"), F.col("inspection_date"))).over(ahead).alias("next_initial"),
    ).where("initial")
    # A re-inspection on the next initial date still follows this one.
    follow = follow.withColumn("f", F.when(F.col("next_initial").isNull() | (F.col("f.inspection_date") <= F.col("next_initial")), F.col("f")))
    i, f = rows.where(initial).alias("i"), follow.alias("w")
    same = F.col("i.camis") == F.col("w.camis")
    same &= F.col("i.inspection_program").eqNullSafe(F.col("w.inspection_program")) & (F.col("i.inspection_date") == F.col("w.inspection_date"))
    return i.join(f, same).select(
        "i.inspection_id", "i.camis", "i.inspection_program", "i.inspection_date", "i.score", "i.grade",
        F.col("w.f.inspection_id").alias("followup_id"), F.col("w.f.inspection_date").alias("followup_date"),
        F.datediff("w.f.inspection_date", "i.inspection_date").alias("days_between"),
        F.col("w.f.score").alias("followup_score"), F.col("w.f.grade").alias("followup_grade"),
        (F.col("w.f.score") - F.col("i.score")).cast("decimal(6,1)").alias("score_change"),
    )


def violation_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of codes cited in one inspection, against what chance would give."""
    cited = read_table(spark, data_dir, "published_violation").groupBy(*INSPECTION_KEY).agg(F.array_sort(F.collect_set("violation_code")).alias("codes"))
    # Inspections with the same codes count together, so pairs are made once for each set of codes.
    sets = cited.groupBy("codes").agg(F.count("*").alias("n"))
    single = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    pairs = sets.select("n", "codes", F.explode("codes").alias("code_a")).select("n", "code_a", F.explode("codes").alias("code_b"))
    pairs = pairs.where("code_a < code_b").groupBy("code_a", "code_b").agg(F.sum("n").alias("inspections"))
    total = sets.agg(F.sum("n").alias("total"))
    lift = F.col("inspections").cast("double") * F.col("total") / (F.col("inspections_a").cast("double") * F.col("inspections_b"))
    return (
        pairs.join(single.toDF("code_a", "inspections_a"), "code_a").join(single.toDF("code_b", "inspections_b"), "code_b")
        .join(F.broadcast(total)).select("code_a", "code_b", "inspections", "inspections_a", "inspections_b", lift.alias("lift"))
    )
