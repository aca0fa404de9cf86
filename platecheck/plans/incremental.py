"""Updating a published warehouse with the recent part of a new pull.

Most inspections of a pull were published before.  Only those within a
lookback window are replaced, which covers late and restated ones; all older
rows stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.plans.pipeline import PullRows
from platecheck.plans.refresh import build_tables, publish_tables, stage_folder, stage_routed
from platecheck.schemas import INSPECTION_KEY
from platecheck.sinks.shared import remove_own_folder
from platecheck.sinks.versioned import VersionedWarehouse, default_root, new_version_id
from platecheck.sources.tables import read_table

PUBLISHED = {
    "dim_restaurant": "published_restaurant",
    "fct_inspection": "published_inspection",
    "fct_violation": "published_violation",
}


def in_window(newest: dt.date | None, lookback_days: int) -> Column:
    """Inspections without a date, and those of the last ``lookback_days`` before ``newest`` or later."""
    if newest is None:
        return F.lit(True)
    day = F.col("inspection_date")
    return day.isNull() | (day >= F.lit(newest - dt.timedelta(days=lookback_days)))


def keep_published_ids(new: DataFrame, old: DataFrame, highest: int) -> DataFrame:
    """``new`` inspections with the id of the equal key in ``old``; other ids follow ``highest``."""
    ids = old.groupBy(*INSPECTION_KEY).agg(F.min("inspection_id").alias("_id")).alias("o")
    same = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in INSPECTION_KEY]
    found = new.alias("n").join(ids, same, "left").select("n.*", "_id")
    return found.withColumn("inspection_id", F.coalesce("_id", F.col("inspection_id") + F.lit(highest))).drop("_id")


def update_warehouse(spark: SparkSession, pull_rows: PullRows, published: dict[str, DataFrame], root: str, lookback_days: int = 30,
                     built_from: str | None = None) -> DataFrame:
    """Replace the window's inspections and violations by those of the pull, as one new version.

    ``published`` has the three tables of ``PUBLISHED``.  If they are a version
    of the store at ``root``, ``built_from`` names it, and the update fails
    when another version was committed meanwhile.  Restaurants with an
    inspection in the window take their attributes from the pull.  The pull's
    rejected rows are stored beside them as ``quarantine``.  Returns removed,
    added and total rows by table.
    """
    run_ts = dt.datetime.now(dt.timezone.utc)
    store, version = VersionedWarehouse(spark, root), new_version_id(run_ts, "incremental")
    old_dim, old_insp, old_viol = (published[n] for n in PUBLISHED)
    routed, counters = stage_routed(spark, pull_rows, version)
    new = build_tables(routed, pull_rows.row_id_bounds, run_ts)

    state = old_insp.agg(F.max("inspection_date").alias("newest"), F.coalesce(F.max("inspection_id"), F.lit(0)).alias("highest")).first()
    highest_violation = old_viol.agg(F.coalesce(F.max("violation_id"), F.lit(0)).alias("highest")).first()["highest"]
    recent = in_window(state["newest"], lookback_days)

    # Written once: the pull's inspections in the window go into the new table and tell which restaurants to replace.
    path = f"{stage_folder(spark, version)}/inspections"
    new["fct_inspection"].where(recent).write.parquet(path)
    gained = spark.read.parquet(path)
    inspections = keep_published_ids(gained, old_insp.where(recent), state["highest"])
    violations = new["fct_violation"].where(recent).withColumn("violation_id", F.col("violation_id") + F.lit(highest_violation))
    # Written once: these rows go into the new table and decide which old ones leave it.
    path = f"{stage_folder(spark, version)}/restaurants"
    new["dim_restaurant"].join(gained.select("camis").distinct(), "camis", "left_semi").write.parquet(path)
    restaurants = spark.read.parquet(path)

    stored = publish_tables(store, version, {
        "dim_restaurant": old_dim.join(restaurants, "camis", "left_anti").unionByName(restaurants.select(old_dim.columns)),
        "fct_inspection": old_insp.where(~recent).unionByName(inspections.select(old_insp.columns)),
        "fct_violation": old_viol.where(~recent).unionByName(violations.select(old_viol.columns)),
        "quarantine": new["quarantine"],
    }, PUBLISHED, built_from, counters)

    removed = {
        "dim_restaurant": old_dim.join(restaurants, "camis", "left_semi").count(),
        "fct_inspection": old_insp.where(recent).count(),
        "fct_violation": old_viol.where(recent).count(),
    }
    remove_own_folder(spark, stage_folder(spark, version))
    rows = [(PUBLISHED[n], removed[n], stored[n] - published[n].count() + removed[n], stored[n]) for n in PUBLISHED]
    return spark.createDataFrame(rows, "table_name string, removed_rows bigint, added_rows bigint, total_rows bigint")


def update_store(spark: SparkSession, pull_rows: PullRows, root: str, lookback_days: int = 30) -> DataFrame:
    """The same for the newest version in the store at ``root``.

    Raises :class:`~platecheck.sinks.versioned.CommitConflictError`, and leaves
    the store as it is, when another writer commits before this update does.
    """
    store = VersionedWarehouse(spark, root)
    newest = store.latest_version()
    published = {name: store.read(table, newest) for name, table in PUBLISHED.items()}
    return update_warehouse(spark, pull_rows, published, root, lookback_days, newest)


def incremental_warehouse_update(spark: SparkSession, data_dir: str, lookback_days: int = 30, root: str | None = None) -> DataFrame:
    """Bring the published warehouse up to date from the newest pull."""
    published = {name: read_table(spark, data_dir, table) for name, table in PUBLISHED.items()}
    root = root or default_root(spark, "incremental_updates")
    return update_warehouse(spark, PullRows.latest(spark, data_dir), published, root, lookback_days)
