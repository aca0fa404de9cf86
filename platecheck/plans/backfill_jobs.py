"""Rebuilding the warehouse from every stored pull, as after a mended cleaning rule."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.plans.history_jobs import all_pulls
from platecheck.plans.pipeline import PullRows
from platecheck.plans.refresh import publish_pull
from platecheck.schemas import LOAD_DATE
from platecheck.sinks.versioned import VersionedWarehouse, default_root
from platecheck.sources.snapshots import load_dates, pull

#: Output column of each stored count.
TABLES = {"restaurants": "dim_restaurant", "inspections": "fct_inspection", "violations": "fct_violation", "quarantined": "quarantine"}
COUNTERS = {
    "names_filled": "dba_backfilled", "boros_nulled": "boro_nulled", "zipcodes_nulled": "zipcode_nulled",
    "grades_nulled": "grade_nulled", "negative_scores": "score_negative", "closures": "closures",
}


def _published(store: VersionedWarehouse, run: str) -> DataFrame:
    """Commit records of the run's versions, with the pull's date."""
    date = F.regexp_extract("version", rf"_(\d{{4}}-\d{{2}}-\d{{2}})\.{run}_", 1)
    return store.commits().withColumn(LOAD_DATE, date).where(F.col(LOAD_DATE) != "")


def rebuild_pulls(spark: SparkSession, feed: DataFrame, root: str, run: str) -> DataFrame:
    """Publish every pull of ``feed`` as a version of its own, oldest first, and log what each run counted.

    Pulls that an earlier, stopped call with the same ``run`` published are
    left out, so a call can be repeated.  The newest pull's version ends as
    the current one.  When another writer commits in between, the next commit
    fails with :class:`~platecheck.sinks.versioned.CommitConflictError`.
    """
    if not run.isalnum():
        raise ValueError("the name of a run has letters and digits only")
    store = VersionedWarehouse(spark, root)
    done = {r[0] for r in _published(store, run).select(LOAD_DATE).distinct().collect()}
    newest = store.latest_version()
    for load_date in sorted(set(load_dates(feed)) - done):
        publish_pull(spark, PullRows(pull(feed, load_date), load_date), root, built_from=newest or "", label=f"{load_date}.{run}")
        newest = _published(store, run).agg(F.max_by("version", "number")).first()[0]
    rows = lambda table: F.max(F.when(F.col("table_name") == table, F.col("row_count")))
    logged = _published(store, run).groupBy(LOAD_DATE).agg(F.first("counters").alias("c"), *[rows(t).alias(c) for c, t in TABLES.items()])
    counter = lambda name: F.col("c").getItem(name)
    return logged.select(
        LOAD_DATE, counter("raw_rows").alias("raw_rows"), counter("duplicates_dropped").alias("duplicate_rows"), *TABLES,
        (counter("camis_nulled") - counter("camis_blank")).alias("camis_nulled"), *[counter(name).alias(c) for c, name in COUNTERS.items()],
    )


def backfill_warehouse(spark: SparkSession, data_dir: str, root: str | None = None, run: str | None = None) -> DataFrame:
    """Rebuild the current and archived pulls; ``run`` names a backfill that is to be resumed."""
    return rebuild_pulls(spark, all_pulls(spark, data_dir), root or default_root(spark, "backfills"), run or uuid.uuid4().hex)
