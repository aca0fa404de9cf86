"""The daily job from API responses to a published warehouse version."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from platecheck.plans.pipeline import PullRows
from platecheck.plans.refresh import publish_pull
from platecheck.sinks.shared import shared_work_dir
from platecheck.sinks.versioned import default_root
from platecheck.sources.live_api import fetch_responses
from platecheck.sources.paged_api import whole_records
from platecheck.sources.snapshots import read_snapshot, write_raw_snapshot
from platecheck.sources.tables import read_table


def ingest_records(spark: SparkSession, records: DataFrame, load_date: str, snapshot_root: str, warehouse_root: str) -> DataFrame:
    """Store ``records`` as the raw snapshot of ``load_date``, then build the warehouse from it.

    The snapshot keeps every record and column and has one load time; a rerun
    replaces that day's snapshot only.  Returns (table_name, row_count) of the
    snapshot and the published tables.
    """
    run_ts = dt.datetime.now(dt.timezone.utc)
    write_raw_snapshot(records, snapshot_root, load_date, run_ts)
    raw = read_snapshot(spark, snapshot_root, load_date)
    published = publish_pull(spark, PullRows(raw, load_date), warehouse_root, run_ts)
    stored = spark.createDataFrame([("raw_snapshot", raw.count())], published.schema)
    return stored.union(published)


def ingest_api_pull(spark: SparkSession, data_dir: str, load_date: str = "2026-09-02", root: str | None = None) -> DataFrame:
    """Ingest the stored responses of a paged pull; fails when a page is missing."""
    root = (root or default_root(spark, "api_ingest")).rstrip("/")
    records = whole_records(read_table(spark, data_dir, "api_pages"))
    return ingest_records(spark, records, load_date, f"{root}/snapshots", f"{root}/warehouse")


def ingest_live_pull(spark: SparkSession, url: str, load_date: str | None = None, root: str | None = None, **options: str) -> DataFrame:
    """Pull the feed from the API at ``url`` and ingest it; fails when a page was never answered.

    ``load_date`` is today's UTC date by default.  ``options`` are those of
    :class:`~platecheck.sources.live_api.ApiResponseSource`.  The responses stay
    in the shared work folder.
    """
    root = (root or default_root(spark, "api_ingest")).rstrip("/")
    responses = fetch_responses(spark, url, f"{shared_work_dir(spark)}/responses/{uuid.uuid4().hex}", **options)
    day = load_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    return ingest_records(spark, whole_records(responses), day, f"{root}/snapshots", f"{root}/warehouse")
