"""Raw snapshot writing and scanning on a dated folder layout, and the
relational swap order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platecheck.plans.pipeline import PullRows
from platecheck.sinks.jdbc import swap_statements
from platecheck.sources.snapshots import (
    NoPullError,
    latest_load_date,
    named_pull,
    pull,
    read_snapshots,
    write_raw_snapshot,
)


def records(spark, ids):
    return spark.createDataFrame([(i, str(i)) for i in ids], "_row_id long, camis string")


def test_snapshot_rerun_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path / "raw")
    stamp = dt.datetime(2026, 9, 1, 6, tzinfo=dt.timezone.utc)
    path = write_raw_snapshot(records(spark, [1, 2, 3]), root, "2026-08-31", stamp)
    assert path.endswith("load_date=2026-08-31")
    write_raw_snapshot(records(spark, [4, 5]), root, "2026-09-01", stamp)
    write_raw_snapshot(records(spark, [6]), root, "2026-09-01", stamp)
    feed = read_snapshots(spark, root)
    assert latest_load_date(feed) == "2026-09-01"
    assert sorted(r._row_id for r in pull(feed, "2026-09-01").collect()) == [6]
    assert sorted(r._row_id for r in pull(feed, "2026-08-31").collect()) == [1, 2, 3]
    loaded = {r._loaded_at for r in feed.select("_loaded_at").collect()}
    assert loaded == {stamp.replace(tzinfo=None)}


def test_latest_scan_prunes_partitions(spark, tmp_path, capsys):
    root = str(tmp_path / "raw")
    write_raw_snapshot(records(spark, [1]), root, "2026-08-31")
    write_raw_snapshot(records(spark, [2]), root, "2026-09-01")
    feed = read_snapshots(spark, root)
    latest = pull(feed, latest_load_date(feed))
    latest.explain("formatted")
    plan = capsys.readouterr().out
    scan_filters = [line for line in plan.splitlines() if line.strip().startswith("PartitionFilters")]
    assert scan_filters and "2026-09-01" in scan_filters[0]
    assert [r._row_id for r in latest.collect()] == [2]


def test_missing_pull_and_empty_feed_fail(spark, tmp_path):
    feed = records(spark, [1]).withColumn("load_date", F.lit("2026-09-01"))
    with pytest.raises(NoPullError):
        named_pull(feed, "2020-01-01")
    with pytest.raises(NoPullError):
        latest_load_date(feed.where(F.lit(False)))
    root = str(tmp_path / "empty")
    feed.where(F.lit(False)).write.parquet(f"{root}/inspection_feed.parquet")
    with pytest.raises(NoPullError):
        PullRows.latest(spark, root)


def test_swap_empties_children_first_and_fills_parents_first():
    stmts = swap_statements(["quarantine", "fct_violation", "dim_restaurant", "fct_inspection"])
    deletes = [s.split()[-1] for s in stmts if s.startswith("DELETE")]
    inserts = [s.split()[2] for s in stmts if s.startswith("INSERT")]
    assert deletes == ["fct_violation", "fct_inspection", "quarantine", "dim_restaurant"]
    assert inserts == ["dim_restaurant", "fct_inspection", "fct_violation", "quarantine"]
    assert stmts[-1].startswith("DROP TABLE")
