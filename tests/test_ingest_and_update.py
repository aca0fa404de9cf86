"""From API pages to a published version, and updates of its recent part.

Records and pages written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from platecheck.plans import incremental
from platecheck.plans.incremental import PUBLISHED, incremental_warehouse_update, update_warehouse
from platecheck.plans.ingest import ingest_api_pull
from platecheck.plans.pipeline import PullRows
from platecheck.sinks.versioned import VersionedWarehouse
from platecheck.sources.paged_api import IncompletePullError
from platecheck.sources.snapshots import read_snapshot
from platecheck.sources.tables import read_table

PAGE = "request_offset long, request_limit int, requested_at timestamp, http_status int, body string"


def record(camis: str, **more) -> dict:
    return {"camis": camis, "dba": "Cafe", "inspection_date": "2026-08-01T00:00:00.000", "violation_code": "02G",
            "location": {"type": "Point", "coordinates": [-73.9, 40.7]}, **more}


def write_pages(spark, folder: str, pages: list[tuple]) -> str:
    rows = [(offset, 2, dt.datetime(2026, 9, 2, 6, minute), status, body) for offset, minute, status, body in pages]
    spark.createDataFrame(rows, PAGE).write.parquet(f"{folder}/api_pages.parquet")
    return folder


def test_a_pull_is_stored_whole_and_published_twice_alike(spark, scratch_dir):
    same = record("1")
    folder = write_pages(spark, f"{scratch_dir}/in", [
        (2, 5, 200, json.dumps([record("2", region="7", tags=["a"]), record("", region="8")])),
        (0, 1, 500, None),
        (0, 2, 200, json.dumps([same])),
        (4, 3, 200, json.dumps([same, record("1", region="9")])),
    ])
    root = f"{scratch_dir}/out"
    first = {r.table_name: r.row_count for r in ingest_api_pull(spark, folder, root=root).collect()}
    # The copy of the first record goes; the one with another region stays.
    assert first == {"raw_snapshot": 5, "dim_restaurant": 2, "fct_inspection": 2, "fct_violation": 3, "quarantine": 1}
    assert {r.table_name: r.row_count for r in ingest_api_pull(spark, folder, root=root).collect()} == first
    ingest_api_pull(spark, folder, load_date="2026-09-03", root=root)

    snapshot = read_snapshot(spark, f"{root}/snapshots", "2026-09-02")
    assert [r.region for r in snapshot.orderBy("_row_id").collect()] == [None, "7", "8", None, "9"]
    assert {r.load_date for r in snapshot.collect()} == {"2026-09-02"}
    assert snapshot.where("location.type = 'Point'").count() == 5 and snapshot.select("_loaded_at").distinct().count() == 1
    assert snapshot.where("tags is not null").select(F.to_json("tags").alias("t")).first().t == '["a"]'


def test_a_pull_with_a_failed_page_is_not_stored(spark, scratch_dir):
    folder = write_pages(spark, f"{scratch_dir}/in", [(0, 1, 200, json.dumps([record("1")])), (2, 2, 503, None)])
    with pytest.raises(IncompletePullError, match="2"):
        ingest_api_pull(spark, folder, root=f"{scratch_dir}/out")


def test_an_update_replaces_only_recent_inspections(spark, small_dir, scratch_dir):
    report = {r.table_name: r for r in incremental_warehouse_update(spark, small_dir, root=scratch_dir).collect()}
    old = {table: read_table(spark, small_dir, table) for table in PUBLISHED.values()}
    store = VersionedWarehouse(spark, scratch_dir)
    new = {table: store.read(table) for table in old}
    for table, row in report.items():
        assert row.total_rows == new[table].count() == old[table].count() - row.removed_rows + row.added_rows

    cutoff = old["published_inspection"].agg(F.max("inspection_date")).first()[0] - dt.timedelta(days=30)
    recent = F.col("inspection_date").isNull() | (F.col("inspection_date") >= F.lit(cutoff))
    pull = PullRows.latest(spark, small_dir)
    built = {"published_inspection": pull.fct_inspection(), "published_violation": pull.fct_violation()}
    for table, rows in built.items():
        assert report[table].removed_rows == old[table].where(recent).count()
        assert report[table].added_rows == rows.where(recent).count() > 0
        assert old[table].where(~recent).exceptAll(new[table].where(~recent)).isEmpty()
        assert new[table].select(new[table].columns[0]).distinct().count() == new[table].count()
    gained = {r.camis for r in built["published_inspection"].where(recent).select("camis").collect()}
    assert report["published_restaurant"].added_rows == len(gained)

    again = update_warehouse(spark, pull, {name: new[table] for name, table in PUBLISHED.items()}, f"{scratch_dir}/again")
    assert again.count() == 3
    twice = VersionedWarehouse(spark, f"{scratch_dir}/again").read("published_inspection").drop("loaded_at")
    once = new["published_inspection"].drop("loaded_at")
    assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty()


def test_an_update_builds_the_inspections_of_the_pull_once(spark, small_dir, scratch_dir, monkeypatch):
    read, publish = {}, incremental.publish_tables

    def noted(store, version, tables, *more):
        read.update({name: " ".join(table.inputFiles()) for name, table in tables.items()})
        return publish(store, version, tables, *more)

    monkeypatch.setattr(incremental, "publish_tables", noted)
    incremental_warehouse_update(spark, small_dir, root=scratch_dir)
    assert "/routed/" in read["fct_violation"]
    assert "/inspections/" in read["fct_inspection"] and "/routed/" not in read["fct_inspection"]
