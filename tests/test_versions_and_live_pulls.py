"""Live pulls, guarded commits, expiry, run counters and backfills.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from platecheck.operators.quality import GateError
from platecheck.plans import build_jobs, history_jobs, quality_jobs
from platecheck.plans.backfill_jobs import backfill_warehouse
from platecheck.plans.incremental import PUBLISHED, update_store
from platecheck.plans.ingest import ingest_live_pull
from platecheck.plans.pipeline import PullRows
from platecheck.plans.refresh import daily_warehouse_refresh
from platecheck.sinks.versioned import CommitConflictError, VersionedWarehouse, version_states
from platecheck.sources.paged_api import IncompletePullError
from platecheck.sources.snapshots import read_snapshot
from platecheck.sources.tables import read_table
from tests.feed_builder import feed, write_feed

NOW = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def api(scratch_dir):
    records = [
        {"camis": str(k), "dba": "Cafe", "inspection_date": "2026-08-01T00:00:00.000", "violation_code": "02G",
         "location": {"type": "Point", "coordinates": [-73.9, 40.7]}, **({"region": "7"} if k == 2 else {}), **({"tags": ["a"]} if k == 5 else {})}
        for k in range(11)
    ]
    with open(f"{scratch_dir}/records.json", "w") as f:
        json.dump(records, f)
    return f"made-up://{scratch_dir}"


LIVE = {"request": "tests.made_up_api.respond", "pageSize": "3", "pause": "0", "tokenVariable": "MADE_UP_TOKEN"}


def test_a_live_pull_reaches_the_warehouse_with_every_key(spark, api, scratch_dir):
    root = f"{scratch_dir}/out"
    counts = {r.table_name: r.row_count for r in ingest_live_pull(spark, api, "2026-09-02", root, **LIVE).collect()}
    # Seven records were announced, eleven came; one page came at the second request.
    assert counts == {"raw_snapshot": 11, "dim_restaurant": 11, "fct_inspection": 11, "fct_violation": 11, "quarantine": 0}
    assert os.path.exists(f"{scratch_dir}/refused")
    snapshot = read_snapshot(spark, f"{root}/snapshots", "2026-09-02").orderBy("_row_id")
    assert [r.region for r in snapshot.collect()] == [None, None, "7"] + [None] * 8
    assert snapshot.where("location.coordinates[1] = 40.7").count() == 11 and snapshot.where("tags is not null").count() == 1


def test_a_live_pull_with_a_dead_page_publishes_nothing(spark, api, scratch_dir):
    open(f"{scratch_dir}/broken", "w").close()
    with pytest.raises(IncompletePullError, match="0"):
        ingest_live_pull(spark, api, "2026-09-02", f"{scratch_dir}/out", **LIVE)
    assert not os.path.exists(f"{scratch_dir}/out")


def store_with(spark, root: str, versions: int) -> VersionedWarehouse:
    store = VersionedWarehouse(spark, root)
    for k in range(versions):
        store.write_table(f"v{k}", "t", spark.range(k + 1))
        store.commit(f"v{k}", {"t": k + 1}, NOW + dt.timedelta(days=k))
    return store


def test_only_one_of_two_updates_of_a_version_is_committed(spark, scratch_dir):
    store = store_with(spark, scratch_dir, 1)
    store.commit("first", {"t": 1}, NOW, built_from="v0")
    with pytest.raises(CommitConflictError):
        store.commit("second", {"t": 1}, NOW, built_from="v0")
    with pytest.raises(CommitConflictError):
        store.commit("second", {"t": 1}, NOW, built_from="")
    assert store.newest() == (2, "first") and store.commits().count() == 2
    store.commit("whole", {"t": 1}, NOW)
    assert store.latest_version() == "whole"


def test_a_taken_commit_number_is_never_replaced(spark, scratch_dir, monkeypatch):
    store = store_with(spark, scratch_dir, 1)
    real = store.newest
    stale = [(0, None)]
    # The first look comes too early to see the other writer's commit.
    monkeypatch.setattr(store, "newest", lambda: stale.pop() if stale else real())
    store.commit("late", {"t": 1}, NOW)
    assert [(r.number, r.version) for r in store.commits().orderBy("number").collect()] == [(1, "v0"), (2, "late")]


def test_an_update_of_the_store_fails_when_another_came_first(spark, small_dir, scratch_dir, monkeypatch):
    store = VersionedWarehouse(spark, scratch_dir)
    for table in PUBLISHED.values():
        store.write_table("base", table, read_table(spark, small_dir, table))
    store.commit("base", dict.fromkeys(PUBLISHED.values(), 1), NOW)
    pull = PullRows.latest(spark, small_dir)
    assert update_store(spark, pull, scratch_dir).count() == 3
    first = store.latest_version()
    real = VersionedWarehouse.latest_version
    monkeypatch.setattr(VersionedWarehouse, "latest_version", lambda self: "base")
    with pytest.raises(CommitConflictError):
        update_store(spark, pull, scratch_dir)
    assert real(store) == first != "base"


def test_old_versions_of_this_run_are_removed(spark, scratch_dir):
    store = store_with(spark, scratch_dir, 5)
    late = NOW + dt.timedelta(days=4, seconds=1)
    assert not any(r.removed for r in store.expire(late).collect())
    found = {r.version: (r.state, r.removed) for r in store.expire(late, grace_days=0, keep=2).collect()}
    assert found == {"v0": ("superseded", True), "v1": ("superseded", True), "v2": ("superseded", True), "v3": ("superseded", False), "v4": ("current", False)}
    assert sorted(n for n in os.listdir(scratch_dir) if n.startswith("version=")) == ["version=v3", "version=v4"]
    assert store.read("t").count() == 5 and store.read("t", "v3").count() == 4
    assert {r.version for r in store.expire(late, grace_days=0, keep=2).collect() if r.removed} == {"v0", "v1", "v2"}


def test_versions_of_other_runs_are_only_reported(spark, scratch_dir):
    store = store_with(spark, scratch_dir, 2)
    spark.range(3).write.parquet(f"{scratch_dir}/version=other/t")
    store.commit("other", {"t": 3}, NOW)
    store.commit("last", {"t": 3}, NOW)
    other = store.expire(NOW + dt.timedelta(days=30)).where("version = 'other'").first()
    assert other.expired and not other.removed and store.read("t", "other").count() == 3


def test_states_equal_those_found_store_by_store(spark, odd_dir):
    records = read_table(spark, odd_dir, "warehouse_commits")
    rows = records.collect()
    latest, committed, expected = {}, defaultdict(dict), {}
    for r in rows:
        key = r.store_id, r.version
        latest[key] = max(r.recorded_at, latest.get(key, r.recorded_at))
        if r.status == "committed":
            at = committed[r.store_id]
            at[r.version] = min(r.recorded_at, at.get(r.version, r.recorded_at))
    as_of = max(latest.values())
    for store, version in latest:
        at = committed[store]
        if version not in at:
            state, needed = "uncommitted", latest[store, version]
        elif version == max(at):
            state, needed = "current", None
        else:
            state, needed = "superseded", at[min(v for v in at if v > version)]
        expected[store, version] = (state, needed, bool(needed and needed < as_of - dt.timedelta(days=7)))
    found = version_states(records).collect()
    assert {(r.store_id, r.version): (r.state, r.last_needed_at, r.expired) for r in found} == expected and len(found) == len(expected)
    assert len({s for s, *_ in expected.values()}) > 1


def test_a_refresh_stores_what_the_reports_count(spark, odd_dir, scratch_dir):
    daily_warehouse_refresh(spark, odd_dir, scratch_dir)
    store = VersionedWarehouse(spark, scratch_dir)
    counted = store.counters(store.latest_version())
    metrics = {r.metric: r.value for r in quality_jobs.cleaning_metrics(spark, odd_dir).collect() if r.metric != "nested_columns_dropped"}
    assert metrics == {name: counted[name] for name in metrics}
    reasons = {r.reject_reason: r.rows for r in build_jobs.reject_reason_counts(spark, odd_dir).collect()}
    assert reasons == {reason: counted[f"rejected_{reason}"] for reason in reasons} and sum(reasons.values()) == counted["quarantine_rows"]
    assert build_jobs.violation_completeness(spark, odd_dir).first().asDict().items() <= counted.items()
    summary = {r.metric: r.value for r in build_jobs.run_summary(spark, odd_dir).collect()}
    assert all(counted[m] == summary[m] for m in ("raw_rows", "null_raw_camis", "null_inspection_dates", "quarantine_rows"))
    staged = f"{spark.conf.get('spark.checkpoint.dir')}/refresh/{store.latest_version()}"
    assert not os.path.exists(staged)


def test_stored_rows_that_differ_stop_the_commit(spark, odd_dir, scratch_dir, monkeypatch):
    real = VersionedWarehouse.stored_counts
    monkeypatch.setattr(VersionedWarehouse, "stored_counts", lambda *a: real(*a) | {"fct_violation": 1})
    with pytest.raises(GateError, match="stored row counts"):
        daily_warehouse_refresh(spark, odd_dir, scratch_dir)
    assert VersionedWarehouse(spark, scratch_dir).latest_version() is None


def test_the_strict_id_check_raises_when_enforced(spark, odd_dir):
    with pytest.raises(GateError, match="strict id check"):
        quality_jobs.strict_camis_check(spark, odd_dir, enforce=True)


def test_a_backfill_publishes_each_pull_once_and_resumes(spark, scratch_dir):
    rows = [{"camis": " 1", "dba": "a", "boro": "Bronx", "grade": "x", "score": "-1", "inspection_date": "2026-07-01T00:00:00.000", "violation_code": "02G"},
            {"camis": "1", "zipcode": "?", "inspection_date": "2026-07-02T00:00:00.000", "action": "Closed by DOHMH"}, {"camis": "no"}, {"camis": " "}]
    write_feed(feed(spark, rows + rows[:1], "2026-08-31"), scratch_dir)
    feed(spark, rows[:2], "2026-08-24").unionByName(feed(spark, rows[:1], "2026-08-17")).write.parquet(f"{scratch_dir}/archived_pulls.parquet")
    root = f"{scratch_dir}/out"
    found = [tuple(r) for r in backfill_warehouse(spark, scratch_dir, root, "again").orderBy("load_date").collect()]
    assert found == [
        ("2026-08-17", 1, 0, 1, 1, 1, 0, 0, 0, 0, 0, 1, 1, 0),
        ("2026-08-24", 2, 0, 1, 2, 1, 0, 0, 1, 0, 1, 1, 1, 1),
        ("2026-08-31", 5, 1, 1, 2, 1, 2, 1, 1, 0, 1, 1, 1, 1),
    ]
    store = VersionedWarehouse(spark, root)
    assert store.newest()[0] == 3 and "2026-08-31" in store.latest_version()
    assert [tuple(r) for r in backfill_warehouse(spark, scratch_dir, root, "again").orderBy("load_date").collect()] == found
    assert store.newest()[0] == 3
    history = history_jobs.published_version_history(store)
    assert dict(history.dtypes)["store_id"] == dict(history.dtypes)["version"] == "bigint"
    assert [r.load_date for r in history.where("table_name = 'quarantine'").orderBy("version").collect()] == ["2026-08-17", "2026-08-24", "2026-08-31"]


def test_the_number_of_pulls_does_not_change_the_plan(spark, small_dir, scratch_dir):
    pull = read_table(spark, small_dir, "inspection_feed").where("load_date = '2026-08-31'")
    pull.write.parquet(f"{scratch_dir}/inspection_feed.parquet")
    pull.limit(0).write.parquet(f"{scratch_dir}/archived_pulls.parquet")
    exchanges = lambda folder: history_jobs.restaurant_history(spark, folder)._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert exchanges(small_dir) == exchanges(scratch_dir)
