"""Feed layouts, failing gates, and the jobs across pulls, versions and inspections.

Rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from platecheck.operators.quality import GateError, require_ok
from platecheck.plans import build_jobs, history_jobs
from platecheck.plans.cleaning_jobs import latest_snapshot_scan
from platecheck.plans.pipeline import PullRows
from platecheck.sources.paged_api import PagedJsonDataSource
from platecheck.sources.tables import read_table
from platecheck.streaming.closure_alerts import run_closure_alerts
from platecheck.streaming.pull_monitor import run_pull_monitor


@pytest.fixture(scope="module")
def layouts(spark, small_dir, tmp_path_factory) -> dict[str, str]:
    """The feed as one file, as a folder and as dated folders."""
    feed = read_table(spark, small_dir, "inspection_feed")
    root = tmp_path_factory.mktemp("layouts")
    feed.repartition(3).write.parquet(f"{root}/plain/inspection_feed.parquet")
    feed.write.partitionBy("load_date").parquet(f"{root}/dated/inspection_feed.parquet")
    return {"file": small_dir, "plain": f"{root}/plain", "dated": f"{root}/dated"}


def test_every_layout_gives_the_same_newest_pull(spark, layouts):
    found = {}
    for name, folder in layouts.items():
        scan = latest_snapshot_scan(spark, folder)
        assert dict(scan.dtypes)["load_date"] == "string"
        found[name] = {(r._row_id, r.camis, r.load_date) for r in scan.select("_row_id", "camis", "load_date").collect()}
    assert found["file"] == found["plain"] == found["dated"] and found["file"]
    read = PullRows.latest(spark, layouts["dated"]).raw.inputFiles()
    plan = PullRows.latest(spark, layouts["dated"]).raw._jdf.queryExecution().executedPlan().toString()
    assert read and "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_the_monitor_reads_every_layout(spark, layouts, scratch_dir):
    found = {
        name: sorted(tuple(r) for r in run_pull_monitor(spark, f"{folder}/inspection_feed.parquet", f"{scratch_dir}/{name}").collect())
        for name, folder in layouts.items()
    }
    assert found["file"] == found["plain"] == found["dated"] and len(found["file"]) == 2


def test_closures_are_alerted_once_also_from_a_rewritten_feed(spark, small_dir, layouts, scratch_dir):
    source = f"{layouts['plain']}/inspection_feed.parquet"
    first = sorted(run_closure_alerts(spark, source, scratch_dir, files_per_batch=1).drop("load_date").collect(), key=str)
    again = run_closure_alerts(spark, source, scratch_dir)
    rewritten = run_closure_alerts(spark, f"{small_dir}/inspection_feed.parquet", scratch_dir, stamp="new")
    assert first and len(set(first)) == len(first)
    assert first == sorted(again.drop("load_date").collect(), key=str) == sorted(rewritten.drop("load_date").collect(), key=str)


def test_reconciliation_fails_when_routing_loses_rows(spark, small_dir):
    rows = PullRows.latest(spark, small_dir)
    rows.routed = rows.routed.where("_row_id % 2 = 0")
    with pytest.raises(GateError):
        require_ok(spark, build_jobs.reconciliation(rows), "reconciliation")


def grown_source(offset: int, limit: int, options: dict) -> list[dict]:
    return [{"camis": str(k)} for k in range(25)][offset:offset + limit]


def test_records_added_after_planning_are_read(spark):
    spark.dataSource.register(PagedJsonDataSource)
    pages = spark.read.format("paged_json").options(fetcher=f"{__name__}.grown_source", pageSize="5", totalRecords="12").load()
    assert sorted(r._row_id for r in pages.select("_row_id", "camis").collect()) == list(range(25))


def test_cooccurrence_equals_counting_pairs(spark, small_dir):
    inspections: dict = {}
    for r in read_table(spark, small_dir, "published_violation").collect():
        inspections.setdefault((r.camis, r.inspection_date, r.inspection_program, r.inspection_type), set()).add(r.violation_code)
    single, both = {}, {}
    for codes in inspections.values():
        for c in codes:
            single[c] = single.get(c, 0) + 1
        for pair in combinations(sorted(codes), 2):
            both[pair] = both.get(pair, 0) + 1
    found = {(r.code_a, r.code_b): r for r in history_jobs.violation_cooccurrence(spark, small_dir).collect()}
    assert {k: r.inspections for k, r in found.items()} == both
    for (a, b), r in found.items():
        assert r.lift == pytest.approx(both[a, b] * len(inspections) / single[a] / single[b])


def test_followups_equal_a_search_per_inspection(spark, mid_dir):
    rows = [r for r in read_table(spark, mid_dir, "published_inspection").collect() if r.inspection_date]
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.camis, r.inspection_program, r.inspection_type), []).append(r)
    want = {}
    for (camis, program, kind), initials in groups.items():
        if kind != "Initial Inspection":
            continue
        dates = {r.inspection_date for r in initials}
        again = groups.get((camis, program, "Re-inspection"), [])
        for r in initials:
            mine = [x for x in again if max((d for d in dates if d < x.inspection_date), default=None) == r.inspection_date]
            want[r.inspection_id] = min(((x.inspection_date, x.inspection_id) for x in mine), default=(None, None))
    found = history_jobs.reinspection_outcomes(spark, mid_dir).collect()
    assert {r.inspection_id: (r.followup_date, r.followup_id) for r in found} == want and len(found) == len(want)


def test_version_history_by_hand(spark, scratch_dir):
    at = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 9)]
    tables = lambda **counts: list(counts.items())
    rows = [
        (1, 1, 1, "committed", at[1], "a", tables(x=10, y=5)), (2, 1, 1, "committed", at[0], "b", tables(x=9)),
        (3, 1, 2, "started", at[2], "c", None), (4, 1, 3, "committed", at[3], "d", [("x", 12), ("x", 14), (None, 1), None]),
        (5, 1, 4, "committed", at[4], "e", None), (6, 2, 1, "aborted", at[5], "f", tables(x=1)),
    ]
    schema = "record_id long, store_id long, version long, status string, recorded_at timestamp, load_date string, tables array<struct<table_name string, row_count long>>"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/warehouse_commits.parquet")
    found = history_jobs.warehouse_version_history(spark, scratch_dir).orderBy("version").collect()
    assert [(r.version, r.load_date, r.row_count, r.row_change, r.is_current) for r in found] == [(1, "b", 9, None, False), (3, "d", 14, 5, False)]


def test_histories_link_consecutive_states(spark, small_dir):
    spans: dict = {}
    for r in history_jobs.restaurant_history(spark, small_dir).orderBy("camis", "valid_from").collect():
        spans.setdefault(r.camis, []).append(r)
    for states in spans.values():
        assert states[0].changed_columns == [] and states[-1].valid_to is None
        for a, b in zip(states, states[1:]):
            assert a.valid_to == b.valid_from
            assert b.changed_columns == [c for c in history_jobs.HISTORY_COLS if a[c] != b[c]] != []


def test_restatements_differ(spark, small_dir):
    found = history_jobs.inspection_restatements(spark, small_dir).collect()
    assert found and all(r.previous_load_date < r.load_date and (r.old_score, r.old_grade) != (r.new_score, r.new_grade) for r in found)
