"""Sketches, numbering, ordering, merges, the paged API and streaming,
checked against brute force on rows built here or on the given tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from platecheck.operators.ordering import with_next_value
from platecheck.operators.sequence import number_rows, value_bounds
from platecheck.operators.sketches import heavy_hitters
from platecheck.plans import sketch_jobs
from platecheck.sources.paged_api import PagedJsonDataSource, page_audit, page_records
from platecheck.streaming.pull_monitor import run_pull_monitor
from tests.feed_builder import feed, iso


def test_number_rows_many_ranges(spark):
    ids = [7, 3, 100, 55, 56, 2, 999, 1000, 41]
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(3)
    got = number_rows(df, "k", "id", (min(ids), max(ids)), rows_per_range=10).collect()
    assert sorted((r.k, r.id) for r in got) == list(zip(sorted(ids), range(1, len(ids) + 1)))


def test_number_rows_with_wide_gaps(spark):
    ids = [k * 10**9 + i for k in range(60) for i in range(50)]
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(3)
    bounds = value_bounds(df, "k", rows_per_range=100)
    assert 25 <= len(bounds) <= 35 and (bounds[0], bounds[-1]) == (ids[0], ids[-1])
    numbered = number_rows(df, "k", "id", bounds)
    assert sorted((r.k, r.id) for r in numbered.collect()) == list(zip(ids, range(1, len(ids) + 1)))
    # The work follows the rows, not the values: by default, so few rows are one range.
    assert number_rows(df, "k", "id", value_bounds(df, "k")).rdd.getNumPartitions() <= 8


def test_a_million_rows_are_numbered_in_four_tasks(spark):
    assert len(value_bounds(spark.range(1_000_000), "id")) == 5


def test_next_value_across_chunks_and_ties(spark):
    rows = [("a", dt.date(2024, 1, 5), "P", None, "B"), ("a", dt.date(2024, 1, 5), "P", "T", "C"),
            ("a", dt.date(2024, 3, 1), None, None, "A"), ("a", dt.date(2024, 7, 9), "Q", None, "B"),
            ("b", dt.date(2024, 2, 2), None, None, "C")]
    df = spark.createDataFrame(rows, "camis string, d date, p string, t string, g string")
    got = with_next_value(df, "camis", ["d", "p", "t"], "g", F.trunc("d", "month"), "nxt")
    seq = sorted((r.camis, r.d, r.t or "~", r.g, r.nxt) for r in got.collect())
    assert [s[-1] for s in seq] == ["B", "A", "B", None, None]


def test_heavy_hitters_guarantee(spark):
    # Zipf-like codes plus a long tail of rare ones.
    values = []
    for i in range(1, 40):
        values += [f"c{i}"] * (4000 // i)
    values += [f"rare{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(6)
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    got = {r.value: r.estimate for r in heavy_hitters(df, "code", support=0.01, counters=200).collect()}
    for code, c in exact.items():
        if c >= 0.02 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.005 * n


def test_approx_jobs_within_bounds(spark, mid_dir):
    v = spark.read.parquet(os.path.join(mid_dir, "published_violation.parquet"))
    exact = {r.violation_code: (r.d, r.n) for r in v.groupBy("violation_code").agg(
        F.count_distinct("camis").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    for r in sketch_jobs.approx_restaurants_per_code(spark, mid_dir).collect():
        d, n = exact[r.violation_code]
        assert abs(r.restaurants - d) <= 0.05 * d and r.citations == n
    q = sketch_jobs.approx_score_quantiles_by_boro(spark, mid_dir).collect()
    i = spark.read.parquet(os.path.join(mid_dir, "published_inspection.parquet"))
    rr = spark.read.parquet(os.path.join(mid_dir, "published_restaurant.parquet"))
    scores = i.where("score is not null").join(rr.where("boro is not null"), "camis").select("boro", "score")
    by_boro = {}
    for r in scores.collect():
        by_boro.setdefault(r.boro, []).append(float(r.score))
    for r in q:
        s = by_boro[r.boro]
        assert r.scored == len(s)
        for prob, val in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < val for x in s) / len(s)
            at_or_below = sum(x <= val for x in s) / len(s)
            assert below <= prob + 0.01 and at_or_below >= prob - 0.01


def test_page_audit_and_records(spark):
    t0 = dt.datetime(2026, 9, 2, 4, 30, tzinfo=dt.timezone.utc)
    body = json.dumps([{"camis": "1", "dba": "A", "location": {"type": "Point", "coordinates": [-73.9, 40.7]}},
                       {"camis": "2", ":@computed_region_x": "9"}])
    rows = [(0, 2, t0, 503, None), (0, 2, t0 + dt.timedelta(minutes=1), 200, body),
            (2, 2, t0, 200, json.dumps([{"camis": "3"}])), (4, 2, t0, 429, '{"error": "slow down"}')]
    pages = spark.createDataFrame(rows, "request_offset long, request_limit int, requested_at timestamp, "
                                        "http_status int, body string")
    audit = {r.request_offset: (r.attempts, r.final_status, r.records, r.retried) for r in page_audit(pages).collect()}
    assert audit == {0: (2, 200, 2, True), 2: (1, 200, 1, False), 4: (1, 429, None, False)}
    recs = sorted((r._row_id, r.camis, r.dba) for r in page_records(pages).collect())
    assert recs == [(0, "1", "A"), (1, "2", None), (2, "3", None)]


PAGES = [[{"camis": str(i), "dba": f"N{i}", "location": {"type": "Point"}} for i in range(o, min(o + 3, 7))]
         for o in range(0, 7, 3)]


def fetch_from_memory(offset, limit, options):
    """A page fetcher over fixed records, standing in for HTTP in tests."""
    return PAGES[offset // limit]


def test_paged_json_source(spark):
    spark.dataSource.register(PagedJsonDataSource)
    df = (spark.read.format("paged_json").option("fetcher", f"{__name__}.fetch_from_memory")
          .option("pageSize", "3").option("totalRecords", "7").load())
    got = sorted((r._row_id, r.camis, r.dba) for r in df.collect())
    assert got == [(i, str(i), f"N{i}") for i in range(7)]
    assert df.rdd.getNumPartitions() == 3


def test_streaming_monitor_counts_once(spark, tmp_path):
    src = str(tmp_path / "landing")
    first = feed(spark, [{"camis": "1", "inspection_date": iso("2024-01-01")},
                         {"camis": " x", "inspection_date": "junk"},
                         {"camis": "2", "inspection_date": iso("1900-01-01")}], "2026-08-31")
    first.write.mode("append").parquet(src)
    state = str(tmp_path / "state")
    got = {r.load_date: tuple(r)[1:5] for r in run_pull_monitor(spark, src, state).collect()}
    assert got == {"2026-08-31": (3, 1, 1, 2)}
    second = feed(spark, [{"camis": "1", "inspection_date": None}, {"camis": "3"}], "2026-09-01")
    second.write.mode("append").parquet(src)
    got = {r.load_date: tuple(r)[1:5] for r in run_pull_monitor(spark, src, state).collect()}
    assert got == {"2026-08-31": (3, 1, 1, 2), "2026-09-01": (2, 0, 2, 2)}
    again = {r.load_date: tuple(r)[1:5] for r in run_pull_monitor(spark, src, state).collect()}
    assert again == got
