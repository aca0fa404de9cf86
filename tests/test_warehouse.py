"""End to end on a hand-worked pull: routing, model, publishing and the
analyses over the published tables."""

from __future__ import annotations

import os

import pytest

from platecheck.operators.quality import GateError
from platecheck.plans import analytics, build_jobs, refresh
from platecheck.plans.pipeline import PullRows
from platecheck.sinks.versioned import VersionedWarehouse
from platecheck.sources.snapshots import NoPullError
from tests.feed_builder import feed, iso, write_feed

CI, CR = "Cycle / Initial", "Cycle / Re-inspection"


def row(camis, dba, boro, zipcode, date, itype, score, grade, code, flag):
    return {
        "camis": camis, "dba": dba, "boro": boro, "zipcode": zipcode,
        "inspection_date": iso(date) if date not in (None, "junk") else date,
        "inspection_type": itype, "score": score, "grade": grade, "violation_code": code, "critical_flag": flag,
    }


HAND_WORKED = [
    row("1", None, "Bronx", "N/A", "2024-01-10", CI, "20", "B", "02G", "Critical"),
    row("1", "old name", "Bronx", "10451", "2024-01-10", CI, "99", "C", "04L", "Critical"),
    row("1", "old name", "Bronx", "10451", "2024-01-10", CI, "99", "C", "04L", "Critical"),
    row("1", None, "Bronx", None, "2024-02-01", CR, "15", "Z", "10F", "Not Critical"),
    row("1", "new name", "Queens", None, "2024-03-01", CR, "0", "a", None, "Not Applicable"),
    row("2", None, "Bronx", None, "2024-01-05", CI, "30", "C", "02G", "Critical"),
    row("2", "donor", "Bronx", "10452", "junk", CI, "5", "A", "02G", "Critical"),
    row("3", "waiting", "0", None, "1900-01-01", None, None, None, None, "Not Applicable"),
    row("x9", "bad id", "Bronx", None, "junk", CI, "1", "A", "02G", "Critical"),
    row(None, None, "Bronx", None, "2024-01-01", CI, "1", "A", "02G", "Critical"),
    row("4", "later", "Bronx", None, "2200-01-01", CI, "1", "A", "02G", "Critical"),
]


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("hand"))
    write_feed(feed(spark, HAND_WORKED), d)
    return d


@pytest.fixture(scope="module")
def published_dir(spark, hand_dir, tmp_path_factory):
    """The hand-worked pull published, then exposed under the published_* names."""
    root = str(tmp_path_factory.mktemp("wh"))
    refresh.daily_warehouse_refresh(spark, hand_dir, root)
    store = VersionedWarehouse(spark, root)
    out = str(tmp_path_factory.mktemp("published"))
    names = {"dim_restaurant": "restaurant", "fct_inspection": "inspection", "fct_violation": "violation",
             "quarantine": "quarantine"}
    for table, short in names.items():
        store.read(table).write.parquet(os.path.join(out, f"published_{short}.parquet"))
    return out


def test_reconciliation(spark, hand_dir):
    r = build_jobs.reconcile_row_counts(spark, hand_dir).first()
    assert (r.raw_rows, r.kept, r.quarantined, r.duplicates, r.ok) == (11, 6, 4, 1, True)


def test_quarantine(spark, hand_dir):
    q = build_jobs.quarantine_records(spark, hand_dir).orderBy("source_row_id").collect()
    assert [(r.quarantine_id, r.source_row_id, r.reject_reason) for r in q] == [
        (1, 7, "invalid_inspection_date"), (2, 9, "invalid_camis"), (3, 10, "invalid_camis"),
        (4, 11, "future_inspection_date"),
    ]
    assert q[2].dba is None
    assert '"score":1.0' in q[1].raw_record and '"grade_date":null' in q[1].raw_record
    assert q[3].inspection_date == "2200-01-01"


def test_dimension(spark, hand_dir):
    dim = build_jobs.build_dim_restaurant(spark, hand_dir).orderBy("camis").collect()
    assert [(r.camis, r.dba, r.boro, r.zipcode) for r in dim] == [
        ("1", "NEW NAME", "Queens", "10451"), ("2", "DONOR", "Bronx", "10452"), ("3", "WAITING", None, None),
    ]


def test_inspection_fact(spark, hand_dir):
    f = build_jobs.build_fct_inspection(spark, hand_dir).orderBy("inspection_id").collect()
    assert [r.inspection_id for r in f] == [1, 2, 3, 4, 5]
    first = f[0]
    assert (first.camis, float(first.score), first.grade) == ("1", 20.0, "B")
    assert f[-1].is_uninspected and f[-1].inspection_date is None


def test_violation_fact(spark, hand_dir):
    v = build_jobs.build_fct_violation(spark, hand_dir).orderBy("violation_id").collect()
    assert [(r.violation_id, r.source_row_id) for r in v] == [(1, 1), (2, 2), (3, 4), (4, 6)]


def test_analyses_on_published(spark, published_dir):
    by_borough = [tuple(r) for r in analytics.grades_by_borough(spark, published_dir).collect()]
    assert by_borough == [("Queens", 1, 1, 0, 2, 50.0), ("Bronx", 0, 0, 1, 1, 0.0)]
    critical = [tuple(r) for r in analytics.top_critical_violations(spark, published_dir).collect()]
    assert critical == [("02G", None, 2, 66.67), ("04L", None, 1, 33.33)]
    assert analytics.score_by_cuisine(spark, published_dir).count() == 0
    recovery = [tuple(r) for r in analytics.grade_recovery(spark, published_dir).collect()]
    assert recovery == [("B", 1, 1, 100.0), ("C", 0, 0, None)]


def test_score_by_cuisine_threshold_and_limit(spark, tmp_path):
    rows = [dict(r, cuisine_description="Soup") for r in HAND_WORKED]
    d = str(tmp_path / "soup")
    write_feed(feed(spark, rows), d)
    root = str(tmp_path / "wh")
    refresh.daily_warehouse_refresh(spark, d, root)
    store = VersionedWarehouse(spark, root)
    pub = str(tmp_path / "pub")
    store.read("dim_restaurant").write.parquet(f"{pub}/published_restaurant.parquet")
    store.read("fct_inspection").write.parquet(f"{pub}/published_inspection.parquet")
    got = [tuple(r) for r in analytics.score_by_cuisine(spark, pub, min_restaurants=2).collect()]
    assert got == [("Soup", 2, 4, 16.3, 33.3)]
    assert analytics.score_by_cuisine(spark, pub, min_restaurants=2, limit=0).count() == 0


def test_publish_is_repeatable_and_counts(spark, hand_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = dict(refresh.daily_warehouse_refresh(spark, hand_dir, root).collect())
    assert first == {"dim_restaurant": 3, "fct_inspection": 5, "fct_violation": 4, "quarantine": 4}
    store = VersionedWarehouse(spark, root)
    v1 = store.latest_version()
    before = store.read("fct_inspection").drop("loaded_at").orderBy("inspection_id").collect()
    refresh.daily_warehouse_refresh(spark, hand_dir, root)
    assert store.latest_version() != v1
    after = store.read("fct_inspection").drop("loaded_at").orderBy("inspection_id").collect()
    assert before == after


def test_failed_gate_keeps_previous_version(spark, hand_dir, tmp_path):
    root = str(tmp_path / "wh")
    refresh.daily_warehouse_refresh(spark, hand_dir, root)
    store = VersionedWarehouse(spark, root)
    good = store.latest_version()
    # A 13-digit id breaks the 12-character limit of the dimension's key.
    bad_dir = str(tmp_path / "bad")
    write_feed(feed(spark, HAND_WORKED + [row("1234567890123", "long id", "Bronx", None, "2024-01-01", CI,
                                              "1", "A", None, "Not Applicable")]), bad_dir)
    with pytest.raises(GateError):
        refresh.daily_warehouse_refresh(spark, bad_dir, root)
    assert store.latest_version() == good
    assert store.read("dim_restaurant").count() == 3


def test_replay_named_pull(spark, tmp_path):
    d = str(tmp_path / "two")
    write_feed(feed(spark, HAND_WORKED, "2026-09-01").unionByName(feed(spark, HAND_WORKED[:2], "2026-08-31")), d)
    got = dict(refresh.replay_snapshot(spark, d, "2026-08-31", str(tmp_path / "wh")).collect())
    assert got == {"dim_restaurant": 1, "fct_inspection": 1, "fct_violation": 2, "quarantine": 0}
    with pytest.raises(NoPullError):
        refresh.replay_snapshot(spark, d, "2020-01-01", str(tmp_path / "wh"))


def test_results_do_not_depend_on_partitioning(spark, hand_dir):
    p = PullRows.latest(spark, hand_dir)
    base = p.fct_violation().orderBy("violation_id").collect()
    spread = PullRows(p.raw.repartition(7), p.load_date)
    assert spread.fct_violation().orderBy("violation_id").collect() == base


@pytest.mark.parametrize("table", ["quarantine_records", "build_fct_violation"])
def test_names_by_restaurant_are_not_broadcast(spark, scratch_dir, table):
    write_feed(feed(spark, HAND_WORKED), scratch_dir)
    plan = getattr(build_jobs, table)(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "Broadcast" not in plan


def test_staging_leaves_the_session_as_it_was(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    with refresh.short_methods(spark):
        assert spark.conf.get(limit) == "8000"
    assert spark.conf.get(limit, None) is None
    spark.conf.set(limit, "20000")
    try:
        with refresh.short_methods(spark):
            assert spark.conf.get(limit) == "20000"
        assert spark.conf.get(limit) == "20000"
    finally:
        spark.conf.unset(limit)
