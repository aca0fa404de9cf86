"""Every gate passes on good tables and fails on each kind of bad row."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from platecheck.operators.quality import GateError
from platecheck.plans import quality_jobs, refresh
from tests.feed_builder import feed, iso, write_feed

NOW = dt.datetime(2026, 9, 1, 6, 0)
R_SCHEMA = ("camis string, dba string, boro string, building string, street string, zipcode string, "
            "phone string, cuisine_description string, latitude decimal(9,6), longitude decimal(9,6), "
            "loaded_at timestamp_ntz")
I_SCHEMA = ("inspection_id long, camis string, inspection_date date, inspection_program string, "
            "inspection_type string, action string, score decimal(5,1), grade string, grade_date date, "
            "is_closed boolean, is_uninspected boolean, loaded_at timestamp_ntz")
V_SCHEMA = ("violation_id long, camis string, inspection_date date, inspection_program string, "
            "inspection_type string, violation_code string, violation_description string, critical_flag string, "
            "is_critical boolean, loaded_at timestamp_ntz")


def restaurant(camis, boro="Bronx"):
    return (camis, "A", boro, "1", "MAIN ST", "10451", "212-555-0100", "Pizza", None, None, NOW)


def inspection(i, camis, day=dt.date(2024, 1, 1), grade="A"):
    return (i, camis, day, "Cycle", "Initial", None, None, grade, None, False, day is None, NOW)


def violation(i, camis, flag="Critical"):
    return (i, camis, dt.date(2024, 1, 1), "Cycle", "Initial", "02G", None, flag, flag == "Critical", NOW)


def publish(spark, d, restaurants, inspections, violations):
    spark.createDataFrame(restaurants, R_SCHEMA).write.parquet(os.path.join(d, "published_restaurant.parquet"))
    spark.createDataFrame(inspections, I_SCHEMA).write.parquet(os.path.join(d, "published_inspection.parquet"))
    spark.createDataFrame(violations, V_SCHEMA).write.parquet(os.path.join(d, "published_violation.parquet"))
    return d


GOOD = ([restaurant("1"), restaurant("2")], [inspection(1, "1"), inspection(2, "2")], [violation(1, "1")])


def test_gates_pass_on_good_tables(spark, tmp_path):
    d = publish(spark, str(tmp_path), *GOOD)
    assert all(r.ok for r in quality_jobs.check_grain_uniqueness(spark, d).collect())
    assert all(r.ok for r in quality_jobs.check_referential_integrity(spark, d).collect())
    assert all(r.ok for r in quality_jobs.check_column_constraints(spark, d).collect())


def test_equal_keys_with_null_dates_break_the_grain(spark, tmp_path):
    rows = GOOD[1] + [inspection(3, "1", None), inspection(4, "1", None)]
    d = publish(spark, str(tmp_path), GOOD[0], rows, GOOD[2])
    with pytest.raises(GateError):
        quality_jobs.check_grain_uniqueness(spark, d)
    report = {r.table_name: r for r in quality_jobs.check_grain_uniqueness(spark, d, enforce=False).collect()}
    assert (report["published_inspection"].duplicate_keys, report["published_inspection"].excess_rows) == (1, 1)


def test_orphan_fact_breaks_references(spark, tmp_path):
    d = publish(spark, str(tmp_path), GOOD[0], GOOD[1], GOOD[2] + [violation(2, "9"), violation(3, "9")])
    with pytest.raises(GateError):
        quality_jobs.check_referential_integrity(spark, d)
    report = {r.table_name: r for r in quality_jobs.check_referential_integrity(spark, d, enforce=False).collect()}
    assert (report["published_violation"].orphan_rows, report["published_violation"].orphan_ids) == (2, 1)


@pytest.mark.parametrize("bad, constraint", [
    ("long_id", "camis_length"),
    ("grade", "grade_valid"),
    ("flag", "critical_flag_valid"),
])
def test_column_constraints_fail(spark, tmp_path, bad, constraint):
    restaurants, inspections, violations = (list(x) for x in GOOD)
    if bad == "long_id":
        restaurants.append(restaurant("1234567890123"))
    if bad == "grade":
        inspections.append(inspection(9, "1", dt.date(2024, 2, 2), grade="X"))
    if bad == "flag":
        violations.append(violation(9, "1", flag="critical"))
    d = publish(spark, str(tmp_path), restaurants, inspections, violations)
    with pytest.raises(GateError):
        quality_jobs.check_column_constraints(spark, d)
    failing = [r.constraint_name for r in quality_jobs.check_column_constraints(spark, d, enforce=False).collect()
               if not r.ok]
    assert failing == [constraint]


def test_score_overflow_fails_the_load(spark, tmp_path):
    d = str(tmp_path / "feed")
    write_feed(feed(spark, [{"camis": "1", "inspection_date": iso("2024-01-01"), "score": "10000"}]), d)
    with pytest.raises(Exception, match="(?i)overflow|precision|cannot be represented"):
        refresh.daily_warehouse_refresh(spark, d, str(tmp_path / "wh"))
