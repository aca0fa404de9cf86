"""Plan shapes the jobs rely on at scale: filters and column pruning reach
the scan, per-key choices aggregate partially before the shuffle, and
top-k windows are limited on both sides of the exchange."""

from __future__ import annotations

import os

import pytest

from platecheck.plans import analytics, build_jobs, history_jobs, mart_jobs, quality_jobs


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_pull_filter_is_pushed_to_the_scan(spark, small, capsys):
    plan = plan_of(build_jobs.dedup_exact_rows(spark, small), capsys)
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date," in plan


def test_dedup_aggregates_partially_before_the_shuffle(spark, small, capsys):
    plan = plan_of(build_jobs.dedup_exact_rows(spark, small), capsys)
    assert "partial_min(_row_id" in plan and "partial_count(1)" in plan


def test_pest_cases_are_not_broadcast(spark, small, capsys):
    assert "BroadcastExchange" not in plan_of(mart_jobs.nearest_pest_case(spark, small), capsys)


def shuffled_by(plan: str) -> str:
    return "\n".join(line for line in plan.splitlines() if "hashpartitioning" in line)


def test_history_shuffles_only_the_columns_it_needs(spark, small, capsys):
    plan = shuffled_by(plan_of(history_jobs.restaurant_history(spark, small), capsys))
    assert "cuisine_description" in plan and "violation_description" not in plan


def test_copies_are_counted_without_shuffling_texts(spark, small, capsys):
    plan = shuffled_by(plan_of(build_jobs.dedup_exact_rows(spark, small), capsys))
    assert "_print" in plan and "violation_description" not in plan


def test_quality_checks_group_by_a_hash_of_the_texts(spark, small, capsys):
    plan = shuffled_by(plan_of(quality_jobs.quality_report(spark, small), capsys))
    assert "_failed" in plan and "_print" in plan


def test_first_and_latest_rows_aggregate_partially(spark, small, capsys):
    dim = plan_of(build_jobs.build_dim_restaurant(spark, small), capsys)
    assert "partial_max(" in dim
    fact = plan_of(build_jobs.build_fct_inspection(spark, small), capsys)
    assert "partial_min(" in fact


def test_analysis_reads_only_needed_columns(spark, small, capsys):
    plan = plan_of(analytics.grades_by_borough(spark, small), capsys)
    schemas = [line.strip() for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert "ReadSchema: struct<camis:string,grade:string>" in schemas
    assert "ReadSchema: struct<camis:string,boro:string>" in schemas


def test_facts_are_counted_per_restaurant_before_the_join(spark, small, capsys):
    for df in (analytics.score_by_cuisine(spark, small), analytics.critical_share_by_cuisine(spark, small)):
        plan = plan_of(df, capsys)
        keys = [line.strip() for line in plan.splitlines() if line.strip().startswith("Keys [1]: [camis")]
        assert keys, "facts must be aggregated per restaurant before joining the dimension"


def test_top_k_windows_are_limited_before_the_exchange(spark, small, capsys):
    for df in (analytics.violation_codes_by_borough(spark, small), quality_jobs.unparseable_date_samples(spark, small)):
        plan = plan_of(df, capsys)
        assert plan.count("WindowGroupLimit") >= 2
