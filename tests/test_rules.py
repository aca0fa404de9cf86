"""Edge cases of each cleaning and routing rule, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platecheck.functions.rounding import rounded_ratio
from platecheck.functions.text import squish, strip
from platecheck.operators import cleaning, structure
from platecheck.operators.quarantine import route
from platecheck.plans.pipeline import PullRows
from tests.feed_builder import feed, iso


def values(spark, rows):
    return {r["_row_id"]: r for r in cleaning.clean_values(feed(spark, rows)).collect()}


def cleaned(spark, rows):
    return {r["_row_id"]: r for r in cleaning.clean_rows(feed(spark, rows)).collect()}


def one(spark, col, raw_values, extra=None):
    rows = [{col: v, **(extra or {})} for v in raw_values]
    got = values(spark, rows)
    return [got[i + 1] for i in range(len(raw_values))]


def test_strip_and_squish_unicode(spark):
    df = spark.createDataFrame([("  a \t　",), ("  x    y ",), (" ",), (None,)], "s string")
    got = df.select(strip("s").alias("t"), squish("s").alias("q")).collect()
    assert [r.t for r in got] == ["a", "x    y", "", None]
    assert [r.q for r in got] == ["a", "x y", None, None]


def test_camis(spark):
    got = one(spark, "camis", [" 007 ", "12a", "1.0", "-1", "", None, " 42\t", "٣"])
    assert [r.camis for r in got] == ["007", None, None, None, None, None, "42", None]


def test_name_backfill_first_non_null_by_source_order(spark):
    rows = [
        {"camis": "1", "dba": None},
        {"camis": "1", "dba": " joe's \t grill"},
        {"camis": "1", "dba": "other"},
        {"camis": None, "dba": None},
        {"camis": "x9", "dba": None},
    ]
    got = cleaned(spark, rows)
    assert [got[i].dba for i in range(1, 6)] == ["JOE'S GRILL", "JOE'S GRILL", "OTHER", None, None]


def test_boro(spark):
    got = one(spark, "boro", [" Bronx ", "BRONX", "0", "Staten  Island", "Staten Island", None])
    assert [r.boro for r in got] == ["Bronx", None, None, None, "Staten Island", None]


def test_address_upper_squish(spark):
    got = one(spark, "street", [" w  42 st ", "  ", "straße"])
    assert [r.street for r in got] == ["W 42 ST", None, "STRASSE"]


def test_zipcode_and_backfill(spark):
    rows = [
        {"camis": "5", "zipcode": "1234"},
        {"camis": "5", "zipcode": "10001-1234"},
        {"camis": "5", "zipcode": " 01234 "},
        {"camis": "5", "zipcode": "N/A"},
        {"camis": "6", "zipcode": "N/A"},
    ]
    got = cleaned(spark, rows)
    assert [got[i].zipcode for i in range(1, 6)] == ["01234", "01234", "01234", "01234", None]


def test_coordinates_pairwise(spark):
    pairs = [("40.4", "-73.6"), ("0", "0"), ("40.7", None), ("41.01", "-74"), ("x", "-74"), ("NaN", "-74"),
             ("inf", "-74"), (" 40.7 ", "-7.39e1")]
    rows = [{"latitude": a, "longitude": b} for a, b in pairs]
    got = values(spark, rows)
    out = [(got[i].latitude, got[i].longitude) for i in range(1, len(pairs) + 1)]
    assert out == [(40.4, -73.6), (None, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (40.7, -73.9)]


def test_geography_codes(spark):
    got = one(spark, "bbl", ["12.0", "0.0", "0", "", "00", "007", "1.00", None])
    assert [r.bbl for r in got] == ["12", None, None, None, "00", "007", "1.00", None]


def test_phone(spark):
    got = one(spark, "phone", ["(212) 555-0100", "__________", "12125550100", None, "212.555.0100"])
    assert [r.phone for r in got] == ["212-555-0100", None, None, None, "212-555-0100"]


def test_inspection_date_and_sentinel(spark):
    raw = [iso("1900-01-01"), iso("2024-02-30"), None, iso("1900-01-02"), "2024", "2024-02-28 14:30",
           "not a date", " 2024-03-01T00:00:00.000 "]
    got = one(spark, "inspection_date", raw)
    assert [(r.inspection_date, r.is_uninspected) for r in got] == [
        (None, True),
        (None, False),
        (None, False),
        (dt.datetime(1900, 1, 2), False),
        (None, False),
        (dt.datetime(2024, 2, 28, 14, 30), False),
        (None, False),
        (dt.datetime(2024, 3, 1), False),
    ]


def test_split_inspection_type(spark):
    got = one(spark, "inspection_type", ["A / B / C", "A/B", " / B", None, "Cycle Inspection / Initial Inspection"])
    assert [(r.inspection_program, r.inspection_type) for r in got] == [
        ("A", "B / C"), ("A/B", None), (None, "B"), (None, None), ("Cycle Inspection", "Initial Inspection"),
    ]


def test_action_closure(spark):
    got = one(spark, "action", ["Re-closed  by DOHMH.", "Re-opened by DOHMH.", None, "Establishment Closed by DOHMH."])
    assert [(r.action, r.is_closed) for r in got] == [
        ("Re-closed by DOHMH.", True), ("Re-opened by DOHMH.", False), (None, False),
        ("Establishment Closed by DOHMH.", True),
    ]


def test_score(spark):
    got = one(spark, "score", ["0", "12.5", "-1", "n/a", "NaN", "12d", "inf", "", " 12.0 ", "0x1p3", None])
    assert [r.score for r in got] == [0.0, 12.5, None, None, None, None, None, None, 12.0, None, None]


def test_grade(spark):
    got = one(spark, "grade", [" b ", "G", "AB", "z", None])
    assert [r.grade for r in got] == ["B", None, None, "Z", None]


def test_secondary_dates(spark):
    got = one(spark, "grade_date", ["bad", iso("1900-01-01"), "pending", None])
    assert [r.grade_date for r in got] == [None, dt.datetime(1900, 1, 1), None, None]


def test_violation_keeps_row(spark):
    got = one(spark, "violation_code", [" 04l ", "", None])
    assert [r.violation_code for r in got] == ["04l", None, None]


def test_critical_flag(spark):
    got = one(spark, "critical_flag", ["Critical", "Not Critical", "Not Applicable", "critical", None])
    assert [(r.critical_flag, r.is_critical) for r in got] == [
        ("Critical", True), ("Not Critical", False), ("Not Applicable", None), (None, None), (None, None),
    ]


def test_column_names_and_nested(spark):
    df = spark.createDataFrame([(1, "a", (1.0,))], "` CAMIS ` int, Dba string, loc struct<x: double>")
    out = structure.drop_nested_columns(structure.normalize_column_names(df))
    assert out.columns == ["camis", "dba"]
    clash = spark.createDataFrame([(1, 2)], "`A` int, ` a` int")
    with pytest.raises(structure.SchemaError):
        structure.normalize_column_names(clash)


def test_dedup_exact_and_whitespace(spark):
    rows = [
        {"camis": "1", "dba": "A"},
        {"camis": "1", "dba": "A"},
        {"camis": "1", "dba": "A "},
        {"camis": "1", "dba": "A"},
    ]
    got = structure.dedup_exact_rows(structure.structure(feed(spark, rows))).select("_row_id", "copies").collect()
    assert sorted((r._row_id, r.copies) for r in got) == [(1, 3), (3, 1)]


def test_dedup_compares_all_columns_but_keeps_some(spark):
    rows = [{"camis": "1", "dba": "AB", "boro": "C"}, {"camis": "1", "dba": "A", "boro": "BC"}, {"camis": "1", "dba": "", "boro": None},
            {"camis": "1", "dba": None, "boro": ""}, {"camis": "1", "dba": "-", "boro": None}, {"camis": "1", "dba": "", "boro": None}]
    got = structure.dedup_exact_rows(structure.structure(feed(spark, rows)), keep=["camis"])
    assert got.columns == ["camis", "_row_id", "copies"]
    assert sorted((r._row_id, r.copies) for r in got.collect()) == [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1)]


def test_route_reasons(spark):
    rows = [
        {"camis": "x", "inspection_date": "junk"},
        {"camis": "1", "inspection_date": "junk"},
        {"camis": "1", "inspection_date": "2026-09-01T00:00:00"},
        {"camis": "1", "inspection_date": "2026-09-01T00:00:01"},
        {"camis": "1", "inspection_date": iso("1900-01-01")},
    ]
    got = {r._row_id: r.reject_reason for r in route(cleaning.clean_values(feed(spark, rows))).collect()}
    assert [got[i] for i in range(1, 6)] == [
        "invalid_camis", "invalid_inspection_date", None, "future_inspection_date", None,
    ]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1000, 20001), (0, 0), (-1, 8)], "n long, d long")
    got = [r.p for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 1).alias("p")).collect()]
    assert got == [12.5, 33.3, 66.7, 5.0, None, -12.5]


def test_column_rules_agree_with_pull_projection(spark, odd_dir):
    raw = PullRows.latest(spark, odd_dir).structured
    r = {c: F.col(c) for c in raw.columns}
    lat, lon = cleaning.coordinates(r["latitude"], r["longitude"])
    date, uninspected = cleaning.inspection_date(r["inspection_date"])
    program, kind = cleaning.split_inspection_type(r["inspection_type"])
    act, closed = cleaning.action(r["action"])
    flag, critical = cleaning.critical_flag(r["critical_flag"])
    per_rule = raw.select(
        "_row_id",
        cleaning.camis(r["camis"]).alias("camis"), cleaning.upper_name(r["dba"]).alias("dba"),
        cleaning.boro(r["boro"]).alias("boro"), cleaning.upper_name(r["street"]).alias("street"),
        cleaning.zipcode(r["zipcode"]).alias("zipcode"), cleaning.phone(r["phone"]).alias("phone"),
        lat.alias("latitude"), lon.alias("longitude"), cleaning.geography_code(r["bbl"]).alias("bbl"),
        date.alias("inspection_date"), uninspected.alias("is_uninspected"),
        program.alias("inspection_program"), kind.alias("inspection_type"),
        act.alias("action"), closed.alias("is_closed"), cleaning.score(r["score"]).alias("score"),
        cleaning.grade(r["grade"]).alias("grade"), flag.alias("critical_flag"), critical.alias("is_critical"),
    )
    staged = cleaning.clean_values(raw).select(*per_rule.columns)
    assert per_rule.exceptAll(staged).count() == 0
    assert staged.exceptAll(per_rule).count() == 0
