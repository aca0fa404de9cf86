"""Jobs without reference SQL, checked against plain Python over the files."""

from __future__ import annotations

import json
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from platecheck.plans import cleaning_jobs, feed_sql, mart_jobs, quality_jobs
from platecheck.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_snapshot_scan_round_trip(spark, data_root, folder):
    path = os.path.join(data_root, folder, "inspection_feed.parquet")
    rows = pq.read_table(path).to_pylist()
    latest = max(r["load_date"] for r in rows)
    expected = sorted((r["_row_id"], r["camis"], r["inspection_date"]) for r in rows if r["load_date"] == latest)
    got = cleaning_jobs.latest_snapshot_scan(spark, os.path.join(data_root, folder))
    assert got.columns[0] == "_row_id" and got.columns[-3:] == ["location", "_loaded_at", "load_date"]
    assert sorted((r._row_id, r.camis, r.inspection_date) for r in got.collect()) == expected


def test_cleaning_metrics_against_duckdb(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.metric: r.value for r in quality_jobs.cleaning_metrics(spark, data_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW inspection_feed AS SELECT * FROM read_parquet('{data_dir}/inspection_feed.parquet')")
    sql = f"""{feed_sql.ROUTED_CTES}
    SELECT (SELECT count(*) FROM pull) - (SELECT count(*) FROM dedup) AS duplicates_dropped,
           (SELECT count(*) FILTER (WHERE camis IS NULL) FROM vals) AS camis_missing,
           (SELECT count(*) FILTER (WHERE is_closed) FROM vals) AS closures,
           (SELECT count(*) FILTER (WHERE is_uninspected) FROM vals) AS uninspected,
           (SELECT count(*) FILTER (WHERE phone IS NULL) FROM vals) AS phone_missing,
           (SELECT count(*) FILTER (WHERE dba IS NULL) FROM cleaned) AS dba_still_missing,
           (SELECT count(*) FILTER (WHERE dba IS NULL) FROM vals)
             - (SELECT count(*) FILTER (WHERE dba IS NULL) FROM cleaned) AS dba_backfilled,
           (SELECT count(*) FILTER (WHERE grade_date IS NULL) FROM dedup) AS grade_date_missing
    """
    row = con.sql(sql).fetchall()[0]
    names = ["duplicates_dropped", "camis_missing", "closures", "uninspected", "phone_missing",
             "dba_still_missing", "dba_backfilled", "grade_date_missing"]
    assert {n: got[n] for n in names} == dict(zip(names, row))
    assert got["nested_columns_dropped"] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_pest_case_equals_trying_all(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    violations = read_table(spark, data_dir, "published_violation").collect()
    newest = max(r.inspection_date for r in violations if r.inspection_date)
    cited: dict = {}
    for r in violations:
        text = (r.violation_description or "").lower()
        if r.inspection_date and (newest - r.inspection_date).days < 365 and any(w in text for w in ("mice", "roaches", "pests")):
            cited[r.camis] = max(r.inspection_date, cited.get(r.camis, r.inspection_date))
    placed = [r for r in read_table(spark, data_dir, "published_restaurant").collect() if r.latitude is not None and r.longitude is not None]
    cases = sorted((r.camis, float(r.latitude), float(r.longitude)) for r in placed if r.camis in cited)
    names, lat, lon = np.array([c[0] for c in cases]), *np.radians([c[1:] for c in cases]).T
    found = {r.camis: r for r in mart_jobs.nearest_pest_case(spark, data_dir).collect()}
    assert len(found) == len(placed)
    for r in placed:
        a, b = np.radians([float(r.latitude), float(r.longitude)])
        away = 2 * 6_371_000 * np.arcsin(np.sqrt(np.sin((lat - a) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2))
        away[names == r.camis] = np.inf
        first = names[np.flatnonzero(away <= away.min() + 0.001)[0]]
        row = found[r.camis]
        assert (row.has_case, row.nearest_camis, row.nearest_cited_on) == (r.camis in cited, first, cited[first])
        assert row.distance_m == pytest.approx(away.min(), abs=1e-4)
