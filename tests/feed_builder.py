"""Builds small raw feeds for tests: every column text, as a pull delivers it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from platecheck.schemas import FEED_SCHEMA, RAW_TEXT_COLS

LOADED_AT = dt.datetime(2026, 9, 1, 6, 0, tzinfo=dt.timezone.utc)


def iso(day: str) -> str:
    return f"{day}T00:00:00.000"


def feed(spark: SparkSession, rows: list[dict], load_date: str = "2026-09-01", start_id: int = 1) -> DataFrame:
    """One pull from dicts of raw values; missing keys are NULL.

    ``_row_id`` follows list order unless a row gives its own.
    """
    records = []
    for i, r in enumerate(rows):
        rid = r.get("_row_id", start_id + i)
        records.append(
            (rid, *[r.get(c) for c in RAW_TEXT_COLS], None, LOADED_AT, r.get("load_date", load_date))
        )
    return spark.createDataFrame(records, FEED_SCHEMA)


def write_feed(df: DataFrame, data_dir: str) -> str:
    path = os.path.join(data_dir, "inspection_feed.parquet")
    df.write.mode("overwrite").parquet(path)
    return data_dir
