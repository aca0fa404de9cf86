"""Raw pulls of the inspection feed: scanning the latest or a named one,
and writing a new dated snapshot.

A pull is identified by its ``load_date`` text (``yyyy-MM-dd``), so the
greatest value is the newest pull.  The date is resolved first and then
applied as a literal filter, which Spark turns into partition pruning for a
``load_date=...`` directory layout and into a pushed Parquet filter (row-group
skipping) for a single file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.schemas import LOAD_DATE, LOADED_AT
from platecheck.sources.tables import read_table

FEED_TABLE = "inspection_feed"


class NoPullError(LookupError):
    """Raised when the feed holds no pull, or not the requested one."""


def _text_dates(feed: DataFrame) -> DataFrame:
    """``load_date`` as ``yyyy-MM-dd`` text.

    Partition discovery types it as a date in ``load_date=...`` folders.
    Filters on the text still prune those, because they reference the
    partition column only.
    """
    if feed.schema[LOAD_DATE].dataType.typeName() == "string":
        return feed
    return feed.withColumn(LOAD_DATE, F.date_format(F.col(LOAD_DATE), "yyyy-MM-dd"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pull of the raw feed, stored as one file, a folder or dated folders."""
    return _text_dates(read_table(spark, data_dir, FEED_TABLE))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every pull stored under ``root`` by :func:`write_raw_snapshot`."""
    return _text_dates(spark.read.parquet(root))


def read_snapshot(spark: SparkSession, root: str, load_date: str) -> DataFrame:
    """One pull stored under ``root``, with the columns of that pull alone."""
    return _text_dates(spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/{LOAD_DATE}={load_date}"))


def load_dates(feed: DataFrame, limit: int | None = None) -> list[str]:
    """Distinct pull dates, newest first (only the small key column is read)."""
    dates = feed.select(LOAD_DATE).where(F.col(LOAD_DATE).isNotNull()).distinct()
    dates = dates.orderBy(F.col(LOAD_DATE).desc())
    if limit is not None:
        dates = dates.limit(limit)
    return [r[0] for r in dates.collect()]


def latest_load_date(feed: DataFrame) -> str:
    """The newest ``load_date``; raises :class:`NoPullError` when there is none."""
    latest = feed.agg(F.max(LOAD_DATE).alias("d")).first()["d"]
    if latest is None:
        raise NoPullError("the feed holds no pull")
    return latest


def pull(feed: DataFrame, load_date: str) -> DataFrame:
    """Rows of one pull, selected with a literal (prunable) filter."""
    return feed.where(F.col(LOAD_DATE) == F.lit(load_date))


def latest_pull(feed: DataFrame) -> tuple[DataFrame, str]:
    """The newest pull and its date."""
    d = latest_load_date(feed)
    return pull(feed, d), d


def named_pull(feed: DataFrame, load_date: str) -> DataFrame:
    """One earlier pull; raises :class:`NoPullError` when it has no rows."""
    rows = pull(feed, load_date)
    if rows.select(F.lit(1)).limit(1).count() == 0:
        raise NoPullError(f"no pull with load_date {load_date}")
    return rows


def write_raw_snapshot(
    records: DataFrame,
    root: str,
    load_date: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> str:
    """Store one pull as the ``load_date=...`` partition of ``root``.

    Adds one UTC ``_loaded_at`` stamp for the whole pull.  A rerun on the same
    day replaces that day's partition only (dynamic partition overwrite);
    other days are untouched.  Returns the partition path.
    """
    load_date = load_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    out = records.withColumn(LOADED_AT, F.lit(loaded_at).cast("timestamp")).withColumn(
        LOAD_DATE, F.lit(load_date)
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE)
        .parquet(root)
    )
    return f"{root.rstrip('/')}/{LOAD_DATE}={load_date}"
