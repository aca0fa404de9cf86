"""Alert on every restaurant closure once, as raw pulls land.

Each pull restates all earlier closures.  Every micro-batch therefore writes
only closures that no earlier batch has written.  The alerts themselves are
the memory: they outlast the stream's checkpoint, and a batch that is run
again after a failure replaces its own folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators import cleaning
from platecheck.plans.feed_sql import CLEAN_VALUES_SELECT
from platecheck.schemas import INSPECTION_KEY, LOAD_DATE
from platecheck.sinks.shared import file_stamp, path_exists, shared_work_dir
from platecheck.sources.snapshots import FEED_TABLE
from platecheck.sources.tables import table_path
from platecheck.streaming.pull_monitor import feed_stream

ALERT_SCHEMA = "camis string, inspection_date date, inspection_program string, inspection_type string, load_date string"

STREAMING_CLOSURE_ALERTS_SQL = f"""
WITH src AS (SELECT * FROM inspection_feed), vals AS ({CLEAN_VALUES_SELECT})
SELECT camis, CAST(inspection_date AS DATE) AS inspection_date, inspection_program, inspection_type, min(load_date) AS load_date
FROM vals WHERE is_closed AND camis IS NOT NULL AND inspection_date <= CAST(load_date AS TIMESTAMP)
GROUP BY ALL
"""


def closures(rows: DataFrame) -> DataFrame:
    """The closures that raw rows report, one row each, with the first pull among them that does.

    Dates after a row's own pull are errors and report nothing.
    """
    date, _ = cleaning.inspection_date(F.col("inspection_date"))
    program, kind = cleaning.split_inspection_type(F.col("inspection_type"))
    found = rows.where(cleaning.action(F.col("action"))[1]).select(
        cleaning.camis(F.col("camis")).alias("camis"), date.alias("at"), program.alias("inspection_program"), kind.alias("inspection_type"), LOAD_DATE
    )
    on_time = found.where(F.col("camis").isNotNull() & (F.col("at") <= F.col(LOAD_DATE).cast("timestamp_ntz")))
    return on_time.withColumn("inspection_date", F.col("at").cast("date")).groupBy(*INSPECTION_KEY).agg(F.min(LOAD_DATE).alias(LOAD_DATE))


def run_closure_alerts(spark: SparkSession, source: str, state_dir: str, stamp: str = "", files_per_batch: int | None = None) -> DataFrame:
    """Process every feed file of ``source`` not yet seen, then return all alerts so far.

    ``stamp`` tells contents of a rewritten ``source`` apart: with a new one
    all of it is read again, and only new closures are added.
    """
    out = f"{state_dir.rstrip('/')}/alerts"
    name = f"s{stamp}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = closures(batch)
        session = batch.sparkSession
        if path_exists(session, out):
            earlier = session.read.schema(f"{ALERT_SCHEMA}, stamp string, batch_id long").parquet(out)
            earlier = earlier.where((F.col("stamp") != name) | (F.col("batch_id") < batch_id)).alias("e")
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in INSPECTION_KEY]
            new = new.alias("n").join(earlier, same, "left_anti")
        new.write.mode("overwrite").parquet(f"{out}/stamp={name}/batch_id={batch_id}")

    (
        feed_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint-{name}").trigger(availableNow=True).start().awaitTermination()
    )
    if not path_exists(spark, out):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(out).select(*INSPECTION_KEY, LOAD_DATE)


def streaming_closure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure alerts over the feed of ``data_dir``; a rerun resumes where the last one stopped."""
    source = table_path(data_dir, FEED_TABLE)
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return run_closure_alerts(spark, source, f"{shared_work_dir(spark)}/closure_alerts/{key}", file_stamp(spark, source))
