"""Watch raw pulls as they land, with Structured Streaming.

New Parquet files of the feed are read as a stream.  A stateful aggregation
keeps one small state row per (load_date, cleaned camis) - distributed over
the state store's partitions, never one group per pull - holding row count,
bad dates and the earliest load stamp.  Each micro-batch writes the keys it
updated to ``<state_dir>/batches/batch_id=<n>`` (overwritten if the batch is
replayed, so output is exactly once), and the checkpoint records which
files and batches are done, so a restarted query counts every row once.

The per-pull summary is a batch aggregation over those outputs: for each
key the row of its latest batch is its final state.  Each run also writes
that latest-per-key table as a compaction tagged with the last batch it
covers; the next run reads the newest compaction plus only the newer batch
folders, so the summary's input tracks the number of restaurants, not the
length of the stream's history.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators import cleaning
from platecheck.schemas import FEED_SCHEMA, LOAD_DATE, LOADED_AT
from platecheck.sinks.shared import file_stamp, shared_work_dir
from platecheck.sources.snapshots import FEED_TABLE
from platecheck.sources.tables import table_path


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` (a file, a folder or dated folders) as a
    stream; all new files make one batch unless ``files_per_batch`` is set."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    folder, _, name = source.rstrip("/").rpartition("/")
    if [path.rpartition("/")[2] for path in spark.read.schema(FEED_SCHEMA).parquet(source).inputFiles()] == [name]:
        # Streams read folders only, so a single file is picked from its folder.
        reader, source = reader.option("pathGlobFilter", name), folder
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def per_restaurant_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregation keyed by (load_date, cleaned camis)."""
    date, uninspected = cleaning.inspection_date(F.col("inspection_date"))
    rows = stream.select(
        LOAD_DATE,
        cleaning.camis(F.col("camis")).alias("camis"),
        (date.isNull() & ~uninspected).alias("_bad_date"),
        LOADED_AT,
    )
    return rows.groupBy(LOAD_DATE, "camis").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_bad_date").alias("bad_dates"),
        F.min(LOADED_AT).alias("loaded_at"),
    )


STATE_COLS = [LOAD_DATE, "camis", "rows", "bad_dates", "loaded_at", "batch_id"]


def latest_per_key(batches: DataFrame) -> DataFrame:
    """The newest state row of every (load_date, camis) key."""
    final = batches.groupBy(LOAD_DATE, "camis").agg(
        F.max_by(F.struct("rows", "bad_dates", "loaded_at", "batch_id"), F.col("batch_id")).alias("_s")
    )
    return final.select(LOAD_DATE, "camis", "_s.rows", "_s.bad_dates", "_s.loaded_at", "_s.batch_id")


def summarize(state: DataFrame) -> DataFrame:
    """Per pull: rows, invalid ids, bad dates, restaurants, first load stamp,
    from one state row per (load_date, camis)."""
    return state.groupBy(LOAD_DATE).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("camis").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias(
            "invalid_camis"
        ),
        F.sum("bad_dates").cast("long").alias("bad_dates"),
        F.count("camis").cast("long").alias("restaurants"),
        F.min("loaded_at").alias("loaded_at"),
    )


SUMMARY_SCHEMA = (
    "load_date string, rows bigint, invalid_camis bigint, bad_dates bigint, restaurants bigint, loaded_at timestamp"
)


def run_pull_monitor(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every feed file of ``source`` not yet seen, then return the per-pull summary."""
    out = f"{state_dir.rstrip('/')}/batches"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        per_restaurant_counts(feed_stream(spark, source, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        batches = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_SCHEMA)

    compacted_root = f"{state_dir.rstrip('/')}/compacted"
    covered, previous = -1, None
    try:
        compactions = spark.read.parquet(compacted_root)
        # Only committed writes are visible; of several runs covering the
        # same batch (identical rows), one is read.
        pick = compactions.groupBy("upto", "run").count().orderBy(F.col("upto").desc(), "run").first()
        covered = pick["upto"]
        previous = compactions.where((F.col("upto") == F.lit(covered)) & (F.col("run") == F.lit(pick["run"])))
        previous = previous.select(*STATE_COLS)
    except AnalysisException:
        pass
    newer = batches.where(F.col("batch_id") > F.lit(covered)).select(*STATE_COLS)
    last = newer.agg(F.max("batch_id")).first()[0]
    if last is None:
        return summarize(previous) if previous is not None else spark.createDataFrame([], SUMMARY_SCHEMA)
    state = latest_per_key(newer if previous is None else previous.unionByName(newer))
    target = f"{compacted_root}/upto={last}/run=r{uuid.uuid4().hex}"
    state.write.parquet(target)
    return summarize(spark.read.parquet(target).select(*STATE_COLS))


# Version of the state folder layout (checkpoint, batches, compactions).
# A new layout starts from a fresh checkpoint instead of reading old state.
STATE_LAYOUT = "layout3"


def streaming_pull_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull monitor over the feed of ``data_dir``; its checkpoint lives in
    the shared checkpoint folder, keyed by the source and the state layout,
    so a rerun resumes where the last run stopped.  Streams take each path once;
    a feed in a single file is therefore read anew when the file was rewritten."""
    source = table_path(data_dir, FEED_TABLE)
    key = hashlib.sha1(f"{source} {file_stamp(spark, source)}".encode()).hexdigest()[:16]
    state_dir = f"{shared_work_dir(spark)}/pull_monitor/{STATE_LAYOUT}-{key}"
    return run_pull_monitor(spark, source, state_dir)
