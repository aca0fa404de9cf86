"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path for one table or folder of this run.

    It lies under ``spark.checkpoint.dir``; where that is unset, under the
    session's warehouse folder, which is shared too.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The copy cuts the lineage, survives lost executors and gives later joins
    a size that Spark knows before it plans them.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_from_text(df: DataFrame, keep: list[str], text_column: str, function: Callable, added: str) -> DataFrame:
    """The ``keep`` columns and those that ``function`` derives from the text.

    ``function(text_at, kept, batches)`` gets Arrow batches whose first
    ``kept`` columns are to be returned; the text, sent once, is at ``text_at``.
    """
    sent = [*keep, *([] if text_column in keep else [text_column])]
    # Under neutral names, as a kept column may be called like an added one.
    columns = df.select(*sent).toDF(*[f"_{k}" for k in range(len(sent))])
    schema = [f"{f.name} {f.dataType.simpleString()}" for f in columns.schema.fields[:len(keep)]]
    found = columns.mapInArrow(partial(function, sent.index(text_column), len(keep)), ", ".join([*schema, added]))
    return found.toDF(*keep, *found.columns[len(keep):])
