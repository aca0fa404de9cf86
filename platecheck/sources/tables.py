"""Reading the named Parquet tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``.

    A table is either a single ``name.parquet`` file or a directory of that
    name (a partitioned dataset); both read the same way.
    """
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table.  Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))
