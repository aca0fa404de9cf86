"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no ring or
assignment table is kept, and with one more shard only the share of rows that
the new shard needs is moved, all of them into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.numbering import numbered
from platecheck.llm.shingles import scramble

#: Multiplier of the 64-bit linear congruential generator that draws the jumps.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards`` - 1 of each 64-bit key.

    A key's shard changes at growing shard counts drawn from the key; its
    shard is the last of these below ``shards``.
    """
    state = scramble(keys.astype(np.int64).view(np.uint64) + np.uint64(1))
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = np.minimum((shard[moving] + 1) * (2.0**31 / draw), 2.0**62).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def _deal(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(jump_shards(keys, shards).astype(np.int32)), pa.array(jump_shards(keys, shards + 1).astype(np.int32))],
            names=[*batch.schema.names[1:], "shard", "grown_shard"],
        )


def assign_shards(df: DataFrame, key_column: str, shards: int) -> DataFrame:
    """``df`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, whatever their
    order in the input.  Keys are integers; a null key counts as -1.  Rows
    with equal keys share a shard.  Columns of ``df`` with the names of the
    added ones are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    kept = df.drop("shard", "grown_shard", "slot")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    dealt = df.select(F.col(key_column).cast("long").alias("_key"), *kept.columns).mapInArrow(
        partial(_deal, shards), f"{schema}, shard int, grown_shard int"
    )
    return numbered(dealt, ["shard"], kept.columns, "slot")


def write_shards(df: DataFrame, key_column: str, shards: int, path: str) -> None:
    """Write ``df`` as Parquet with one folder ``shard=N`` for each shard."""
    assign_shards(df, key_column, shards).drop("grown_shard", "slot").write.partitionBy("shard").parquet(path)
