"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected on random directions; the quantised
projections of a table make up a bucket.  Only vectors that share a bucket in
some table are compared, by exact cosine.  For unit vectors the distance
follows from the cosine, and with it the chance to share a bucket: with the
default parameters pairs of cosine 0.9 are found with probability 0.95, pairs
of 0.95 with 0.997 and pairs of 0.97 with 0.9998.

A bucket also holds unrelated vectors.  Only ids and short sketches are sent to
the buckets; those whose sketches are alike form groups, and a group found in
several tables fetches its vectors once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.components import connected_components
from platecheck.llm.shingles import STEP, scramble
from platecheck.llm.staging import staged

#: Tables, projections in each, and the width of a quantised step.
TABLES, PROJECTIONS, WIDTH = 20, 10, 2.0
#: Vectors compared at once; larger buckets are compared block by block.
BLOCK = 1024
#: Signs of random projections in a sketch, and the standard deviations by which linked ones may differ more than expected.
#: This costs one in about 2,000 pairs right at the threshold, far fewer than the buckets do, and none that are clearly above it.
SKETCH_BITS, SLACK = 128, 3.5
#: One in so many vectors is counted to find crowded buckets.
SAMPLED = 64
#: Alike pairs held before they are merged into groups.
HELD_PAIRS = 1 << 21


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash(seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with its ``buckets``, one per table, and its sketch in two integers."""
    draws: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("vector")], int)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            if size not in draws:
                random = np.random.default_rng([seed, size])
                draws[size] = (random.standard_normal((size, TABLES * PROJECTIONS)), random.uniform(0, WIDTH, TABLES * PROJECTIONS),
                               random.standard_normal((size, SKETCH_BITS)))
            directions, shifts, signs = draws[size]
            for first in range(0, part.num_rows, 1000):
                rows = part.slice(first, 1000)
                vectors = _unit(rows.column("vector"))
                steps = np.floor((vectors @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
                codes = np.full((rows.num_rows, TABLES), np.uint64(size))
                for k in range(PROJECTIONS):
                    codes = codes * STEP + steps.reshape(-1, TABLES, PROJECTIONS)[:, :, k]
                codes = scramble(scramble(codes) + np.arange(TABLES, dtype=np.uint64) * STEP)
                sketch = np.packbits(vectors @ signs > 0, axis=1).view(np.int64)
                ends = pa.array(np.arange(0, codes.size + 1, TABLES, dtype=np.int32))
                yield pa.record_batch({
                    **{c: rows.column(c) for c in ("node", "copies", "vector")},
                    "buckets": pa.ListArray.from_arrays(ends, pa.array(codes.ravel().view(np.int64))),
                    "sketch_a": pa.array(sketch[:, 0]), "sketch_b": pa.array(sketch[:, 1]),
                })


def merge_pairs(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of 0 to ``size`` - 1 that each can reach over the pairs (a, b)."""
    low = np.arange(size)
    while True:
        least = np.minimum(low[a], low[b])
        near = low.copy()
        np.minimum.at(near, a, least)
        np.minimum.at(near, b, least)
        near = near[near]
        if (near == low).all():
            return low
        low = near


def _alike(rows: pa.Table, most: int) -> pa.RecordBatch | None:
    """Groups of vectors whose sketches differ in at most ``most`` bits, over the whole units in ``rows``."""
    unit, node, place, *sketch = (rows.column(c).to_numpy() for c in ("unit", "node", "place", "sketch_a", "sketch_b"))
    side = place % 4
    pairs, held = [], 0
    left, ahead = np.arange(len(unit)), 0
    while True:
        # Rows of a unit are neighbours: each is compared with the next, the one after it, and so on.
        ahead += 1
        left = left[:np.searchsorted(left, len(unit) - ahead)]
        left = left[unit[left] == unit[left + ahead]]
        if not len(left):
            break
        other = left + ahead
        differ = sum(np.bitwise_count((s[left] ^ s[other]).view(np.uint64)).astype(np.int16) for s in sketch)
        near = (differ <= most) & ((side[left] == 0) | (side[left] != side[other]))
        pairs.append(np.stack([left[near], other[near]]))
        held += int(near.sum())
        if held > HELD_PAIRS:
            low = merge_pairs(len(unit), *np.concatenate(pairs, axis=1))
            some = np.flatnonzero(low != np.arange(len(unit)))
            pairs, held = [np.stack([low[some], some])], 0
    if not pairs or not len((found := np.concatenate(pairs, axis=1))[0]):
        return None
    low = merge_pairs(len(unit), *found)
    members = np.unique(found)
    members = members[np.argsort(low[members], kind="stable")]
    starts = np.flatnonzero(np.diff(low[members], prepend=-1))
    # Independent of the members' order and of the table, so equal groups have equal keys.
    each = scramble(node[members].view(np.uint64) + side[members].astype(np.uint64) * STEP)
    keys = np.repeat(np.add.reduceat(each, starts), np.diff(starts, append=len(members)))
    return pa.record_batch({
        "group": keys.view(np.int64), "node": node[members], "side": side[members].astype(np.int32),
        "tables": np.int64(1) << (place[members] // 4).astype(np.int64),
    })


def _compare(threshold: float, rows: pa.Table) -> pa.RecordBatch | None:
    """Links within one group."""
    vectors = _unit(rows.column("vector").combine_chunks())
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    side = rows.column("side").to_numpy()
    if side[0]:
        linked &= side[:, None] != side[None, :]
    if not linked.any():
        return None
    node = rows.column("node").to_numpy()
    # Each pair counts once: in the group that it belongs to in the first table whose bucket it shares.
    buckets = rows.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    tables = rows.column("tables")[0].as_py()
    counted, fresh = np.zeros_like(linked), linked.copy()
    for t in range(TABLES):
        shared = fresh & (buckets[:, None, t] == buckets[None, :, t])
        fresh &= ~shared
        if tables >> t & 1:
            counted |= shared
    links = counted @ rows.column("copies").to_numpy().astype(np.float64)
    a, b = np.nonzero(linked)
    order = np.argsort(node)
    rank = np.argsort(order)
    low = node[order][merge_pairs(len(node), rank[a], rank[b])[rank]]
    some = linked.any(axis=1)
    return pa.record_batch({"node": node[some], "links": links[some].astype(np.int64), "low": low[some]})


def _together(key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in tables that hold all rows of each key in them, and the bounds of the keys; equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        keys = table.column(key).to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if bounds[-1]:
            yield table.slice(0, bounds[-1]), bounds
        held = table.slice(bounds[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.array([0, table.num_rows])


def _screen(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, _ in _together("unit", batches):
        if found := _alike(table, most):
            yield found


def _link(threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in _together("group", batches):
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1 and (found := _compare(threshold, table.slice(a, b - a))):
                yield found


def alike_groups(hashed: DataFrame, threshold: float) -> DataFrame:
    """``group``, ``node``, ``side`` and ``tables`` (a bit for each) of vectors that share a bucket and have like sketches.

    A crowded bucket is split: each unit of work holds one block or two.  With
    two, ``side`` tells them apart and only pairs across them count.
    """
    rows = hashed.select("node", "sketch_a", "sketch_b", F.posexplode("buckets").alias("table", "bucket"))
    counts = rows.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SAMPLED)) == 0).groupBy("bucket").count()
    crowded = staged(
        counts.where(F.col("count") * SAMPLED > BLOCK).select("bucket", F.ceil(F.col("count") * SAMPLED / BLOCK).cast("int").alias("blocks")), "crowded"
    )
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = rows.join(crowded, "bucket", "left").withColumn("block", F.coalesce(block, F.lit(0))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    )
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    unit = F.when(F.col("blocks").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    units = dealt.select(unit.alias("unit"), "node", "sketch_a", "sketch_b", (F.col("table") * 4 + side).alias("place"))
    differ = np.arccos(threshold) / np.pi
    most = int(SKETCH_BITS * differ + SLACK * np.sqrt(SKETCH_BITS * differ * (1 - differ)))
    found = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(partial(_screen, most), "group long, node long, side int, tables long")
    return found.groupBy("group", "node", "side").agg(F.bit_or("tables").alias("tables"))


def embedding_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     threshold: float = 0.9, seed: int = 7) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns one row per row of ``vectors``: ``id_column``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest id reachable over links,
    its own included) and ``kept`` (it is that id).  Null, empty and zero
    vectors and those with null or non-finite components link with nothing, as
    do rows with a null id.  Equal vectors are compared once.  Different
    vectors that share an id link each on their own.  Vectors of different
    lengths don't link.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    prints = [F.xxhash64("vector").alias("p"), F.xxhash64(F.lit(1), "vector").alias("q")]
    marked = rows.select("id", "vector", F.coalesce(usable, F.lit(False)).alias("usable"), *prints)
    # A vector's node is its hash, as different vectors may share an id.
    distinct = marked.where("usable").groupBy("p", "q").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    distinct = staged(distinct.withColumn("node", F.xxhash64("p", "q")), "distinct")
    kind = dict(rows.dtypes)["vector"]
    hashed = staged(distinct.select("node", "copies", "vector").mapInArrow(
        partial(_hash, seed), f"node long, copies long, vector {kind}, buckets array<long>, sketch_a long, sketch_b long"
    ), "hashed")
    alike = staged(alike_groups(hashed, threshold), "alike")
    found = staged(
        alike.join(hashed.select("node", "copies", "vector", "buckets"), "node").repartition("group").sortWithinPartitions("group")
        .mapInArrow(partial(_link, threshold), "node long, links long, low long"), "neighbours",
    )
    groups = staged(connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b"))), "groups")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.select("p", "q", "first", "copies", "node")
    lowest = groups.join(nodes, "node").groupBy("component").agg(F.min("first").alias("lowest"))
    known = nodes.join(links, "node", "left").join(groups.join(lowest, "component"), "node", "left")
    component = F.coalesce("lowest", "first", "id")
    return marked.select("id", "usable", "p", "q").join(known.withColumn("usable", F.lit(True)), ["p", "q", "usable"], "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
