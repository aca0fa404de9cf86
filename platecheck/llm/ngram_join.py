"""Near-duplicate texts by an exact Jaccard join on word n-grams.

The join finds every pair of texts whose n-gram sets reach the threshold
without comparing all pairs:

* Texts with the same set are one node from the start, however many copies.
* N-grams are ordered rare first; two similar sets must share one of their
  first few (prefix filter), at positions that leave room for the overlap
  (positional filter), with sizes close enough (length filter) and with
  similar counts over a partition of the n-gram space (suffix filter).
* What is asked for are groups, so a pair that is already connected needs no
  check.  First every node is compared with one well-connected partner; then
  all candidate pairs across the groups found so far are verified, once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecheck.llm.components import connected_components
from platecheck.llm.shingles import find_words, scramble, shingle_sets, text_slices
from platecheck.llm.staging import staged

#: Cells of the table that estimates how often an n-gram occurs, and the
#: cells sent in one row.  The estimate only orders n-grams; any order is right.
CELLS, BLOCK = 1 << 18, 1 << 14
CELL_SHIFT = np.uint64(46)
#: An n-gram estimated above this many rows (and twice the mean) is spread over tasks.
SPREAD_ROWS, SPREAD = 20_000, 64
#: Parts of the n-gram space whose counts the suffix filter compares.
PARTS = 512
#: Partners that a text is compared with in one place.
PARTNERS = 256


def _fingerprints(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its set's size and fingerprint; at the end, this task's n-gram counts by cell."""
    cells = np.zeros(CELLS, np.int64)
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            rows = len(offsets) - 1
            grams, bounds = shingle_sets(find_words(data, offsets), rows, size)
            cells += np.bincount((grams >> CELL_SHIFT).astype(np.int64), minlength=CELLS)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(grams))])
            yield pa.record_batch({
                "id": batch.column(0).slice(first, rows),
                "n": pa.array(np.diff(bounds).astype(np.int32)),
                "print": pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                "block": pa.nulls(rows, pa.int32()),
                "counts": pa.nulls(rows, pa.binary()),
            })
    if cells.any():
        blocks = CELLS // BLOCK
        yield pa.record_batch({
            "id": pa.nulls(blocks, pa.int64()), "n": pa.nulls(blocks, pa.int32()), "print": pa.nulls(blocks, pa.int64()),
            "block": pa.array(np.arange(blocks, dtype=np.int32)),
            "counts": pa.array([x.tobytes() for x in cells.reshape(blocks, BLOCK)], pa.binary()),
        })


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each block over the batches of one task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.record_batch({"block": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})


def _cell_counts(prints: DataFrame) -> np.ndarray:
    """The table of n-gram counts over all texts: ``CELLS`` numbers at any input size."""
    blocks = prints.where("block is not null").select("block", "counts").repartition(CELLS // BLOCK, "block")
    cells = np.zeros((CELLS // BLOCK, BLOCK), np.int64)
    for row in blocks.mapInArrow(_add_counts, "block int, counts binary").collect():
        cells[row.block] = np.frombuffer(row.counts, np.int64)
    return cells.ravel()


def _prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    return n - (n * percent + 99) // 100 + 1


def _prefixes(size: int, percent: int, counts: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest n-grams of each text, as many as a similar text must share one of."""
    cells = counts.value
    common = max(SPREAD_ROWS, 2 * int(cells.mean()))
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            ids = batch.column(0).slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False)
            grams, bounds = shingle_sets(find_words(data, offsets), len(ids), size)
            often = cells[(grams >> CELL_SHIFT).astype(np.int64)]
            order = (np.minimum(often, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)) | (grams >> np.uint64(24))
            n = np.diff(bounds)
            take = np.where(n > 0, _prefix_length(n, percent), 0)
            picked = [a + np.argsort(order[a:b], kind="stable")[:k] for a, b, k in zip(bounds[:-1], bounds[1:], take) if k]
            if not picked:
                continue
            picked = np.concatenate(picked)
            node = np.repeat(ids, take)
            yield pa.record_batch({
                "gram": pa.array(grams[picked].view(np.int64)),
                "node": pa.array(node, pa.int64()),
                "n": pa.array(np.repeat(n, take).astype(np.int32)),
                "at": pa.array((np.arange(len(picked)) - np.repeat(np.cumsum(take) - take, take)).astype(np.int32)),
                "spread": pa.array(np.where(often[picked] > common, 1 + node % SPREAD, 0).astype(np.int32)),
            })


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop n-grams with a single row; rows come ordered by n-gram."""
    held, shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = batch if held is None else pa.concat_batches([held, batch])
        grams = table.column("gram").to_numpy()
        same = np.concatenate([[shared], grams[1:] == grams[:-1], [False]])
        keep = same[:-1] | same[1:] | (table.column("spread").to_numpy() > 0)
        # The last row waits for the next batch, which may continue its n-gram.
        held, shared = table.slice(table.num_rows - 1), bool(same[-2])
        yield table.slice(0, table.num_rows - 1).filter(pa.array(keep[:-1]))
    if held is not None:
        yield held if shared or held.column("spread")[0].as_py() else held.slice(0, 0)


def _parts(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a text's n-grams fall into each of ``PARTS`` parts of the n-gram space."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            rows = len(offsets) - 1
            grams, bounds = shingle_sets(find_words(data, offsets), rows, size)
            row = np.repeat(np.arange(rows), np.diff(bounds))
            parts = np.bincount(row * PARTS + (grams % np.uint64(PARTS)).astype(np.int64), minlength=rows * PARTS)
            yield pa.record_batch({
                "node": batch.column(0).slice(first, rows),
                "parts": pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * PARTS), pa.array(parts.astype(np.int32))),
            })


def _sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole n-gram sets in place of the texts in the last column."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(3)):
            grams, bounds = shingle_sets(find_words(data, offsets), len(offsets) - 1, size)
            sets = pa.array([grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.record_batch([*(c.slice(first, len(sets)) for c in batch.columns[:3]), sets], names=["b", "slot", "a", "grams"])


def _verified(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets reach the threshold; rows come ordered, each ``b`` and slot led by the set of ``b`` itself."""
    place, own = None, []
    for batch in batches:
        found = []
        for b, slot, a, grams in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
            x = np.frombuffer(grams.as_buffer(), np.uint64)
            if place != (b, slot):
                place, own = (b, slot), []
            if a is None:
                # A copy, as the batch goes; an id with several texts has several sets.
                own.append(x.copy())
                continue
            for y in own:
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    found.append((a, b))
                    break
        yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _possible(percent: int, x: str, y: str) -> Column:
    """Length and positional filters for two rows of a shared n-gram."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    rest = F.least(n_x - F.col(f"{x}.at"), n_y - F.col(f"{y}.at"))
    return (100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)) & ((100 + percent) * rest >= percent * (n_x + n_y))


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: suffix filter first, then the exact check.

    Whole n-gram sets are built only for texts in pairs that pass the filter,
    and go straight to where they are compared: the set of ``b`` once for every
    ``PARTNERS`` partners or so, and each partner's.
    """
    pairs = staged(pairs.select("a", "b"), "pairs")
    nodes = staged(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "nodes")
    parts = staged(texts.join(nodes, "id").mapInArrow(partial(_parts, words), "node long, parts array<int>"), "parts")
    apart = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    total = F.aggregate(F.concat("parts_a", "parts_b"), F.lit(0), lambda s, x: s + x)
    likely = staged(
        pairs.join(parts.toDF("a", "parts_a"), "a").join(parts.toDF("b", "parts_b"), "b")
        # |x| + |y| - |difference| is twice the overlap, of which the threshold asks a share.
        .where((total - apart) * (100 + percent) >= 2 * percent * total).select("a", "b").distinct(),
        "likely",
    )
    slots = likely.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("slots"))
    partners = likely.join(slots, "b").select(F.col("a").alias("id"), "b", F.expr("cast(pmod(xxhash64(a), slots) as int)").alias("slot"), "a")
    centres = slots.select(F.col("b").alias("id"), "b", F.explode(F.expr("sequence(0, slots - 1)")).alias("slot"), F.lit(None).cast("long").alias("a"))
    sets = texts.join(staged(partners.union(centres), "places"), "id").select("b", "slot", "a", "text").mapInArrow(
        partial(_sets, words), "b long, slot int, a long, grams binary"
    )
    together = sets.repartition("b", "slot").sortWithinPartitions("b", "slot", F.asc_nulls_first("a"))
    return staged(together.mapInArrow(partial(_verified, percent), "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by n-gram Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``id_column``, ``n_shingles`` (size
    of the text's set of ``words``-word n-grams, letters A-Z in lower case)
    and ``component_id`` (smallest id reachable over links, its own included).
    A text with fewer words is one n-gram; null or wordless texts have none and
    link with nothing.  Rows that repeat an id are one document and share the
    smallest group of their texts.  Rows with a null id are returned with a null group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = staged(texts.mapInArrow(partial(_fingerprints, words), "id long, n int, print long, block int, counts binary"), "prints")
    counts = spark.sparkContext.broadcast(_cell_counts(prints))
    documents = prints.where("block is null").select("id", "n", "print")
    first = documents.where("n > 0").groupBy("n", "print").agg(F.min("id").alias("node"))
    members = staged(documents.join(first, ["n", "print"], "left").select("id", "n", F.coalesce("node", "id").alias("node")), "members")

    # Staged, so that Spark broadcasts these ids only if their size allows it.
    copies = staged(members.groupBy("id").agg(F.max(F.expr("id = node")).alias("own")).where("not own").select("id"), "copies")
    own = texts.where("id is not null").join(copies, "id", "left_anti")
    prefixes = own.mapInArrow(partial(_prefixes, words, percent, counts), "gram long, node long, n int, at int, spread int")
    shared = staged(
        prefixes.repartition("gram", "spread").sortWithinPartitions("gram").mapInArrow(_shared, prefixes.schema).drop("spread"),
        "shared",
    )
    # A node with few rare n-grams of its own ahead of a shared one differs little from the others.
    centre = shared.groupBy("gram").agg(F.min(F.struct("at", "node", "n")).alias("c")).select("gram", "c.*")
    partners = (
        shared.alias("x").join(centre.alias("y"), "gram").where("x.node <> y.node").where(_possible(percent, "x", "y"))
        .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).count()
        .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    links = _links(partners, own, words, percent)
    grouped = connected_components(links)

    placed = staged(
        shared.join(grouped, "node", "left").select("gram", "node", "n", "at", F.coalesce("component", "node").alias("part")), "placed"
    )
    sizes = placed.groupBy("gram", "part").count().groupBy("gram")
    largest = sizes.agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    rest = placed.join(largest, "gram").where("part <> largest")
    across = (
        rest.alias("x").join(placed.alias("y"), "gram").where("x.part <> y.part").where(_possible(percent, "x", "y"))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    )
    groups = connected_components(links.union(_links(across, own, words, percent)))
    return (
        members.join(groups, "node", "left")
        .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
                F.coalesce("component", "node").alias("component_id"))
    )


def keep_first_of_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat an id and its text one stays.  All rows with a null id stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words, percent)
    ids = groups.groupBy(id_column).agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    # Staged, so that Spark broadcasts these ids only if their size allows it.
    ids = staged(ids.withColumn("first", F.col(id_column) == F.col("component_id")).where("not first or rows > 1"), "copies")
    repeated = docs.join(ids.where("first").select(id_column), id_column, "left_semi").select(docs.columns)
    return docs.join(ids.select(id_column), id_column, "left_anti").select(docs.columns).union(
        repeated.dropDuplicates([id_column, text_column])
    )
