"""Packing tokenized documents into training sequences by a plan over lengths.

Best-fit decreasing needs only to know how many pieces have each length, so it
runs on a histogram with one entry per length, whatever the number of
documents.  The plan says which ranks of each length go where; a piece finds
its slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.numbering import numbered
from platecheck.llm.pretokens import ByteLevelEncoder
from platecheck.llm.staging import staged


def _pieces(path: str, size: int, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, end = ByteLevelEncoder(path), struct.pack("<I", end_id)
    met: Counter = Counter()
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            rows: list[tuple] = []
            part = batch.slice(first, 256)
            for doc, text, task in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist()):
                ids = encoder.encode(text.as_py() or "") + end
                count, head = len(ids) // 4, (len(ids) // 4) % size
                cuts = [*([0] if head else []), *range(head, count, size), count]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, k, a, b - a, ids[4 * a:4 * b], task, met[b - a]))
                    met[b - a] += 1
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], schema=pa.schema([
                ("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("task", pa.int32()), ("nth", pa.int64()),
            ]))


def token_pieces(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                 size: int = 1024, end_id: int = 2) -> DataFrame:
    """Each document's token ids, ended by ``end_id`` and cut into pieces of at most ``size``.

    Columns: ``id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``task`` and
    ``nth`` (which piece of its length it is in that task, from 0).  Only longer
    documents are cut; all their pieces but the first are full.  A null text is
    empty: its one piece is ``end_id``.
    """
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column), F.spark_partition_id()).mapInArrow(
        partial(_pieces, path, size, end_id), "id long, piece int, start long, length long, ids binary, task int, nth long"
    )


def plan_best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns rows (length, first rank, end rank, first sequence, pieces per
    sequence, offset): the pieces of a length with ranks in the range fill
    consecutive sequences, so many in each, from the offset on.  Sequences
    with equal contents are handled as one run, so the plan's length depends
    on ``size`` and hardly on the counts.
    """
    free: list[int] = []  # the free lengths below which some run of sequences has room, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # free length: (first sequence, number of sequences)
    plan, opened = [], 0

    def put_back(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in runs:
                insort(free, room)
            runs.setdefault(room, []).append((first, number))

    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            k = bisect_left(free, length)
            if k < len(free):
                room = free[k]
                first, number = runs[room].pop()
                if not runs[room]:
                    del runs[room], free[k]
            else:
                room, first, number = size, opened, -(-(total - rank) // (size // length))
                opened += number
            each = room // length
            full = min(number, (total - rank) // each)
            if full:
                plan.append((length, rank, rank + full * each, first, each, size - room))
                put_back(room - each * length, first, full)
                rank += full * each
            if full < number and (left := total - rank):
                # Fewer than ``each`` pieces are left: one more sequence takes them all.
                plan.append((length, rank, total, first + full, left, size - room))
                put_back(room - left * length, first + full, 1)
                rank, full = total, full + 1
            put_back(room, first + full, number - full)
    return plan


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    Needs a column ``length`` from 1 to ``size``.  Sequences have no gaps.
    """
    return _placed(numbered(pieces, ["length"], ["id", "piece"], "_rank"), pieces.groupBy("length").count(), size)


def _placed(ranked: DataFrame, lengths: DataFrame, size: int) -> DataFrame:
    """Pieces with ``_rank`` among those of their length, put where the plan for all lengths has them."""
    counts = {r.length: r["count"] for r in lengths.collect()}
    plan = ranked.sparkSession.createDataFrame(
        plan_best_fit(counts, size), "_length long, _from long, _to long, _first long, _each long, _offset long"
    )
    place = F.col("_rank") - F.col("_from")
    return (
        ranked.join(F.broadcast(plan), F.expr("length = _length and _rank >= _from and _rank < _to"))
        .withColumn("sequence_id", F.col("_first") + F.floor(place / F.col("_each")))
        .withColumn("offset", F.col("_offset") + place % F.col("_each") * F.col("length"))
        .drop("_rank", "_length", "_from", "_to", "_first", "_each", "_offset")
    )


def packed_sequences(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                     size: int = 1024, end_id: int = 2) -> DataFrame:
    """Training sequences: ``sequence_id``, ``ids`` (binary, in order) and ``docs`` (``id_column``, piece, offset of each piece).

    A piece's rank follows from its place in the task that cut it and the
    counts of the tasks before, so token ids move only once, to their sequence.
    """
    pieces = staged(token_pieces(docs, path, id_column, text_column, size, end_id), "pieces")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(pieces.groupBy("length", "task").count(), "tasks")
    # Staged, so that Spark broadcasts the shifts only if their size allows it.
    shifts = staged(tasks.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")), "shifts")
    ranked = pieces.join(shifts, ["length", "task"]).withColumn("_rank", F.col("_shift") + F.col("nth")).drop("task", "nth", "_shift")
    parts = F.array_sort(F.collect_list(F.struct("offset", "id", "piece", "ids")))
    lengths = tasks.groupBy("length").agg(F.sum("count").alias("count"))
    return _placed(ranked, lengths, size).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda s, x: F.concat(s, x)).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["id"].alias(id_column), p["piece"].alias("piece"), p["offset"].alias("offset"))).alias("docs"),
    )
