"""Spelling variants: words one edit apart, found by products of letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by one
or two units.  Words are dealt into blocks by their counts over four groups of
letters, so their partners lie in the same or in few neighbouring blocks.  A
matrix product of two blocks' letter counts gives all squared distances at
once; only pairs within distance two are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.shingles import find_runs, hash_spans, text_slices
from platecheck.llm.staging import staged

#: Words are of these letters: a-z and U+00C0 to U+00FF, each one Latin-1 byte.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
COLUMN = np.zeros(256, np.int64)
COLUMN[list(LETTERS.encode("latin-1"))] = np.arange(len(LETTERS))
GROUPS = 4
#: Words of a block that are compared with their neighbours in one group of rows.
BLOCK = 8_192
#: Distinct words a task counts before it passes the counts on.
HELD_WORDS = 300_000
#: Cells of a product, and letters of candidate pairs, held at a time.
CELLS, COMPARED = 1 << 22, 1 << 22

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True

#: Where partners lie: the same cell; one letter moved from one group to a later one; one letter more.
STAY = [(0,) * GROUPS]
MOVES = [tuple((k == j) - (k == i) for k in range(GROUPS)) for i in range(GROUPS) for j in range(i + 1, GROUPS)]
GROWN = [tuple(int(k == j) for k in range(GROUPS)) for j in range(GROUPS)]


def _count_words(least_length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words of enough letters, summed over many texts of a task."""
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        rows = pa.record_batch({"word": pa.array([w.decode() for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})
        counts.clear()
        return rows

    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            # UTF-8 writes U+00C0 to U+00FF as the byte 0xC3 and one more.
            lead = data == 0xC3
            member = ASCII_LETTER[data] | lead
            member[1:] |= lead[:-1]
            _, start, end = find_runs(member, offsets)
            leads = np.concatenate([[0], np.cumsum(lead)])
            enough = end - start - (leads[end] - leads[start]) >= least_length
            start, end = start[enough], end[enough]
            _, place, times = np.unique(hash_spans(data, start, end), return_index=True, return_counts=True)
            for a, b, n in zip(start[place].tolist(), end[place].tolist(), times.tolist()):
                # Lower-casing bytes leaves letters outside ASCII as they are.
                counts[data[a:b].tobytes().lower()] += n
            if len(counts) > HELD_WORDS:
                yield passed_on()
    yield passed_on()


def count_words(docs: DataFrame, text_column: str, least_length: int) -> DataFrame:
    """``word`` and ``n``: occurrences of every word of at least ``least_length`` letters."""
    found = docs.select(text_column).mapInArrow(partial(_count_words, least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class _Side:
    """Words of one length as Latin-1 codes with their letter counts."""

    def __init__(self, words: pa.ChunkedArray, kind: np.ndarray):
        self.words, self.kind = words, kind
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(len(words), -1)

    def counts(self, rows: slice) -> np.ndarray:
        codes = self.codes[rows]
        # Squares of up to 2**24 are exact in single precision.
        exact = np.float32 if codes.shape[1] < 2048 else np.float64
        at = np.arange(len(codes))[:, None] * len(LETTERS) + COLUMN[codes]
        return np.bincount(at.ravel(), minlength=len(codes) * len(LETTERS)).reshape(len(codes), -1).astype(exact)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one code replaced, or one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head, tail = a == b[:, :-1], a == b[:, 1:]
    length = a.shape[1]
    first_apart = np.where(head.all(axis=1), length, head.argmin(axis=1))
    last_apart = np.where(tail.all(axis=1), -1, length - 1 - tail[:, ::-1].argmin(axis=1))
    return last_apart < first_apart


def _near_pairs(left: _Side, right: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs that are one edit apart, pairs within one cell once."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    width = 2048
    for b in range(0, len(right.words), width):
        other = right.counts(slice(b, b + width))
        other = np.column_stack([other, np.ones(len(other), other.dtype), (other**2).sum(axis=1)])
        height = max(1, CELLS // len(other))
        for a in range(0, len(left.words), height):
            own = left.counts(slice(a, a + height))
            own = np.column_stack([-2 * own, (own**2).sum(axis=1), np.ones(len(own), own.dtype)])
            # |x|^2 + |y|^2 - 2xy; anagrams have distance 0 and are never one edit apart.
            distances = own @ other.T
            near = np.flatnonzero((distances <= 2).ravel())
            near = near[distances.ravel()[near] > 0]
            i, j = near // len(other) + a, near % len(other) + b
            step = max(1, COMPARED // right.codes.shape[1])
            for k in range(0, len(i), step):
                x, y = i[k:k + step], j[k:k + step]
                near = _one_edit(left.codes[x], right.codes[y])
                x, y = x[near], y[near]
                # Within a cell a pair is met from both ends; the lesser word's end counts.
                own_cell = right.kind[y] == 1
                p, q = left.codes[x], right.codes[y]
                if own_cell.any():
                    apart = (p != q).argmax(axis=1)[:, None]
                    less = (np.take_along_axis(p, apart, 1) < np.take_along_axis(q, apart, 1))[:, 0]
                    x, y = x[~own_cell | less], y[~own_cell | less]
                found_a.append(x)
                found_b.append(y)
    return np.concatenate(found_a), np.concatenate(found_b)


def _compare_block(table: pa.Table) -> pa.Table:
    """Near words of one block: each pair is given from both ends."""
    kind = table["kind"].to_numpy()
    out = [pa.table({"word": pa.array([], pa.string()), "other": pa.array([], pa.string()), "other_n": pa.array([], pa.int64())})]
    own = np.flatnonzero(kind == 0)
    for partners in (np.flatnonzero((kind == 1) | (kind == 2)), np.flatnonzero(kind == 3)):
        if len(own) and len(partners):
            left, right = _Side(table["word"].take(own), kind[own]), _Side(table["word"].take(partners), kind[partners])
            a, b = _near_pairs(left, right)
            a, b = table.take(own[a]), table.take(partners[b])
            out += [pa.table({"word": x["word"], "other": y["word"], "other_n": y["n"]}) for x, y in ((a, b), (b, a))]
    return pa.concat_tables(out)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, from both ends: ``word``, ``other``, ``other_n``.

    ``words`` has each ``word`` once with its ``n``.  A cell with more than
    ``BLOCK`` words around it is cut into parts; every two parts are compared.
    """
    group_of = {c: k % GROUPS for k, c in enumerate(LETTERS)}
    cells = [f"c{g}" for g in range(GROUPS)]
    counted = staged(words.select("word", "n", *(
        # Other groups' letters are removed; what stays are this group's.
        F.length(F.translate("word", "".join(c for c in LETTERS if group_of[c] != g), "")).alias(cells[g]) for g in range(GROUPS)
    )), "cells")

    def seen_from(steps: dict) -> DataFrame:
        """Each row once for every cell from which its own is reached by one of the steps."""
        step = F.explode(F.array(*(
            F.struct(F.lit(kind).alias("kind"), *(F.lit(d).alias(c) for d, c in zip(move, cells))) for move, kind in steps.items()
        ))).alias("step")
        others = [c for c in counted.columns if c not in cells]
        return counted.select("*", step).select(*others, "step.kind", *((F.col(c) - F.col(f"step.{c}")).alias(c) for c in cells))

    partners = seen_from({STAY[0]: 1} | dict.fromkeys(MOVES, 2) | dict.fromkeys(GROWN, 3))
    sizes = partners.groupBy(cells).agg(F.count("*").alias("size"), F.count(F.when(F.col("kind") == 1, 1)).alias("own")).where("own > 0")
    sizes = staged(sizes.select(*cells, F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")), "sizes")
    part, every = F.expr("cast(pmod(xxhash64(word), parts) as int)"), F.explode(F.expr("sequence(0, parts - 1)"))
    left = counted.join(sizes, cells).select(*cells, "word", "n", F.lit(0).alias("kind"), part.alias("p"), every.alias("q"))
    right = partners.join(sizes, cells).select(*cells, "word", "n", "kind", every.alias("p"), part.alias("q"))
    return left.union(right).groupBy(*cells, "p", "q").applyInArrow(_compare_block, "word string, other string, other_n long")


def spelling_variants(docs: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group words with the far more frequent word one edit away.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of
    at least ``least_length`` letters and ``least_count`` occurrences over all
    texts.  Returns per word: ``word``; ``form``, its near word with the most
    occurrences (ties: least in code-point order) if that has at least
    ``ratio`` times the word's own, else null; ``root``, the last word reached
    over forms, or the word itself; ``n``, its occurrences; ``n_near``, the
    number of near words; and ``form_n``.  Null and empty texts have no words.
    Repeated rows count as often as they occur.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to ever more frequent words")
    words = staged(count_words(docs, text_column, least_length).where(F.col("n") >= least_count), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best")
    )
    formed = F.col("best.less") * -1 >= F.col("n") * ratio
    found = staged(words.join(nearest, "word", "left").select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.less")).alias("form_n"),
    ), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with each step, so doublings of the reach end at the most frequent word.
    most, reach = found.agg(F.max("n")).first()[0] or 0, 1
    while least_count * ratio**(reach + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
