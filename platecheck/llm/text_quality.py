"""Text quality by the votes of the nearest labelled texts in a latent semantic space.

A text's terms are its words, the shapes of its words, pairs of neighbouring
shapes, and whether words repeat the one before.  A truncated singular value
decomposition of the labelled texts' weighted terms gives the space.  Every
text is compared with all labelled texts by exact cosine, in blocks, and the
labels of the nearest ones vote with weights that follow similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.shingles import find_words, hash_spans, roll, scramble, text_slices
from platecheck.llm.staging import add_from_text, staged

#: Terms are hashed to this many columns.
TERM_BITS = 12
TERMS = 1 << TERM_BITS
#: Neighbours that vote, and the power of the cosine that weights a vote.
NEIGHBOURS, SHARPNESS = 15, 4
#: Texts compared with all labelled ones at a time, and terms projected at a time.
BLOCK, PROJECTED = 256, 1 << 15

#: Shapes tell small letters (all non-ASCII ones too), capitals and digits apart, and keep other characters.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[97:123] = SHAPES[128:] = 1
SHAPES[65:91] = 2
SHAPES[48:58] = 3
SHAPE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))


class QualityModel(NamedTuple):
    """Term weights, the terms' latent directions, and the labelled texts' unit vectors and labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def count_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every term of each row; rows ascend."""
    words = find_words(data, offsets)
    if not len(words.row):
        return words.row, words.row, words.row
    shapes = SHAPES[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = shapes[1:] != shapes[:-1]
    fresh[words.start] = True
    places = np.concatenate([[0], np.cumsum(fresh)])
    shape = hash_spans(shapes[fresh], places[words.start], places[words.end], SHAPE_CODES)
    joined = words.row[1:] == words.row[:-1]
    repeated = np.zeros(len(shape), np.uint64)
    repeated[1:] = joined & (words.hash[1:] == words.hash[:-1])
    term = np.concatenate([words.hash, shape, scramble(repeated + np.uint64(1)), roll(shape, 2)[joined]]) >> np.uint64(64 - TERM_BITS)
    row = np.concatenate([words.row, words.row, words.row, words.row[1:][joined]])
    found, counts = np.unique(row * TERMS + term.astype(np.int64), return_counts=True)
    return found // TERMS, found % TERMS, counts


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms and counts as arrays."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            row, term, counts = count_terms(data, offsets)
            bounds = pa.array(np.searchsorted(row, np.arange(len(offsets))).astype(np.int32))
            yield pa.record_batch({
                "label": batch.column(0).slice(first, len(offsets) - 1),
                "terms": pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                "counts": pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32))),
            })


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _leading_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    dimensions = min(dimensions, *rows.shape)
    start = np.random.default_rng(0).normal(size=(rows.shape[1], min(dimensions + 10, *rows.shape))).astype(np.float32)
    basis = np.linalg.qr(rows @ start)[0]
    for _ in range(4):
        basis = np.linalg.qr(rows @ (rows.T @ basis))[0]
    return np.linalg.svd(basis.T @ rows, full_matrices=False)[2][:dimensions].T


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", max_documents: int = 4_000, dimensions: int = 48) -> QualityModel:
    """Place labelled texts in a latent semantic space.

    ``label_column`` holds 1 for good texts and 0 for others.  Above
    ``max_documents`` labels, a random share of about that many is used, drawn
    by a hash of the id; this bounds the model.  Texts with the same terms are
    one voter with their mean label, so copies don't outvote others and
    contradicting labels balance.  Null ids, texts and labels are left out.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().distinct()
    share = min(1.0, max_documents / max(1, known.count()))
    # Staged, so that Spark knows that it is small enough to broadcast.
    chosen = staged(known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)), "labels")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    voters = (
        texts.join(chosen, "id").select("label", "text").mapInArrow(_term_rows, "label int, terms array<int>, counts array<int>")
        .groupBy("terms", "counts").agg(F.avg("label").alias("label")).orderBy(F.xxhash64("terms", "counts")).toArrow()
    )
    if not voters.num_rows:
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    rows = np.zeros((voters.num_rows, TERMS), np.float32)
    for k, (terms, counts) in enumerate(zip(voters["terms"], voters["counts"])):
        rows[k, terms.values.to_numpy()] = np.sqrt(counts.values.to_numpy())
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32)
    rows = _unit(rows * weights)
    directions = _leading_directions(rows, dimensions).astype(np.float32)
    good = voters["label"].to_numpy()
    return QualityModel(weights, directions, _unit(rows @ directions), good, float(good.mean()))


def _vote(model: QualityModel, vectors: np.ndarray) -> np.ndarray:
    """Similarity-weighted share of good labels among the nearest labelled texts of each unit vector."""
    scores = np.full(len(vectors), model.prior)
    near = min(NEIGHBOURS, len(model.labels))
    for first in range(0, len(vectors) if near else 0, BLOCK):
        cosines = vectors[first:first + BLOCK] @ model.vectors.T
        nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weights = np.clip(np.take_along_axis(cosines, nearest, 1), 0, 1).astype(float) ** SHARPNESS
        total = weights.sum(axis=1)
        voted = (weights * model.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        scores[first:first + BLOCK] = np.where(total > 1e-12, voted, model.prior)
    return np.clip(scores, 0, 1)


def _score(shared: Broadcast, text_at: int, kept: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(text_at)):
            row, term, counts = count_terms(data, offsets)
            vectors = np.zeros((len(offsets) - 1, model.directions.shape[1]), np.float32)
            weight = np.sqrt(counts).astype(np.float32) * model.weights[term]
            for a in range(0, len(row), PROJECTED):
                part = slice(a, a + PROJECTED)
                starts = np.flatnonzero(np.diff(row[part], prepend=-1))
                vectors[row[part][starts]] += np.add.reduceat(weight[part, None] * model.directions[term[part]], starts)
            scores = _vote(model, _unit(vectors))
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(first, len(scores)) for c in batch.columns[:kept]), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*batch.schema.names[:kept], "score", "predicted"],
            )


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from 0.5 on).

    Every row's whole text is scored.  Null, empty and wordless texts have no
    terms and get the share of good texts among the labelled ones, or 0.5 if
    nothing is labelled.
    """
    return add_from_text(docs, keep, text_column, partial(_score, docs.sparkSession.sparkContext.broadcast(model)), "score double, predicted int")
