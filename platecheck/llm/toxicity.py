"""Toxicity severity by cumulative-link ordinal regression on sparse features.

Features are the words of a text and their first letters, so inflected forms
of a word share evidence.  One weight per feature serves all severity levels:
``P(grade > k) = sigmoid(weights . features - threshold_k)`` with ascending
thresholds.  The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.staging import add_from_text, staged

LETTERS = re.compile(r"[^\W\d_]+")
STEM = 5
#: Distinct telling words from which a toxic text has grade 2, and 3.
GRADE_STEPS = (3, 6)


class SeverityModel(NamedTuple):
    """Weight by feature, and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray


def features(text: str | None) -> set[str]:
    """Distinct words in lower case, and ``~`` with the first letters of longer ones."""
    words = set(LETTERS.findall((text or "").lower()))
    return words | {"~" + w[:STEM] for w in words if len(w) > STEM}


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(features(x.as_py())) for x in batch.column(1)]
        yield pa.record_batch({"grade": batch.column(0), "features": pa.array(found, pa.list_(pa.string()))})


def fit_cumulative_link(rows: list[list[int]], grades: np.ndarray, width: int, levels: int,
                        steps: int = 400, rate: float = 0.2, penalty: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights (one per feature, shared by all levels) and ascending thresholds.

    ``rows`` holds the indices of the features present in each example.  Fitted
    by Adam on the log likelihood of the graded examples, with an L2 penalty
    on the weights.
    """
    index = np.array([f for row in rows for f in row], int)
    example = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # Thresholds are the first one plus positive gaps.
    params = np.concatenate([np.zeros(width), [1.0], np.zeros(levels - 2)])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        gaps = np.exp(params[width + 1:])
        cuts = np.concatenate([[-np.inf], params[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        lean = np.bincount(example, params[index], len(rows))
        above, below = sigmoid(lean - cuts[grades]), sigmoid(lean - cuts[grades + 1])
        likely = np.maximum(above - below, 1e-12)
        slope_above, slope_below = above * (1 - above) * (grades > 0) / likely, below * (1 - below) * (grades < levels - 1) / likely
        slope = (slope_above - slope_below) / len(rows)
        weights = np.bincount(index, slope[example], width)[:width] - penalty * params[:width] / len(rows)
        by_cut = (np.bincount(grades + 1, slope_below, levels + 1) - np.bincount(grades, slope_above, levels + 1))[1:levels] / len(rows)
        gradient = np.concatenate([weights, [by_cut.sum()], [by_cut[k + 1:].sum() * g for k, g in enumerate(gaps)]])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return params[:width], params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1:]))])


def train_severity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic", max_documents: int = 20_000, max_features: int = 5_000,
                         least_z: float = 3.0) -> SeverityModel:
    """Fit the model on labelled texts.

    Labels above 1 are severity grades and are learned as they are.  Where
    labels only say toxic or not, toxic texts are graded 1, 2 or 3 by how many
    distinct words typical of toxic texts they hold (``GRADE_STEPS``).  Labels
    below 0 count as missing.  A text with several labels counts with each of
    them.  Above ``max_documents`` labels, a random share of about that many
    is used, drawn by a hash of the id.  Features are those that toxic texts hold more often by ``least_z``
    standard errors of the log odds.  Null ids, texts and labels are left
    out; without any label every text scores near 0.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("grade")).dropna().where("grade >= 0").distinct()
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = staged(known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)), "labels")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    # Copies of one text are one piece of evidence.
    examples = staged(
        texts.join(chosen, "id").select("grade", "text").mapInArrow(_featurise, "grade int, features array<string>").dropDuplicates(), "examples"
    )

    totals = examples.agg(F.count_if(F.col("grade") > 0).alias("toxic"), F.count_if(F.col("grade") == 0).alias("clean"), F.max("grade").alias("highest")).first()
    toxic, clean = F.lit(totals.toxic), F.lit(totals.clean)
    graded = (totals.highest or 0) > 1
    levels = 1 + totals.highest if graded else 2 + len(GRADE_STEPS)
    counts = examples.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if(F.col("grade") > 0).alias("t"), F.count_if(F.col("grade") == 0).alias("c")
    )
    log_odds = lambda n, total: F.log((n + 0.5) / (total - n + 0.5))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (toxic - F.col("t") + 0.5) + 1 / (F.col("c") + 0.5) + 1 / (clean - F.col("c") + 0.5))
    telling = (
        counts.where("t > 1").withColumn("z", (log_odds(F.col("t"), toxic) - log_odds(F.col("c"), clean)) / error)
        .where(F.col("z") >= least_z).orderBy(F.desc("z"), "feature").limit(max_features).collect()
    )
    names = [r.feature for r in telling]
    if not names:
        return SeverityModel({}, np.array([5.0, 6.0, 7.0]))

    wanted = F.array_intersect("features", F.array([F.lit(n) for n in names])) if len(names) < 50 else F.filter(
        "features", lambda x: x.isin(names)
    )
    place = {n: i for i, n in enumerate(names)}
    rows, grades = [], []
    for r in examples.select("grade", wanted.alias("features")).collect():
        rows.append([place[f] for f in r.features])
        words = sum(f[0] != "~" for f in r.features)
        grades.append(r.grade if graded or not r.grade else 1 + sum(words >= step for step in GRADE_STEPS))
    weights, thresholds = fit_cumulative_link(rows, np.array(grades), len(names), levels)
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def _score(shared: Broadcast, text_at: int, kept: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = shared.value
    words = {f for f in model.weights if f[0] != "~"}
    stems = {f[1:] for f in model.weights if f[0] == "~"}
    for batch in batches:
        lean = []
        for text in batch.column(text_at):
            found = set(LETTERS.findall((text.as_py() or "").lower()))
            total = sum(model.weights[w] for w in found & words)
            if stems:
                total += sum(model.weights["~" + s] for s in {w[:STEM] for w in found if len(w) > STEM} & stems)
            lean.append(total)
        above = 1 / (1 + np.exp(-np.clip(np.array(lean)[:, None] - model.thresholds, -30, 30)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:kept], pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)],
            names=[*batch.schema.names[:kept], "expected_severity", "toxic"],
        )


def score_severity(docs: DataFrame, model: SeverityModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns with ``expected_severity`` (from 0 to the highest grade) and ``toxic`` for every row's whole text.

    ``toxic`` says that a grade above 0 is likelier than not.  Null and empty
    texts hold no feature and are not toxic.
    """
    return add_from_text(docs, keep, text_column, partial(_score, docs.sparkSession.sparkContext.broadcast(model)), "expected_severity double, toxic boolean")
