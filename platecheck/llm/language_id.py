"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word is scored by its longest known character n-grams: those of the
greatest length of which any is known.  Words are runs of letters in lower case.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.staging import add_from_text, staged

LETTERS = re.compile(r"[^\W\d_]+")
#: The quick pattern takes these for letters, or cuts words at them: marks, and numbers that are no digits.
UNUSUAL = re.compile("[" + "".join(
    re.escape(chr(c)) for c in range(0x10000) if unicodedata.category(chr(c)) in ("Mn", "Mc", "Me", "Nl", "No")
) + "\U00010000-\U0010FFFF]")
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"
#: Longest character n-gram; words are padded with a space on both sides.
LONGEST = 5
#: Rows of scores that a worker keeps for words outside the model.
CACHED_WORDS = 100_000


def _is_unusual(text: str) -> bool:
    """Whether the text holds a character of ``UNUSUAL``; most texts are told by quicker looks."""
    if text.isascii():
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return bool(UNUSUAL.search(text))
    return any(c in text for c in "¹²³¼½¾")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and the marks on them, in lower case."""
    text = (text or "").lower()
    return (WORDS if _is_unusual(text) else LETTERS).findall(text)


def _grams(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts per language, summed within a batch of texts."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(lang, Counter()).update(words_of(text.as_py()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["lang", "term", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character n-gram counts per language from word counts."""
    for batch in batches:
        counts: Counter = Counter()
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            for size in range(1, LONGEST + 1):
                for gram in _grams(word, size):
                    counts[lang, gram] += n
        if counts:
            yield pa.record_batch(
                [pa.array([k[0] for k in counts]), pa.array([k[1] for k in counts]), pa.array(counts.values())], names=["lang", "term", "n"]
            )


class Terms:
    """Terms with a row of smoothed log shares, one for each language."""

    def __init__(self, rows: list, languages: list[str], kind):
        self.row = {term: k for k, term in enumerate(dict.fromkeys(r.term for r in rows))}
        counts = np.zeros((len(self.row), len(languages)))
        np.add.at(counts, ([self.row[r.term] for r in rows], [languages.index(r.lang) for r in rows]), [r.n for r in rows])
        kinds = np.array([kind(term) for term in self.row], int)
        totals = np.zeros((kinds.max(initial=0) + 1, len(languages)))
        np.add.at(totals, kinds, counts)
        # Shares are among all terms of the same kind.
        self.logs = np.log((counts + 0.1) / (totals[kinds] + 0.1 * len(counts))).astype(np.float32)


class LanguageModel:
    """Log frequencies of words and character n-grams by language."""

    def __init__(self, languages: list[str], words: Terms, grams: Terms):
        self.languages, self.words, self.grams = languages, words, grams

    def back_off(self, word: str) -> tuple[np.ndarray, bool]:
        """Mean log frequency of the word's longest known n-grams, and whether they tell more than its alphabet.

        That takes two letters, or all of a shorter word; padding alone is no n-gram.
        """
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            grams = [g for g in _grams(word, size) if g in self.grams.row and g != " "]
            known = [self.grams.row[g] for g in grams]
            if known:
                return self.grams.logs[known].mean(axis=0), max(len(g.strip()) for g in grams) >= min(2, len(word))
        return np.zeros(len(self.languages)), False


class _Rows(dict):
    """Word to row of a score table; unseen words get a row when first met.

    The table's last column is 1 for known words.
    """

    def __init__(self, model: LanguageModel):
        super().__init__(model.words.row)
        self.model, self.known = model, len(model.words.row)
        self.scores = np.zeros((self.known + CACHED_WORDS, len(model.languages) + 1), np.float32)
        self.scores[:self.known, :-1] = model.words.logs
        self.scores[:self.known, -1] = 1
        self.next = self.known

    def __missing__(self, word: str) -> int:
        self.scores[self.next, :-1], self.scores[self.next, -1] = self.model.back_off(word)
        self[word] = row = self.next
        self.next += 1
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the scores of ``words``, however many."""
        total = np.zeros(self.scores.shape[1])
        for k in range(0, len(words), CACHED_WORDS // 2):
            if self.next + CACHED_WORDS // 2 > len(self.scores):
                for word in [w for w, row in self.items() if row >= self.known]:
                    del self[word]
                self.next = self.known
            rows = list(map(self.__getitem__, words[k:k + CACHED_WORDS // 2]))
            total += np.take(self.scores, rows, axis=0).sum(axis=0, dtype=float)
        return total


def _predict(model: Broadcast, text_at: int, kept: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, languages = _Rows(model.value), model.value.languages
    for batch in batches:
        found, scores, shares = [], [], []
        for text in batch.column(text_at):
            words = words_of(text.as_py())
            if not words or not languages:
                found.append(UNKNOWN)
                scores.append(0.0)
                shares.append(0.0)
                continue
            *total, known = rows.total(words)
            total = np.array(total)
            shares.append(float(known / len(words)))
            best = int(total.argmax())
            found.append(languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:kept], pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.float64())],
            names=[*batch.schema.names[:kept], "lang_pred", "score", "known_share"],
        )


def train_language_model(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text",
                         max_documents: int = 20_000, max_terms: int = 60_000, own_terms: int = 10_000) -> LanguageModel:
    """Fit the model on texts with a known language.

    Above ``max_documents`` labelled rows, a random share of about that many
    is used, drawn by a hash of the text.  Of words and of n-grams the
    ``max_terms`` most frequent are kept, and the ``own_terms`` most frequent
    of every language, so the model is small at any input size and a rare
    language keeps its words.  Repeated rows count as often as they occur; of
    languages with equal scores the first in the alphabet is predicted.  Rows with a null language or text teach nothing.
    """
    rows = labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null"
    )
    share = min(1.0, max_documents / max(1, rows.select("lang").count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    schema = "lang string, term string, n long"
    words = staged(sample.mapInArrow(_count_words, schema).groupBy("lang", "term").agg(F.sum("n").alias("n")), "words")
    grams = staged(words.mapInArrow(_count_grams, schema).groupBy("lang", "term").agg(F.sum("n").alias("n")), "grams")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())

    def most(df: DataFrame) -> list:
        order = [F.desc("n"), "lang", "term"]
        own = df.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= own_terms)
        return df.orderBy(*order).limit(max_terms).union(own.select(df.columns)).distinct().collect()

    return LanguageModel(languages, Terms(most(words), languages, lambda _: 0), Terms(most(grams), languages, len))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` and ``known_share`` for every row's whole text.

    ``score`` is the probability of the predicted language among the model's,
    from 0 to 1.  ``known_share`` is the share of words that the model knows,
    whole or by n-grams of two letters or more: near 0, the text is in none of
    its languages.  Null texts and texts without a letter get ``und``, 0 and 0.
    """
    return add_from_text(docs, keep, text_column, partial(_predict, docs.sparkSession.sparkContext.broadcast(model)), "lang_pred string, score double, known_share double")
