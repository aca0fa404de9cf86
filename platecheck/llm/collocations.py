"""Collocations: phrases of two or three words that occur together more than by chance.

Each word keys a stripe: a counter of what follows it, up to two words on.
Tasks build stripes from their own texts, and stripes of the same word are
merged element by element.  One table of merged stripes then answers all that
scoring asks for: how often a word occurs (its stripe's total), how often a
phrase does, how a phrase is extended, and its most frequent extension.

A phrase is frequent only if its parts are.  A first pass over the texts counts
single words and pairs by a hash and marks the frequent ones in a bitmap of
fixed size; stripes then hold frequent followers only.  Unmarked rare phrases
are counted exactly all the same, so a crowded bitmap costs time, not accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.shingles import STEP, find_words, scramble, text_slices
from platecheck.llm.staging import staged

UNKNOWN = "und"
#: Punctuation and line breaks end a phrase; words are runs without these, spaces and tabs.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
APART = BREAK.copy()
APART[[9, 32]] = True

#: Size of the bitmap of frequent words and pairs: 16 MB.
MARK_BITS = 27
#: Bits that Spark gathers in one row of a bitmap.
ROW_BITS = 15
#: Rows that go to Spark at a time.
SENT = 1 << 16
#: Entries a task collects before it sums equal ones.
HELD = 1 << 19
#: A word with more than this share of all counted words and pairs has its stripe cut into parts.
HOT_SHARE, PARTS = 1_000, 64

NONE = np.uint64(0)


def _positions(column: pa.Array, languages: np.ndarray) -> Iterator[tuple]:
    """Per slice of the texts: data, words, whether the next word follows in the phrase, and hashes of the word and the pair."""
    for first, data, offsets in text_slices(column):
        words = find_words(data, offsets, APART)
        if not len(words.row):
            continue
        breaks = np.concatenate([[0], np.cumsum(BREAK[data])])
        joined = np.zeros(len(words.row), bool)
        joined[:-1] = (words.row[1:] == words.row[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
        single = scramble(words.hash + languages[first + words.row])
        pair = scramble(single * STEP + np.roll(words.hash, -1))
        yield first, data, words, joined, single, pair


def _in_parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield from (rows.slice(k, SENT) for k in range(0, rows.num_rows, SENT))


def _count_keys(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs by their hash, summed over many texts of a task."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    for batch in batches:
        for _, _, _, joined, single, pair in _positions(batch.column(2), batch.column(1).to_numpy().view(np.uint64)):
            held += [single, pair[joined]]
            size += len(single) * 2
            if size > limit:
                yield from _in_parts(summed())
                size = 0
    yield from _in_parts(summed())


def _mark(frequent: DataFrame) -> np.ndarray:
    """One bit per frequent key; other keys may share it."""
    place = F.expr(f"key & {(1 << MARK_BITS) - 1}L")
    rows = frequent.groupBy(F.shiftright(place, ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(F.expr(f"key & {(1 << ROW_BITS) - 1}L")).alias("bits")
    )
    marks = np.zeros((1 << MARK_BITS - ROW_BITS, (1 << ROW_BITS) // 8), np.uint8)
    for row in rows.collect():
        marks[row.row] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(marks) - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


class _Stripes:
    """The stripes of one task: per language and word, a counter of its followers."""

    def __init__(self, hot: np.ndarray):
        self.hot, self.size = hot, 0
        self.entries: list[tuple] = []
        self.texts: dict[int, bytes] = {}

    def add(self, stripe: np.ndarray, language: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> None:
        self.entries.append((stripe, language, first, second, third))
        self.size += len(stripe)

    def merged(self, names: dict[int, str]) -> pa.RecordBatch:
        """One row per stripe, a hot one's in parts, with the counts of equal entries summed."""
        stripe, language, first, second, third = (np.concatenate(x) for x in zip(*self.entries))
        entry = scramble((stripe * STEP + second) * STEP + third)
        entry, row, counts = np.unique(entry, return_index=True, return_counts=True)
        part = np.where(np.isin(stripe[row], self.hot), entry % np.uint64(PARTS), NONE)
        order = np.lexsort([part, stripe[row]])
        row, counts, part = row[order], counts[order], part[order]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(stripe[row]) != 0) | (np.diff(part) != 0)]))
        heads = row[begins]
        followers = pa.StructArray.from_arrays(
            [pa.array(second[row].view(np.int64)), pa.array(third[row].view(np.int64)), pa.array(counts.astype(np.int64))], ["second", "third", "n"]
        )
        return pa.record_batch({
            "lang": pa.array([names[k] for k in language[heads].tolist()], pa.string()),
            "first": pa.array(first[heads].view(np.int64)),
            "word": pa.array([self.texts[k].decode() for k in first[heads].tolist()], pa.string()),
            "part": pa.array(part[begins].astype(np.int32)),
            "followers": pa.ListArray.from_arrays(pa.array(np.append(begins, len(row)).astype(np.int32)), followers),
        })


STRIPE = "lang string, first long, word string, part int, followers array<struct<second: long, third: long, n: long>>"


def _build_stripes(shared: Broadcast, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A stripe for each frequent word, and one of no word that counts all words of a language.

    A follower of 0 stands for rare ones and for none.
    """
    marks, hot = shared.value
    names: dict[int, str] = {}
    totals: dict[int, int] = {}
    stripes = _Stripes(hot)
    for batch in batches:
        languages = batch.column(1).to_numpy().view(np.uint64)
        for code, row in zip(*(x.tolist() for x in np.unique(languages, return_index=True))):
            names[code] = batch.column(0)[row].as_py()
        for base, data, words, joined, single, pair in _positions(batch.column(2), languages):
            language = languages[base + words.row]
            for code, n in zip(*(x.tolist() for x in np.unique(language, return_counts=True))):
                totals[code] = totals.get(code, 0) + n
            follows = joined & _marked(marks, pair)
            second = np.where(follows, np.roll(words.hash, -1), NONE)
            third = np.where(follows & np.roll(follows, -1), np.roll(words.hash, -2), NONE)
            known = np.flatnonzero(_marked(marks, single))
            stripes.add(single[known], language[known], words.hash[known], second[known], third[known])
            distinct, place = np.unique(words.hash[known], return_index=True)
            for h, k in zip(distinct.tolist(), known[place].tolist()):
                if h not in stripes.texts:
                    stripes.texts[h] = data[words.start[k]:words.end[k]].tobytes().lower()
            if stripes.size > limit:
                yield from _in_parts(stripes.merged(names))
                stripes = _Stripes(hot)
    if stripes.size:
        yield from _in_parts(stripes.merged(names))
    yield pa.record_batch({
        "lang": pa.array([names[k] for k in totals], pa.string()), "first": pa.array([0] * len(totals), pa.int64()),
        "word": pa.array([""] * len(totals), pa.string()), "part": pa.array([0] * len(totals), pa.int32()),
        "followers": pa.array([[{"second": 0, "third": 0, "n": n}] for n in totals.values()],
                              pa.list_(pa.struct([("second", pa.int64()), ("third", pa.int64()), ("n", pa.int64())]))),
    })


def merged_stripes(docs: DataFrame, text_column: str, language_column: str, least_count: int) -> DataFrame:
    """``lang``, ``first``, ``word``, ``second``, ``third``, ``n``: the entries of all stripes, merged over all texts."""
    language = F.coalesce(F.col(language_column), F.lit(UNKNOWN)).alias("lang")
    texts = docs.select(language, F.xxhash64(language).alias("code"), F.col(text_column).alias("text"))
    frequent = staged(
        texts.mapInArrow(partial(_count_keys, 2 * HELD), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "frequent"
    )
    total = frequent.agg(F.sum("n")).first()[0] or 0
    # Fewer than HOT_SHARE keys can have more than that share each.
    hot = np.array([r.key for r in frequent.where(F.col("n") * HOT_SHARE > total).collect()], np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((_mark(frequent), hot))
    stripes = texts.mapInArrow(partial(_build_stripes, shared, HELD), STRIPE)
    # Stripes travel whole; their entries meet those of the same stripe without another shuffle.
    entries = stripes.repartition("lang", "first", "part").select("lang", "first", "word", "part", F.inline("followers"))
    return entries.groupBy("lang", "first", "word", "part", "second", "third").agg(F.sum("n").alias("n")).drop("part")


def _score(together: str, left: str, right: str) -> str:
    """Floor of 1,000,000 * together^2 / (left * right), in exact decimals."""
    wide = lambda name: f"cast({name} as decimal(15, 0))"
    return f"(cast(1000000 as decimal(7, 0)) * {wide(together)} * {wide(together)}) div ({wide(left)} * {wide(right)})"


def find_collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", least_count: int = 10,
                      subsumed_percent: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Phrases have two or three words, lie between punctuation marks and line
    breaks, and occur at least ``least_count`` times in the language.  A phrase
    cut in two scores 1,000,000 * a^2 / (l * r), rounded down, where ``a``,
    ``l`` and ``r`` count the phrase and its parts; the cut with the lowest
    score counts (ties: the first).  A phrase within a longer one that has
    ``subsumed_percent`` of its occurrences or more is left out.

    Returns ``lang``, ``rank`` (from 1; by score, then ``a``, both descending,
    then the phrase in byte order), ``phrase`` (A-Z in lower case, joined by
    spaces), ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  Texts of no language count as ``und``; null and empty texts
    have no words; repeated rows count as often as they occur.
    """
    stripes = staged(merged_stripes(docs, text_column, language_column, least_count), "stripes")
    words = staged(stripes.groupBy("lang", "first", "word").agg(F.sum("n").alias("f")), "words")
    often = F.col("n") >= least_count
    pairs = staged(
        stripes.where("second <> 0").groupBy("lang", "first", "second")
        .agg(F.sum("n").alias("f"), F.max(F.when((F.col("third") != 0) & often, F.col("n"))).alias("extended"))
        .where(F.col("f") >= least_count), "pairs"
    )
    triples = stripes.where((F.col("third") != 0) & often).select("lang", "first", "second", "third", F.col("n").alias("a"))

    def word(at: str) -> DataFrame:
        return words.select("lang", F.col("first").alias(at), F.col("word").alias(f"word_{at}"), F.col("f").alias(f"f_{at}"))

    def pair(one: str, other: str) -> DataFrame:
        return pairs.select("lang", F.col("first").alias(one), F.col("second").alias(other), F.col("f").alias(f"f_{one}_{other}"))

    ahead = triples.groupBy("lang", "second", "third").agg(F.max("a").alias("ahead")).toDF("lang", "first", "second", "ahead")
    longest = F.greatest(F.coalesce("extended", F.lit(0)), F.coalesce("ahead", F.lit(0)))
    of_two = (
        pairs.withColumnRenamed("f", "a").join(ahead, ["lang", "first", "second"], "left").where(100 * longest < subsumed_percent * F.col("a"))
        .join(word("first"), ["lang", "first"]).join(word("second"), ["lang", "second"])
        .select("lang", F.concat_ws(" ", "word_first", "word_second").alias("phrase"), "a",
                F.struct(F.expr(_score("a", "f_first", "f_second")).alias("score"), F.lit(1).alias("k"), F.col("f_first").alias("l"), F.col("f_second").alias("r")).alias("cut"))
    )
    of_three = (
        triples.join(word("first"), ["lang", "first"]).join(word("second"), ["lang", "second"]).join(word("third"), ["lang", "third"])
        .join(pair("first", "second"), ["lang", "first", "second"]).join(pair("second", "third"), ["lang", "second", "third"])
        .select("lang", F.concat_ws(" ", "word_first", "word_second", "word_third").alias("phrase"), "a", F.least(
            F.struct(F.expr(_score("a", "f_first", "f_second_third")).alias("score"), F.lit(1).alias("k"), F.col("f_first").alias("l"), F.col("f_second_third").alias("r")),
            F.struct(F.expr(_score("a", "f_first_second", "f_third")).alias("score"), F.lit(2).alias("k"), F.col("f_first_second").alias("l"), F.col("f_third").alias("r")),
        ).alias("cut"))
    )
    found = of_two.union(of_three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that one task ranks a bounded number of phrases of a language.
    parted = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    parted = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(words.where("first = 0").select("lang", F.col("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
