"""Finding benchmark questions in documents, also with other numbers and names.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copy have the same template.  Runs of up to three template
words that a document shares with an item show where to compare the two; there
their words are aligned, and the item counts as held when enough of its words
have a partner.  Values must be replaced consistently.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.shingles import BYTE_CODES, Words, find_words, hash_spans, roll, text_slices
from platecheck.llm.staging import staged

UNITS = (
    "mm cm m km in inch inches ft feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton tons ml l litre litres liter liters "
    "gallon gallons s sec second seconds min minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars euro euros cent cents watt watts volt volts mph kph"
).split()
#: Template codes of the slots, far from any word's hash by chance.
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Bits of the filter that tells which runs of words may be a benchmark's.
FILTER_BITS = 22
#: Bytes of benchmark text that documents are compared with in one pass.
PASS_BYTES = 8 << 20

_ASCII = np.arange(256)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_LETTER = _UPPER | ((_ASCII >= 97) & (_ASCII <= 122)) | (_ASCII >= 128)
_MARK = ~_DIGIT & ~_LETTER
#: Punctuation doesn't count in a word's hash.
_CODES = np.where(_MARK, np.uint64(0), BYTE_CODES)


def lower_accents(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with the capitals À to Þ in lower case; A-Z hash as a-z anyway."""
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + (capital * np.uint8(32))


def plain_marks(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with typographic quotes, dashes, currency signs and operators as ASCII marks."""
    wide, pair = np.zeros((2, len(data)), bool)
    wide[:-2] = (data[:-2] == 0xE2) & (data[1:-1] <= 0x8B)
    pair[:-1] = (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    mark = wide | pair
    mark[1:] |= wide[:-1] | pair[:-1]
    mark[2:] |= wide[:-2]
    return np.where(mark, np.uint8(ord("-")), data)


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w.encode()) for w in words])
    return hash_spans(data, np.concatenate([[0], end[:-1]]), end, _CODES)


_UNIT_HASHES = np.sort(_hash_words(UNITS))


class Template(NamedTuple):
    """One entry per template word: row in the slice, code, value hash."""

    row: np.ndarray
    code: np.ndarray
    value: np.ndarray


def templates(data: np.ndarray, words: Words, names: bool) -> Template:
    """The template words of each text.

    A number has digits and no letter; a unit is a unit word after a number.
    With ``names``, capitalised words are names, also where they begin a
    sentence, and neighbouring ones without punctuation between are one name.
    All others stand for themselves, without case and outer punctuation; bare
    punctuation is left out.
    """
    data = plain_marks(data)
    marks = np.concatenate([[0], np.cumsum(_MARK[data], dtype=np.int32)])
    words = Words(*(x[marks[words.end] - marks[words.start] < words.end - words.start] for x in words))
    start = words.start.copy()
    for _ in range(6):  # opening brackets and quotes
        start += _MARK[data[start]] & (start + 1 < words.end)
    value = hash_spans(lower_accents(data), start, words.end, _CODES)
    digits, letters = (np.concatenate([[0], np.cumsum(kind[data], dtype=np.int32)]) for kind in (_DIGIT, _LETTER))
    number = (digits[words.end] > digits[start]) & (letters[words.end] == letters[start])
    row, end, opened = words.row, words.end, start > words.start
    after = np.zeros(len(start), bool)
    after[1:] = row[1:] == row[:-1]
    unit = np.zeros(len(start), bool)
    unit[1:] = after[1:] & number[:-1]
    unit &= _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)] == value
    if not names:
        return Template(row, np.select([number, unit], [NUMBER, UNIT], value), value)
    second = data[np.minimum(start + 1, len(data) - 1)]
    name = _UPPER[data[start]] & (start + 1 < end) & ~_UPPER[second] & ~unit
    more = name & after & ~opened
    more[1:] &= name[:-1] & ~_MARK[data[end[:-1] - 1]]
    first = np.flatnonzero(~more)
    code = np.select([number, unit, name], [NUMBER, UNIT, NAME], value)
    return Template(row[first], code[first], np.add.reduceat(value, first) if len(first) else value)


def _runs(words: Template, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, whether it lies in one text, and whether it has slots only.

    Runs of slots only are told apart by their values.
    """
    code = roll(words.code, size)
    slots = np.concatenate([[0], np.cumsum(words.code <= UNIT)])
    bare = slots[size:] - slots[:-size] == size if len(code) else np.zeros(0, bool)
    return np.where(bare, roll(words.value, size), code), words.row[:len(code)] == words.row[size - 1:], bare


class Items:
    """Benchmark items as templates, with an index of their runs of words."""

    def __init__(self, rows: list, names: bool, window: int, least_share: float):
        self.names, self.reach, self.least_share = names, window // 2, least_share
        texts = pa.array([r.text for r in rows], pa.large_string())
        self.ids = np.array([r.id for r in rows], np.int64)
        parts = []
        for first, data, offsets in text_slices(texts):
            part = templates(data, find_words(data, offsets), names)
            parts.append(part._replace(row=part.row + first))
        words = self.words = Template(*(np.concatenate(x) for x in zip(*parts)))
        self.bounds = np.searchsorted(words.row, np.arange(len(rows) + 1))
        length = np.diff(self.bounds)
        #: Items that are looked for as one whole run.
        self.short = length < window
        #: Words that a copy may lack.
        self.spare = np.where(self.short, 0, np.floor((1 - least_share) * length + 1e-9)).astype(np.int64)
        plain = np.bincount(words.row[words.code > UNIT], minlength=len(rows))
        #: Items with too few words of their own to be told by them; their values must be equal.
        self.dense = plain < np.maximum(3, 0.4 * length)
        # A changed word breaks ``size`` runs; the longest runs of which some must be left are looked for.
        self.needed, sizes = np.ones(len(rows), np.int64), np.ones(len(rows), np.int64)
        for size in (2, 3):
            _, whole, bare = _runs(words, size)
            lost = np.bincount(words.row[:len(bare)][bare & whole], minlength=len(rows))
            left = length - size + 1 - np.where(self.dense, 0, lost) - size * self.spare
            self.needed, sizes = np.where(left > 0, left, self.needed), np.where(left > 0, size, sizes)
        self.index = {}
        for size in np.unique(sizes).tolist():
            run, whole, _ = _runs(words, size)
            at = np.flatnonzero(whole & (sizes == size)[words.row[:len(run)]])
            at = at[np.argsort(run[at], kind="stable")]
            known = np.zeros(1 << FILTER_BITS, bool)
            known[(run[at] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.index[size] = known, run[at], at

    def places(self, words: Template) -> Iterator[tuple[int, int, int]]:
        """(row, item, first word) where a text shares enough runs with an item."""
        for size, (known, runs, at) in self.index.items():
            run, whole, _ = _runs(words, size)
            here = np.flatnonzero(known[(run >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] & whole)
            low, high = (np.searchsorted(runs, run[here], side) for side in ("left", "right"))
            count = high - low
            here = np.repeat(here, count)
            hit = at[np.arange(len(here)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
            item = self.words.row[hit]
            pair = words.row[here] * len(self.ids) + item
            order = np.lexsort((here, pair))
            here, hit, item, pair = here[order], hit[order], item[order], pair[order]
            last = np.arange(len(here)) + self.needed[item] - 1
            near = last < len(here)
            last = np.minimum(last, len(here) - 1)
            near &= (pair[last] == pair) & (here[last] - here <= np.diff(self.bounds)[item] + 2 * self.spare[item])
            begin = (here - hit + self.bounds[item])[near]
            # Neighbouring beginnings are covered by one comparison.
            step = self.spare[item[near]] + 1
            _, some = np.unique(np.stack([pair[near], begin // step]), axis=1, return_index=True)
            yield from zip(words.row[here[near][some]].tolist(), item[near][some].tolist(), begin[some].tolist())

    def share(self, item: int, code: np.ndarray, value: np.ndarray) -> tuple[float, bool]:
        """Share of the item's words that have a partner, and whether all are there unchanged."""
        a, b = self.bounds[item:item + 2]
        asked, own = self.words.code[a:b], self.words.value[a:b]
        if self.short[item]:
            whole = [k for k in range(len(code) - len(asked) + 1) if (code[k:k + len(asked)] == asked).all()]
            blocks = [(0, max(whole, key=lambda k: (value[k:k + len(own)] == own).sum()), len(asked))] if whole else [(0, 0, 0)]
        else:
            blocks = SequenceMatcher(None, asked.tolist(), code.tolist(), autojunk=False).get_matching_blocks()
        i = np.concatenate([np.arange(a, a + size) for a, _, size in blocks]).astype(np.int64)
        j = np.concatenate([np.arange(b, b + size) for _, b, size in blocks]).astype(np.int64)
        held = np.zeros(len(asked), bool)
        held[i] = (own[i] == value[j]) | (not self.dense[item])
        slot = asked[i] <= UNIT
        found: dict[int, Counter] = defaultdict(Counter)
        pairs = list(zip(i[slot].tolist(), own[i[slot]].tolist(), value[j[slot]].tolist()))
        for _, old, new in pairs:
            found[old][new] += 1
        usual = {old: news.most_common(1)[0][0] for old, news in found.items()}
        for k, old, new in pairs:
            if new != usual[old]:  # the words around a value that is replaced in another way don't count
                held[max(0, k - self.reach):k + self.reach + 1] = False
        return float(held.mean()), bool(held.all() and (own[i] == value[j]).all())


def _find(wanted: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The items that each text holds."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets)
            rows = []
            for items in wanted.value:
                found = templates(data, words, items.names)
                bounds = np.searchsorted(found.row, np.arange(len(offsets)))
                for row, item, begin in items.places(found):
                    slack = int(items.spare[item]) * 2 + 1
                    a = max(begin - slack, bounds[row])
                    b = min(begin + int(items.bounds[item + 1] - items.bounds[item]) + slack, bounds[row + 1])
                    share, verbatim = items.share(item, found.code[a:b], found.value[a:b])
                    if share >= (1 if items.short[item] else items.least_share):
                        rows.append((first + row, int(items.ids[item]), share, verbatim))
            if rows:
                at, item, share, verbatim = (pa.array(x) for x in zip(*rows))
                yield pa.record_batch({"doc": batch.column(0).take(at), "item": item, "share": share, "verbatim": verbatim})


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       window: int = 5, least_share: float = 0.8) -> DataFrame:
    """Pairs (``id_column``, ``item_column``) where the document holds the item.

    ``share`` is the part of the item's template words found in order in one
    place of the document, at least ``least_share``; ``verbatim`` says that all
    of them are there with the item's own values.  Where a value is replaced in
    more than one way, ``window`` words around each rarer replacement don't
    count.  Items made mostly of numbers and names must have their own values.
    Items of fewer than ``window`` words must be there as a whole, so one of a
    single word is in every document with that word.  Null texts, texts of bare
    punctuation and null ids match nothing.  Rows that repeat an id are one
    document (or item), found by any of its texts.
    """
    def rows(df: DataFrame, key: str, text: str) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")

    texts, items = rows(docs, id_column, text_column), rows(benchmark, item_column, item_text_column)
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).distinct().collect()
        # Names as words also find copies in other case, names as slots those with other names.
        wanted = docs.sparkSession.sparkContext.broadcast([Items(part, names, window, least_share) for names in (False, True)] if part else [])
        pairs = texts.mapInArrow(partial(_find, wanted), "doc long, item long, share double, verbatim boolean")
        found = found.union(pairs) if found else pairs
    return found.groupBy("doc", "item").agg(F.max("share").alias("share"), F.bool_or("verbatim").alias("verbatim")).select(
        F.col("doc").alias(id_column), F.col("item").alias(item_column), "share", "verbatim"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = staged(find_contamination(docs, benchmark, id_column, text_column).select(id_column).distinct(), "contaminated")
    return docs.join(found, id_column, "left_anti").select(docs.columns)
