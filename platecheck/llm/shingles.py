"""Words and word shingles of whole Arrow text columns, hashed with numpy.

Texts stay in the column's own buffer: words are found and hashed for many
documents at once, a slice of about a megabyte at a time, so memory follows
the slice (or a single longer text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A code per byte; A-Z share those of a-z.
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]


@lru_cache(maxsize=4)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**exponent of each."""
    ups, downs = (np.full(1 << exponent, base, np.uint64) for base in (BASE, BASE_INVERSE))
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; null texts are empty.

    A run holds at most ``max_bytes`` of text, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


class Words(NamedTuple):
    """One entry per word: row in the slice, first byte, end, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hash of each span of bytes; bytes whose code is 0 at its end don't count."""
    ups, downs = _powers(max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * ups[:len(data)], out=sums[1:])
    return scramble((sums[end] - sums[start]) * downs[start])


def find_runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of each maximal run of marked bytes within a row."""
    size = len(member)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = member
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def find_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """Words are runs without the bytes of ``space`` (ASCII white space); A-Z hash as a-z."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    row, start, end = find_runs(~space[data], offsets)
    return Words(row, start, end, hash_spans(data, start, end))


def roll(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring codes."""
    count = max(0, len(codes) - size + 1)
    out = codes[:count].copy()
    for k in range(1, size):
        out = out * STEP + codes[k:count + k]
    return scramble(out)


def shingle_sets(words: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each row, and the rows' bounds.

    A text of fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    counts = np.bincount(words.row, minlength=rows)
    firsts = np.cumsum(counts) - counts
    values = roll(words.hash, size)
    whole = words.row[:len(values)] == words.row[size - 1:]
    values, row = values[whole], words.row[:len(whole)][whole]
    if len(short := np.flatnonzero((counts > 0) & (counts < size))):
        extra = np.array([roll(words.hash[firsts[r]:firsts[r] + counts[r]], int(counts[r]))[0] for r in short], np.uint64)
        row, values = np.concatenate([row, short]), np.concatenate([values, scramble(extra + counts[short].astype(np.uint64))])
        order = np.argsort(row, kind="stable")
        row, values = row[order], values[order]
    bounds = np.searchsorted(row, np.arange(rows + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values) + 1, bool)
    fresh[1:-1] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[fresh[:-1]], np.concatenate([[0], np.cumsum(fresh[:-1])])[bounds]
