"""Token counts of whole texts without moving any text or pre-token.

Two tiers of lookup on the map side: a broadcast table with the lengths of the
most frequent pre-tokens, and a cache in each worker for those it meets beyond.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding

from platecheck.llm.pretokens import WORD_LEVEL, PretokenTable, Splitter
from platecheck.llm.staging import add_from_text

WORDS = Splitter(WORD_LEVEL, lower=True)
#: Pre-tokens that a task reports, and those in the broadcast table.
REPORTED, BROADCAST = 5_000, 50_000


def _length(encoding: Encoding) -> int:
    return len(encoding.ids)


def _frequent(splitter: Splitter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's most frequent pre-tokens; rare ones are forgotten on the way."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(splitter.split(text.as_py() or ""))
            if len(counts) > 100 * REPORTED:
                counts = Counter(dict(counts.most_common(10 * REPORTED)))
    top = counts.most_common(REPORTED)
    if top:
        yield pa.record_batch({"piece": pa.array([p for p, _ in top]), "n": pa.array([n for _, n in top])})


def frequent_pretokens(docs: DataFrame, path: str, text_column: str = "text", splitter: Splitter = WORDS) -> dict[str, int]:
    """Token counts of the corpus's ``BROADCAST`` most frequent pre-tokens.

    Tasks report summaries of fixed size, so neither these nor the table grow with the texts.
    """
    top = (
        docs.select(text_column).mapInArrow(partial(_frequent, splitter), "piece string, n long")
        .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(BROADCAST)
    )
    table = PretokenTable(path, splitter, _length)
    return {row.piece: table.whole(row.piece) for row in top.select("piece").collect()}


def _count(path: str, splitter: Splitter, known: Broadcast, text_at: int, kept: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = PretokenTable(path, splitter, _length, known.value)
    for batch in batches:
        counts = [sum(table.values(text.as_py() or "")) for text in batch.column(text_at)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(counts, pa.int64())], names=[*batch.schema.names[:kept], "n_tokens"])


def count_tokens(docs: DataFrame, path: str, keep: list[str], text_column: str = "text", splitter: Splitter = WORDS) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Counts equal those of the vocabulary file at ``path`` without begin, end or
    added special tokens; special tokens' strings inside a text count as these
    tokens.  A null text counts as empty.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent_pretokens(docs, path, text_column, splitter))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    sized = docs.withColumn("n_bytes", size)
    return add_from_text(sized, [*keep, "n_bytes"], text_column, partial(_count, path, splitter, known), "n_tokens long")
