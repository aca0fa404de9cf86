"""Conversations rebuilt from messages that quote each other.

A reply quotes earlier messages in lines that begin with ``>``, one more for
each level.  Hashes of quoted passages, alone and with those around them, find
the message that wrote them; the links from reply to original order the
messages of a conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.staging import staged

QUOTE = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
WORDS = re.compile(r"\w+")


def parse_levels(text: str | None) -> list[tuple[int, str]]:
    """Passages with their quote level, 0 for the message's own words.

    A passage is a run of lines of one level without an empty line.
    """
    lines = []
    for line in (text or "").splitlines():
        marks = QUOTE.match(line)
        rest = line[marks.end():] if marks else line
        lines.append((marks[1].count(">") if marks else 0, bool(rest.strip()), rest))
    return [(level, "\n".join(r for _, _, r in run)) for (level, full), run in groupby(lines, lambda x: x[:2]) if full]


def normalise(passage: str) -> str:
    """Words only, in lower case, so that new line breaks and spacing don't matter."""
    return " ".join(WORDS.findall(passage.lower()))


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def passage_keys(passages: list[bytes], below: list[bytes]) -> set[bytes]:
    """Keys of passages that one message wrote, given the passages that it quotes itself.

    A key stands for one passage, for two neighbours, or for a passage and one
    quoted ``below`` it.  Their number grows with that of the passages.
    """
    keys = {*passages, *(_digest(b"next", a, b) for a, b in pairwise(passages))}
    if passages and below:
        keys |= {_digest(b"below", p, min(below)) for p in passages} | {_digest(b"below", min(passages), q) for q in below}
    return keys


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("level", pa.int32()), ("key", pa.binary())]))
    for batch in batches:
        keys, bare = [], []
        for text in batch.column(1).to_pylist():
            passages = parse_levels(text)
            bare.append(None if text is None else "\n\n".join(p for level, p in passages if level == 0))
            levels: dict[int, list[bytes]] = {}
            for level, passage in passages:
                if words := normalise(passage):
                    levels.setdefault(level, []).append(_digest(words.encode("utf-8", "replace")))
            keys.append([{"level": k, "key": key} for k in levels for key in passage_keys(levels[k], levels.get(k + 1, []))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bare, pa.string()), pa.array(keys, kind)], names=["id", "text", "keys"])


def latest_writers(keys: DataFrame) -> DataFrame:
    """``id``, ``level`` and ``writer``: for each quoted key the latest earlier message that wrote it.

    Keys are dealt in ranges of (key, id), so one that very many messages
    write or quote is spread over tasks and never joined with itself.
    """
    dealt = staged(keys.repartitionByRange("key", "id").withColumn("part", F.spark_partition_id()), "dealt")
    wrote = F.when(F.col("level") == 0, F.col("id"))
    # Equal ids: quotes come before what the message wrote.
    before = Window.partitionBy("part", "key").orderBy("id", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    # Only the first key of a part can have begun in an earlier one: a row or two for each part.
    firsts = dealt.groupBy("part").agg(F.min("key").alias("key"))
    ends = dealt.join(F.broadcast(firsts.select("key").distinct()), "key", "left_semi").groupBy("key", F.col("part").alias("end")).agg(F.max(wrote).alias("last"))
    carried = firsts.join(ends, "key").where("end < part").groupBy("part", "key").agg(F.max("last").alias("carried"))
    return (
        dealt.withColumn("writer", F.max(wrote).over(before)).where("level > 0").join(F.broadcast(carried), ["part", "key"], "left")
        .select("id", "level", F.coalesce("writer", "carried").alias("writer")).where("writer is not null").distinct()
    )


def rebuild_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """One row per message: ``id_column``, ``conversation_id``, ``reply_to``, ``depth`` and ``text`` without quotes.

    A message replies to an earlier message (ids ascend with time) that wrote
    what it quotes, at the shallowest level for which there is one, or to
    none: where the message it answers is missing, it follows the one before.
    Among several writers, the
    one counts that shares most passages with the quote, also in what both
    quote below and in the order of passages; then the latest.
    ``conversation_id`` is the id of the message that began it; ordered by
    ``depth`` and id, a conversation reads from there on.  Null texts quote
    nothing; rows with a null id stand alone.  Rows that repeat an id are
    returned once each and share the first one's place.
    """
    parsed = staged(
        messages.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("_text"))
        .mapInArrow(_parse, "id long, text string, keys array<struct<level int, key binary>>"), "parsed",
    )
    keys = parsed.where("id is not null").select("id", F.inline("keys")).distinct()
    keys = staged(keys, "keys")
    wrote = keys.where("level = 0").select(F.col("id").alias("writer"), "key")
    shared = latest_writers(keys).join(keys, ["id", "level"]).join(wrote, ["writer", "key"], "left_semi").groupBy("id", "level", "writer").count()
    parents = shared.groupBy("id").agg(F.max_by("writer", F.struct(-F.col("level"), "count", "writer")).alias("reply_to"))
    links = staged(parents, "links")

    # Each round doubles the distance that a message sees towards the beginning.
    seen = links.select("id", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth"))
    while True:
        seen = staged(seen, "seen")
        further = seen.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        if not seen.join(further, "top", "left_semi").take(1):
            break
        seen = seen.join(further, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
    return parsed.select("id", "text").join(links.join(seen, "id"), "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("top", "id").alias("conversation_id"), "reply_to",
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "text",
    )
