"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept.  All but the last return rows of the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck.llm.decontamination import drop_contaminated
from platecheck.llm.jobs import SEQUENCE_TOKENS
from platecheck.llm.language_id import identify_language, train_language_model
from platecheck.llm.ngram_join import keep_first_of_groups
from platecheck.llm.packing import packed_sequences
from platecheck.llm.pretokens import vocabulary_path
from platecheck.llm.staging import staged
from platecheck.llm.toxicity import score_severity, train_severity_model
from platecheck.sources.tables import read_table

#: Share of known words below which a document is in none of the labelled languages.
LEAST_KNOWN = 0.1


def _where(found: DataFrame, docs: DataFrame, condition: str) -> DataFrame:
    """The rows of ``docs`` in ``found``, whose columns they begin, that meet the condition.

    The condition names added columns ``added_0`` and so on, whatever the
    documents' own columns are called.
    """
    own = [f"own_{k}" for k in range(len(docs.columns))]
    added = [f"added_{k}" for k in range(len(found.columns) - len(own))]
    return found.toDF(*own, *added).where(condition).select(*own).toDF(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with hardly a word in any language of the corpus' labels."""
    found = identify_language(docs, train_language_model(docs), docs.columns)
    return _where(found, docs, f"added_2 >= {LEAST_KNOWN}")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    found = score_severity(docs, train_severity_model(docs, read_table(spark, data_dir, "labels")), docs.columns)
    return _where(found, docs, "not added_1")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the remaining documents' token ids."""
    return packed_sequences(docs, vocabulary_path("byte_bpe_50k.json"), size=SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
