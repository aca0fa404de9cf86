"""The corpus operators applied to the tables of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.llm.collocations import find_collocations
from platecheck.llm.decontamination import find_contamination
from platecheck.llm.embedding_neighbours import embedding_groups
from platecheck.llm.language_id import identify_language, train_language_model
from platecheck.llm.ngram_join import near_duplicate_groups
from platecheck.llm.packing import pack_pieces, token_pieces
from platecheck.llm.pretokens import vocabulary_path
from platecheck.llm.sharding import assign_shards
from platecheck.llm.staging import staged, work_folder
from platecheck.llm.text_quality import score_quality, train_quality_model
from platecheck.llm.token_counts import count_tokens
from platecheck.llm.toxicity import score_severity, train_severity_model
from platecheck.llm.warc import read_chunks, write_archives
from platecheck.sources.tables import read_table

SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 2048
SHARDS = 24


def held_out_fold() -> Column:
    """A quarter of the documents, by a hash of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of the other three quarters' labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out_fold()))
    return identify_language(docs.withColumn("held_out", held_out_fold()), model, ["doc_id", "held_out"]).drop("known_share")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives with revisits for copies, and list the records read back."""
    folder = work_folder(spark, "warc")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_chunks(archives, folder, payloads=False).where("last").select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens, with a checksum of each piece."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), size=SEQUENCE_TOKENS)
    places = pack_pieces(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "task", "nth"), "pieces"), SEQUENCE_TOKENS)
    return places.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, from a model of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_severity(docs, train_severity_model(docs, read_table(spark, data_dir, "labels")), ["doc_id"])


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 24, and its shard if there were 25."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 2048 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"), ["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that two thirds of the labels may enter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))
