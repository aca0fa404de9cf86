"""The staged corpus pipeline on small and odd tables."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from platecheck.llm.pretokens import vocabulary_path
from platecheck.sources.tables import read_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["odd"])
def test_stages_keep_columns_and_drop_what_they_reject(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = read_table(spark, data_dir, "documents")
    # Names that the operators use themselves.
    docs = docs.selectExpr("*", "1 AS toxic", "'x' AS lang_pred", "2 AS id", "3 AS node", "4 AS item")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] < sizes[0] < 2 * sizes[-1]
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert sum(part.piece == 0 for r in packed for part in r.docs) == sizes[-1]
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokens = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(len(r.ids) for r in packed) == 4 * tokens


def test_no_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0


def test_texts_in_unlabelled_scripts_are_dropped(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text", "lang")
    # Texts made up for the test.
    other = [(-1, "Это предложение написано кириллицей и больше ничем", None), (-2, "αυτό είναι ένα κείμενο στα ελληνικά", None), (-3, "12 34", None)]
    kept = corpus_pipeline.keep_known_language(spark, docs.union(spark.createDataFrame(other, docs.schema)), small_dir)
    letters = docs.where("text rlike '[A-Za-z]'")
    assert kept.where("doc_id < 0").count() == 0 and letters.join(kept, "doc_id", "left_anti").count() == 0
