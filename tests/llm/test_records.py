"""Web archives, embeddings and quotations.  All records are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import numpy as np

from platecheck.llm.embedding_neighbours import embedding_groups
from platecheck.llm.quotations import parse_levels, rebuild_conversations
from platecheck.llm.warc import read_chunks, write_archives

PAGES = "page_id long, url string, html string, id string"


def test_archives_give_back_every_payload(spark, scratch_dir):
    large = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(3, "http://a", "x", None), (1, "http://b\r\nc", "x", None), (2, None, None, None), (4, "http://d", "", None), (5, "u", large, None), (None, "u", "x", None)]
    rows += [(6, "u", "same row", None)] * 2
    folder = f"{scratch_dir}/warc"
    archives = write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder, chunk_bytes=1000, file_bytes=2000)
    found: dict = {}
    for r in read_chunks(archives, folder, chunk_bytes=1000).orderBy("id", "chunk").collect():
        found.setdefault(r.id, []).append(r)
    assert set(found) == {1, 2, 3, 4, 5, 6, None} and archives.count() > 1
    payload = b"".join(bytes(r.data) for r in found[5])
    assert payload == large.encode() and len(found[5]) == -(-len(payload) // 1000)
    assert [r.bytes_so_far for r in found[5]][-1] == len(payload) == found[5][0].payload_bytes
    assert found[5][-1].digest_so_far == base64.b32encode(hashlib.sha1(payload).digest()).decode() and found[5][-1].last
    assert (found[3][0].record_type, found[3][0].refers_to, found[3][0].payload_bytes) == ("revisit", 1, 1)
    assert found[3][0].digest_so_far == found[1][0].digest_so_far and found[1][0].record_type == "response"
    assert found[4][0].refers_to == 2 and found[2][0].uri is None and [r.record_type for r in found[6]] == ["response"] * 2
    for path in Path(folder).iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_not_revisited_and_no_pages(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "u", "ab", None), (2, "u", "ab", None)], PAGES)
    found = read_chunks(write_archives(rows, f"{scratch_dir}/a", least_revisit_bytes=3), f"{scratch_dir}/a").collect()
    assert [r.record_type for r in found] == ["response"] * 2
    assert read_chunks(write_archives(rows.limit(0), f"{scratch_dir}/b"), f"{scratch_dir}/b").collect() == []


def test_rows_that_repeat_a_page_id_keep_their_own_payloads(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "u", "a", None), (2, "u", "b", None), (5, "u", "a", None), (5, "u", "b", None), (5, "u", "c", None)], PAGES)
    found = read_chunks(write_archives(rows, f"{scratch_dir}/again"), f"{scratch_dir}/again").collect()
    sha1 = {base64.b32encode(hashlib.sha1(x.encode()).digest()).decode(): x for x in "abc"}
    assert sorted((r.id, sha1[r.digest_so_far], r.refers_to or 0) for r in found) == [(1, "a", 0), (2, "b", 0), (5, "a", 1), (5, "b", 2), (5, "c", 0)]


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 32))
    vectors = [c + rng.standard_normal(32) * 0.1 for c in centres for _ in range(30)] + list(rng.standard_normal((300, 32)))
    vectors += [vectors[0]] * 40
    order = rng.permutation(len(vectors))
    rows = [(int(k), [float(x) for x in v], "label") for k, v in zip(order, vectors)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + k, v, None) for k, v in enumerate(odd)] + [(None, rows[0][1], None)]
    found = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = order.copy()
    for _ in vectors:
        group = np.minimum(group, np.where(linked, group[None, :], 1 << 40).min(axis=1))
    assert all((found[k].n_links, found[k].component_id) == (n, g) for k, n, g in zip(order.tolist(), linked.sum(axis=1).tolist(), group.tolist()))
    assert all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd))) and found[None].component_id is None
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_crowded_buckets_lose_and_repeat_no_link(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    vectors = [(centre + rng.standard_normal(16) * 0.01) * 1e170 for _ in range(2600)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(2599, 0)} and len(found) == 2600


def test_quote_levels():
    assert parse_levels("> > a\n>> b\n> c\n\nown\nwords\n \n>") == [(2, "a\nb"), (1, "c"), (0, "own\nwords")]
    assert parse_levels(None) == parse_levels("") == []


def test_conversations_follow_quotes(spark):
    messages = [(1, "First point here.\n\nSecond   point."), (2, "> first point\n> here\n\nI agree."), (3, ">> First point here.\n> I agree.\nSo do I."),
                (4, "> Second point.\nNo."), (5, "Something else"), (6, None), (7, "> never written\nHm"), (8, ""), (None, "> I agree."), (9, "I agree.")]
    chain = [(100 + k, f"> message {k - 1}\nmessage {k}") for k in range(70)]
    df = spark.createDataFrame([(k, t, "x") for k, t in messages + chain], "message_id long, text string, depth string")
    found = {r.message_id: r for r in rebuild_conversations(df).collect()}
    assert [(found[k].conversation_id, found[k].reply_to, found[k].depth) for k in range(1, 6)] == [(1, None, 0), (1, 1, 1), (1, 2, 2), (1, 1, 1), (5, None, 0)]
    assert found[3].text == "So do I." and found[6].text is None and found[7].conversation_id == 7 and found[None].depth == 0
    assert all((found[100 + k].conversation_id, found[100 + k].depth) == (100, k) for k in range(70))
    assert rebuild_conversations(df.limit(0)).collect() == []


def test_common_passages_are_told_apart_by_what_surrounds_them(spark):
    # Messages made up for the test.
    messages = [
        (1, "Shall we meet on Monday?"), (2, "Is the report done?"), (3, "> Shall we meet on Monday?\n\nYes."), (4, "> Is the report done?\n\nYes."),
        (5, ">> Shall we meet on Monday?\n\n> Yes.\n\nFine."), (6, "> Yes.\n\nGood."), (7, "Yes.\n\nAt noon."), (8, "Yes."), (9, "> Yes.\n\n> At noon.\n\nAgreed."),
    ]
    many = [(100 + k, "Hello." if k % 2 == 0 else "> Hello.\n\nHello to you.") for k in range(2000)]
    df = spark.createDataFrame(messages + many, "message_id long, text string")
    found = {r.message_id: r.reply_to for r in rebuild_conversations(df).collect()}
    assert [found[k] for k in range(1, 10)] == [None, None, 1, 2, 3, 4, None, None, 7]
    assert all(found[100 + k] == (99 + k if k % 2 else None) for k in range(2000))


def test_replies_to_missing_messages_follow_deeper_quotes(spark):
    # Messages made up for the test; 2 is missing, 5 has no words.
    messages = [(1, "Where is the key?"), (3, ">> Where is the key?\n\n> Under the mat.\n\nThanks."), (4, "Who is there?"), (5, None),
                (6, ">> Who is there?\n\n> ...\n\nHello?"), (7, ">>> Who is there?\n\n>> ...\n\n> Hello?\n\nMe.")]
    found = {r.message_id: r for r in rebuild_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert [(found[k].conversation_id, found[k].reply_to) for k in (1, 3, 4, 5, 6, 7)] == [(1, None), (1, 1), (4, None), (5, None), (4, 4), (4, 6)]


def test_different_vectors_of_one_id_keep_their_links(spark):
    rows = [(5, [1.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0, 0.01, 0.0]), (7, [0.01, 1.0, 0.0]), (8, [0.0, 0.0, 1.0])]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(5, 1, 5), (5, 1, 5), (6, 1, 5), (7, 1, 5), (8, 0, 8)]
