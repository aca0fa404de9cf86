"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platecheck.llm.components import connected_components
from platecheck.llm.decontamination import drop_contaminated, find_contamination
from platecheck.llm.language_id import identify_language, train_language_model, words_of as letter_words
from platecheck.llm.ngram_join import keep_first_of_groups, near_duplicate_groups
from platecheck.llm.packing import pack_pieces, packed_sequences, plan_best_fit, token_pieces
from platecheck.llm.pretokens import ByteLevelEncoder, PretokenTable, vocabulary_path
from platecheck.llm.sharding import assign_shards, jump_shards
from platecheck.llm.shingles import find_words, shingle_sets, text_slices
from platecheck.llm.token_counts import WORDS, count_tokens
from platecheck.llm.toxicity import fit_cumulative_link, score_severity, train_severity_model

DOCS = "doc_id long, text string, lang string, node string"
VOCABULARY = [a + b + c for a in "bcdfghklmnprstvz" for b in "aeiouy" for c in "bcdfghklmnprstvzaeiouqwxyzj"]


def words_of(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingle_set(text: str | None, size: int) -> set:
    words = words_of(text)
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_groups(rows: list[tuple], size: int, percent: int) -> dict:
    sets, root = {r[0]: shingle_set(r[1], size) for r in rows}, {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in ids}


def mutated_corpus(seed: int) -> list[tuple]:
    """Groups of copies with random words replaced, among unrelated texts and odd rows."""
    rng, rows = random.Random(seed), []
    for _ in range(8):
        base = rng.choices(VOCABULARY, k=rng.randint(12, 120))
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY).upper()
            rows.append(" ".join(copy))
    rows += ["", None, " \t\n", "one", "ONE", "one two", "a b c", "x " * 3000]
    rng.shuffle(rows)
    return [(k, text, "en", "clash") for k, text in enumerate(rows)]


@pytest.mark.parametrize("seed, size, percent", [(1, 4, 85), (2, 5, 80)])
def test_groups_equal_those_of_all_pairs(spark, seed, size, percent):
    rows = mutated_corpus(seed)
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS), words=size, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(rows, size, percent)


def test_one_document_of_each_group_stays(spark):
    rows = mutated_corpus(3)
    kept = keep_first_of_groups(spark.createDataFrame([*rows, (None, "one", None, None)], DOCS))
    firsts = {group for _, group in brute_groups(rows, 5, 80).values()}
    assert kept.columns == ["doc_id", "text", "lang", "node"]
    assert {r.doc_id for r in kept.collect()} == firsts | {None}


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b c d e f", None, None)] * 3 + [(None, "a b c d e f", None, None), (2, "a b c d e f", None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.component_id for r in found if r.doc_id) == [1, 1, 1, 1] and len(found) == 5
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []
    kept = keep_first_of_groups(spark.createDataFrame([*rows, (5, "other", None, None), (5, "other", None, None)], DOCS)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 5]


def test_shingles_do_not_depend_on_slices():
    texts = pa.array(["a b c d e", None, "A b", "", "é ß x", "a b c d e"])
    sizes = []
    for limit in (1, 1 << 20):
        sets = []
        for _, data, offsets in text_slices(texts.slice(0), limit):
            grams, bounds = shingle_sets(find_words(data, offsets), len(offsets) - 1, 4)
            sets += [grams[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        sizes.append(sets)
    assert sizes[0] == sizes[1] and [len(s) for s in sizes[0]] == [2, 0, 1, 0, 1, 2] and sizes[0][0] == sizes[0][5]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(20, 60)] + [(5, k) for k in range(100, 140)] + [(7, 7), (None, 3), (8, 9), (9, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 20 for k in range(20, 61)} | {k: 5 for k in (5, *range(100, 140))} | {8: 8, 9: 8}


ITEM = "A train leaves Boston at 7 and travels 120 km in 3 hours before Maria boards with 4 heavy bags , how fast does it go then"


def test_reparameterised_questions_are_found(spark):
    other = ITEM.replace("Boston", "Denver").replace("120", "95.5").replace("Maria", "Peter").replace("km", "miles")
    # The item has 120 once; replacing one value in two ways on the same stretch is no consistent copy.
    benchmark = spark.createDataFrame([(1, ITEM, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, doc_id long")
    docs = [
        (1, f"before {ITEM} after"), (2, f"Some words. {other} and more"), (3, "nothing of the kind " * 9), (4, None), (5, ""),
        (6, ITEM.upper()), (7, " ".join(ITEM.split()[:9])), (None, ITEM),
    ]
    docs = spark.createDataFrame([(d, t, "en", None) for d, t in docs], DOCS)
    found = {r.doc_id: (r.item_id, r.verbatim) for r in find_contamination(docs, benchmark, least_share=0.7).collect()}
    assert found[1] == (1, True) and found[2] == (1, False) and not {3, 4, 5, 7, None} & set(found)
    assert find_contamination(docs.limit(0), benchmark).collect() == find_contamination(docs, benchmark.limit(0)).collect() == []
    assert drop_contaminated(docs, benchmark).columns == docs.columns


def test_slots_must_map_consistently(spark):
    item = "take 5 red balls and then 5 blue balls and again 5 green balls from the bag"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.replace("5", "8")), (2, item.replace("5", "8", 1).replace("5", "9"))], "doc_id long, text string")
    assert [r.doc_id for r in find_contamination(docs, benchmark).collect()] == [1]


def test_edited_and_renamed_questions_are_found_by_default(spark):
    # Questions made up for the test.
    apples = "Tom has 5 apples. Tom gives 2 of them to Anna. Anna eats one and puts the rest into a basket."
    trains = "how many trains leave the old station before noon when every second one is late"
    benchmark = spark.createDataFrame([(1, apples), (2, trains)], "item_id long, text string")
    renamed = apples.replace("Tom", "Mary Ann").replace("Anna", "Joe").replace("5", "9")
    docs = [(1, f"Here it is: {renamed} So far."), (2, f"so {trains.replace('station', 'harbour')} then"), (3, trains.upper()), (4, apples.upper()),
            (5, "Tom has 5 apples. Tom likes the old station before noon and puts the rest of the trains aside."), (6, " ".join(trains.split()[::-1]))]
    found = {(r.doc_id, r.item_id): r.verbatim for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {(1, 1): False, (2, 2): False, (3, 2): True, (4, 1): True}


def test_short_and_slot_dense_questions_need_their_own_values(spark):
    # Questions made up for the test.
    items = [(1, "Evaluate 12 + 7 * 3 - 4 / 2 and round."), (2, "Anna, Ben, Carl, Dora, Emil, Fritz"), (3, "Who wrote Hamlet?"), (4, "3 5 7 9 11 13"), (5, "+ = -"), (6, "")]
    docs = [(k, f"Now: {text} Then more of it.") for k, text in items] + [
        (11, "Evaluate 10 + 8 * 9 - 5 / 6 and round."), (12, "Gus, Hans, Ida, Jon, Kim, Lea"), (13, "Who wrote Faust?"), (14, "2 4 6 8 10 12"), (15, "who \u2013 wrote \u201cHamlet\u201d"),
    ]
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()} == {(1, 1), (2, 2), (3, 3), (4, 4), (15, 3)}


def test_words_hold_letters_and_their_marks():
    assert letter_words("² ½ ① Ⅷ 12 _ ?") == [] == letter_words(None)
    # Hindi writes vowels as marks on consonants.
    assert letter_words("हिन्दी भाषा x²y É_é") == ["हिन्दी", "भाषा", "x", "y", "é", "é"]
    assert letter_words("Über naïve don't 4ever") == ["über", "naïve", "don", "t", "ever"]


def test_a_rare_language_keeps_its_words(spark):
    rng = random.Random(1)
    common = [" ".join(rng.choices(VOCABULARY, k=60)) for _ in range(99)]
    rows = [(k, t, "aa", None) for k, t in enumerate(common)] + [(99, " ".join(f"rare{w}" for w in VOCABULARY[:50]), "bb", None)]
    model = train_language_model(spark.createDataFrame(rows, DOCS), max_terms=200, own_terms=60)
    assert all(f"rare{w}" in model.words.row for w in VOCABULARY[:50])


def test_scores_equal_those_word_by_word(spark):
    rows = language_rows(30, 5)
    model = train_language_model(spark.createDataFrame(rows, DOCS))
    texts = language_rows(12, 6) + [(50, "² ½", None, None), (51, rows[0][1] + " ünseen wörds", None, None)]
    for r in identify_language(spark.createDataFrame(texts, DOCS), model, ["doc_id", "text"]).collect():
        total = np.zeros(len(model.languages))
        for word in letter_words(r.text):
            total += model.words.logs[model.words.row[word]] if word in model.words.row else model.back_off(word)[0]
        best = int(total.argmax())
        expected = (model.languages[best], 1 / np.exp(total - total[best]).sum()) if letter_words(r.text) else ("und", 0)
        assert r.lang_pred == expected[0] and abs(r.score - expected[1]) < 1e-3


def language_rows(count: int, seed: int) -> list[tuple]:
    rng, ends = random.Random(seed), {"aa": "tion ness ing".split(), "bb": "heit ung lich".split()}
    return [
        (k, " ".join(rng.choice("bcdfgklm") + rng.choice("aeiou") + rng.choice(ends[lang]) for _ in range(30)), lang, None)
        for k in range(count) for lang in [rng.choice(["aa", "bb"])]
    ]


def test_languages_of_held_out_texts(spark):
    model = train_language_model(spark.createDataFrame([*language_rows(60, 1), (None, None, "aa", None), (1, "x", None, None)], DOCS))
    held = language_rows(80, 2) + [(-1, None, None, None), (-2, "12 !? \n", "aa", None), (-3, "zzzheit " * 50_000, "bb", None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(held, DOCS), model, ["doc_id", "lang"]).collect()}
    assert all(found[k].lang_pred == found[k].lang and 0.5 < found[k].score <= 1 for k in [*range(80), -3])
    assert [found[k].lang_pred for k in (-1, -2)] == ["und", "und"] and found[-1].score == 0
    nothing = train_language_model(spark.createDataFrame([], DOCS))
    assert {r.lang_pred for r in identify_language(spark.createDataFrame(held[:3], DOCS), nothing, ["doc_id"]).collect()} == {"und"}


def test_severity_follows_given_grades(spark):
    # Words made up for the test: each grade adds one to those of the grade below.
    rng = random.Random(5)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(900)]
    texts = [" ".join(rng.choices(VOCABULARY[:300], k=30) + ["grimp", "snarb", "vorkle"][:g]) for g in grades]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train_severity_model(docs, spark.createDataFrame([*enumerate(grades[:600]), (1, -1)], "doc_id long, toxic int"))
    found = {r.doc_id: r.expected_severity for r in score_severity(docs, model, ["doc_id"]).collect()}
    assert np.mean([round(found[k]) == grades[k] for k in range(600, 900)]) > 0.95 and len(model.thresholds) == 3


def test_severity_grows_with_telling_words(spark):
    rng, bad = random.Random(4), [f"bad{c}" for c in "abcdefgh"]
    rows, labels = [], []
    for k in range(600):
        toxic = k % 5 == 0
        text = rng.choices(VOCABULARY[:300], k=40) + (rng.sample(bad, rng.randint(1, 8)) if toxic else [])
        rng.shuffle(text)
        rows.append((k, " ".join(text), None, None))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    model = train_severity_model(docs.where("doc_id < 400"), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in score_severity(docs, model, ["doc_id"]).collect()}
    assert np.mean([found[k].toxic == bool(y) for k, y in labels[400:]]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "bada."), (4, " ".join(bad))], "doc_id long, text string")
    odd = {r.doc_id: r for r in score_severity(odd, model, ["doc_id"]).collect()}
    assert not odd[1].toxic and not odd[2].toxic and odd[4].expected_severity > odd[3].expected_severity > odd[2].expected_severity
    unlabelled = train_severity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not any(r.toxic for r in score_severity(docs, unlabelled, ["doc_id"]).collect())


def test_thresholds_ascend_and_weights_are_shared():
    rows = [[]] * 50 + [[0]] * 50 + [[0, 1]] * 50 + [[0, 1, 2]] * 50
    weights, cuts = fit_cumulative_link(rows, np.repeat([0, 1, 2, 3], 50), 3, 4)
    assert (weights > 0).all() and (np.diff(cuts) > 0).all()
    lean = np.array([weights[r].sum() for r in rows])
    assert ((lean[:, None] > cuts).sum(axis=1) == np.repeat([0, 1, 2, 3], 50)).all()


ODD_TEXTS = [
    None, "", " ", "<|endoftext|> a<|startoftext|>", "İx ŉ", "²³ ½a _b__c  \n\n d", "naïve É à", "日本 x", "a\x1cb", "IT'S we'LL", "…“x”  ", "é", "word " * 4000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_paths_equal_the_tokenizer(name):
    path, rng = vocabulary_path(name), random.Random(5)
    library = Tokenizer.from_file(path)
    if name.startswith("byte"):
        encoder = ByteLevelEncoder(path)
        assert encoder.fast
        ids = lambda text: np.frombuffer(encoder.encode(text), "<u4").tolist()
    else:
        table = PretokenTable(path, WORDS, lambda e: e.ids, room=100)
        ids = lambda text: [i for found in table.values(text) for i in found]
    letters = [chr(c) for c in range(1, 0x250)] + list(" " * 60 + "'st" * 9)
    for text in [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(letters, k=40)) for _ in range(2000)]:
        assert ids(text) == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_token_counts_equal_the_tokenizer(spark):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    for r in count_tokens(docs, path, ["doc_id"]).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert count_tokens(docs.limit(0), path, ["doc_id"]).collect() == []


def test_packed_sequences_hold_every_token_once(spark):
    path, size = vocabulary_path("byte_bpe_50k.json"), 64
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD_TEXTS * 3)], "doc_id long, text string, ids string")
    pieces = {(r.id, r.piece): r for r in token_pieces(docs, path, size=size).collect()}
    for k, text in enumerate(ODD_TEXTS * 3):
        own = [pieces[k, p] for p in range(sum(d == k for d, _ in pieces))]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.length == size for p in own[1:]) and 0 < own[0].length <= size
    sequences = packed_sequences(docs, path, size=size).collect()
    assert sum(len(r.ids) for r in sequences) == sum(4 * p.length for p in pieces.values())
    for r in sequences:
        for part in r.docs:
            ids = pieces[part.doc_id, part.piece].ids
            assert r.ids[4 * part.offset:4 * part.offset + len(ids)] == ids
    assert pack_pieces(token_pieces(docs.limit(0), path)).collect() == []


def brute_best_fit(lengths: list[int], size: int) -> int:
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(free) if room >= length]
        k = min(fits, key=lambda k: free[k]) if fits else free.append(size) or len(free) - 1
        free[k] -= length
    return len(free)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_over_single_pieces(seed):
    rng = random.Random(seed)
    lengths = [min(50, int(rng.expovariate(0.1)) + 1) for _ in range(rng.choice([1, 40, 700]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    used: dict[int, list] = {}
    for length, low, high, first, each, offset in plan_best_fit(counts, 50):
        for k in range(high - low):
            used.setdefault(first + k // each, []).append((offset + k % each * length, length))
    assert sorted(n for parts in used.values() for _, n in parts) == sorted(lengths)
    for parts in used.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 50
    assert len(used) == brute_best_fit(lengths, 50)


def test_columns_called_like_those_added_are_replaced(spark):
    rows = spark.createDataFrame([(k, "x", 1.5, k) for k in range(50)], "doc_id long, shard string, slot double, other long")
    found = assign_shards(rows, "doc_id", 3)
    assert found.columns == ["doc_id", "other", "shard", "grown_shard", "slot"] and found.count() == 50
    assert assign_shards(rows.limit(0), "doc_id", 3).collect() == []


def test_shards_move_only_into_the_new_one(spark):
    keys = np.arange(-500, 20_000)
    for shards in (1, 2, 24, 100):
        old, new = jump_shards(keys, shards), jump_shards(keys, shards + 1)
        assert ((new == old) | (new == shards)).all() and abs((new == shards).mean() * (shards + 1) - 1) < 0.25
    rows = [(k % 400 if k % 7 else None, "t", k) for k in range(1000)]
    dealt = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, slots long"), "doc_id", 5)
    slots: dict = {}
    for r in dealt.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 1000
    assert dealt.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    with pytest.raises(ValueError):
        assign_shards(dealt, "doc_id", 0)


@pytest.mark.parametrize("blank", [" ", "\n", "\t "])
def test_very_long_white_space_is_encoded_as_by_the_file_itself(blank):
    path = vocabulary_path("byte_bpe_50k.json")
    text = blank * 1_200_000 + "word"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ByteLevelEncoder(path).encode(text), "<u4").tolist() == expected
