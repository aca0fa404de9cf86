"""Spelling variants, collocations and text quality against brute force and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from platecheck.llm import collocations, spelling_variants as spelling
from platecheck.llm.collocations import find_collocations
from platecheck.llm.spelling_variants import spelling_variants
from platecheck.llm.text_quality import score_quality, train_quality_model

DOCS = "doc_id long, text string, lang string, word string"
CAPITALS = {c: c + 32 for c in range(65, 91)}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_variants(texts: list[str | None]) -> dict:
    counts = Counter(w.translate(CAPITALS) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("block", [8_192, 3])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng, words = random.Random(5), []
    for _ in range(25):
        word, n = "".join(rng.choices("abceintüÉ×", k=rng.randint(5, 9))), 2_000
        while n >= 3:
            words += [word] * n
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "a", word[k] + "e"]) + word[k + 1:]
            n //= rng.choice([2, 5, 9])
    words += ["listen", "silent", "tinsel"] * 6 + ["x" * 3_000] * 50 + ["x" * 2_999 + "Y"] * 6
    rng.shuffle(words)
    texts = [" ".join(words[k::40]).upper() if k % 9 == 0 else ", ".join(words[k::40]) for k in range(40)]
    # Python's upper case also changes letters outside ASCII, which then are other words in both.
    texts += [None, "", " 12 ?", "combined"]
    rows = [(None if k == 3 else k, t, None, "clash") for k, t in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, DOCS)).collect()
    result = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    assert len(found) == len(result) and result == brute_variants(texts)
    assert any(f and r != f for f, r, *_ in result.values())


def test_no_words_and_a_ratio_without_direction(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "short words", None, None)], DOCS)
    assert spelling_variants(docs).collect() == spelling_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)


def brute_collocations(rows: list[tuple], top: int) -> set:
    phrases, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0B\x0C\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                phrases[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in phrases.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        subsumed = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in candidates.keys() - subsumed:
            a = f[p]
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("held, share, bits", [(1 << 20, 1_000, 27), (50, 20, 16)])
def test_collocations_equal_brute_force(spark, monkeypatch, held, share, bits):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "HOT_SHARE", share)
    monkeypatch.setattr(collocations, "MARK_BITS", bits)
    rng, words = random.Random(2), ["of", "the", "New", "new", "York", "é", "city", "a.b", "x", "zz"]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ". "]) for _ in range(rng.randint(0, 40)))
        rows.append((k, text + "in the Long run " * rng.randint(0, 2), rng.choice(["en", "de", None, "und"]), None))
    rows += [(900, None, "en", None), (901, "", "fr", None), (902, " . ", None, None)] + [(903, "same row again", "es", None)] * 12
    for top in (2_000, 7):
        found = [tuple(r) for r in find_collocations(spark.createDataFrame(rows, DOCS), top=top).collect()]
        assert len(found) == len(set(found)) and set(found) == brute_collocations(rows, top)
    assert find_collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(3_000)]

    def text(good: bool) -> str:
        chosen = rng.choices(words, k=rng.randint(20, 120))
        if good:
            return " ".join(chosen).capitalize() + "."
        return rng.choice([" ".join(w.upper() + "!!" for w in chosen), " | ".join(chosen), " ".join(w for w in chosen[:9] for _ in range(9))])

    good = {k: rng.random() < 0.8 for k in range(600)}
    docs = spark.createDataFrame([(k, text(g), None, None) for k, g in good.items()], DOCS)
    labels = spark.createDataFrame([(k, int(g)) for k, g in good.items() if k < 400] + [(5_000, 1), (None, 0), (3, None)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    found = {r.doc_id: r for r in score_quality(docs, model, ["doc_id", "word"]).collect()}
    held_out = [k for k in good if k >= 400]
    assert np.mean([found[k].predicted == good[k] for k in held_out]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())


def test_quality_of_odd_texts(spark):
    rows = [(1, None, None, None), (2, "", None, None), (3, " \n", None, None), (None, "one", None, None), (4, "word " * 300_000, None, None)]
    docs = spark.createDataFrame(rows + rows[:1], DOCS)
    labels = spark.createDataFrame([(4, 1), (4, 0), (3, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        found = score_quality(docs, train_quality_model(docs, known), ["doc_id"]).collect()
        assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels), ["doc_id"]).collect() == []
