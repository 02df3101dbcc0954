"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cellpulse.llm import spelling
from cellpulse.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def invented_words() -> Counter:
    """Made-up words with many single edits between them, some long, some beyond the Latin letters."""
    rng = random.Random(5)
    words = Counter({"x" * 300: 4, "x" * 301: 90, "x" * 299 + "y": 2, "漢字かな交じり文": 3, "漢字かな交じり分": 40, "aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaab": 700, "kettles": 2, "kettlex": 30, "kettlexy": 900})
    for _ in range(40):
        base = "".join(rng.choice("abé") for _ in range(rng.randint(7, 11)))
        words[base] += rng.choice([2, 30, 400])
        for _ in range(8):
            at = rng.randrange(len(base))
            words[base[:at] + rng.choice(["", "a", "bé", "b"]) + base[at + 1 :]] += rng.choice([1, 2, 3, 50])
    return words


def expected(words: Counter) -> dict:
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 10 * kept[w] else None
    rows = {}
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, kept[w], len(near[w]), kept.get(form[w]))
    return rows


@pytest.mark.parametrize("block", [2048, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    words = invented_words()
    rows = [(w, "clash") for w, n in words.items() for _ in range(n)] + [(None, "clash")] * 5
    got = spelling_variants(spark.createDataFrame(rows, "word string, n string").repartition(5)).collect()
    want = expected(words)
    assert len(got) == len(want) and {r.word: tuple(r)[1:] for r in got} == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_every_near_pair_is_found_once(spark):
    words = invented_words()
    frame = spark.createDataFrame(sorted(words.items()), "word string, n bigint")
    got = Counter((r.word, r.other) for r in near_words(frame).collect())
    assert set(got) == {(a, b) for a in words for b in words if a != b and one_edit(a, b)}
    assert set(got.values()) == {1}


def test_letter_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLE-Été x2y"), (2, None), (3, ""), (4, "漢字 12")], "doc_id bigint, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, w) for w in ("don", "t", "École", "Été", "x", "y")]
    assert spelling_variants(letter_runs(docs.where("doc_id > 9")).withColumnRenamed("run", "word")).count() == 0
