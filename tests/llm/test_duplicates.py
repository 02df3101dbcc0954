"""Duplicate search against brute force over small tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from cellpulse.llm import near_duplicates, vector_dedup
from cellpulse.llm.components import connected_components, local_components
from cellpulse.llm.near_duplicates import banded_distance, common_words, near_duplicate_classes
from cellpulse.llm.substring_removal import remove_repeated
from cellpulse.llm.suffixes import common_prefixes, suffix_array
from cellpulse.llm.vector_dedup import near_duplicate_vectors
from odd_rows import no_docs, odd_docs, odd_texts


def edits(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance():
    rng = random.Random(5)
    for _ in range(500):
        a = [rng.randrange(4) for _ in range(rng.randrange(20))]
        b = [x for x in a if rng.random() > 0.15] + [rng.randrange(4) for _ in range(rng.randrange(3))]
        most = rng.randrange(8)
        assert banded_distance(a, b, most) == min(edits(a, b), most + 1)


def test_suffix_array():
    rng = np.random.default_rng(6)
    for top in (1, 2, 3, 255):
        text = rng.integers(0, top, 80).astype(np.uint8)
        order = sorted(range(80), key=lambda i: text.tobytes()[i:])
        assert suffix_array(text, 80).tolist() == order
        for shared, i, j in zip(common_prefixes(text, np.array(order), 80), order, order[1:]):
            a, b = text.tobytes()[i:], text.tobytes()[j:]
            assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1]


def test_near_duplicate_classes(odd_docs, no_docs):
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(odd_docs).collect()}
    assert classes == {doc_id: 1 if doc_id <= 3 else doc_id for doc_id in range(1, 14)}
    assert near_duplicate_classes(no_docs).count() == 0


def test_pages_that_only_resemble_one_article(spark):
    # Made-up words: every page is the article with a passage of its own at its own place.
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    article = words(300)
    pages = [article[:at] + words(54) + article[at:] for at in range(0, 300, 2)]
    rows = [(k, " ".join(text)) for k, text in enumerate([*pages, article])]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.class_id for r in classes} == {0} and len(classes) == 151


def test_common_words():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 30, n).astype("<u4") for n in rng.integers(1, 40, 25)]
    counted = [Counter(t.tolist()) for t in texts]
    assert common_words(texts[:10], texts[10:]).tolist() == [[(a & b).total() for b in counted[10:]] for a in counted[:10]]


def test_texts_that_only_repeat_one_line_are_not_aligned(spark, monkeypatch):
    # Made-up words: a quarter of every text is its own, the rest is one line again and again.
    rng = random.Random(11)
    rows = [(k, " ".join([f"w{rng.randrange(10**9)}" for _ in range(100)] + ["over", "again"] * 150)) for k in range(120)]
    rows += [(k + 120, text.replace("w", "v", 20)) for k, text in rows[:10]]
    n_pairs, verified = [], near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 5000)
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: n_pairs.append(pairs.count()) or verified(pairs, *rest))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {k: k % 120 for k in range(130)}
    assert sum(n_pairs[1:]) <= 10


def test_a_line_that_many_texts_repeat_takes_two_rounds(spark, monkeypatch):
    # Made-up words: 22% of every text is its own, the rest is one line again and again.
    rng = random.Random(12)
    rows = [(k, " ".join([f"w{rng.randrange(10**9)}" for _ in range(66)] + ["over", "again"] * 117)) for k in range(500)]
    rounds, promising = [], near_duplicates._promising
    monkeypatch.setattr(near_duplicates, "_promising", lambda *given: rounds.append(1) or promising(*given))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {k: k for k in range(500)}
    assert len(rounds) == 2


def test_connected_components(spark):
    rng = np.random.default_rng(13)
    a, b = rng.integers(0, 300, (2, 170))
    a, b = np.concatenate([a, np.arange(300, 379)]), np.concatenate([b, np.arange(301, 380)])  # the last is one long chain
    linked = set(a[a != b].tolist()) | set(b[a != b].tolist())
    found = connected_components(spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a bigint, b bigint")).collect()
    smallest = local_components(380, a, b)
    assert sorted((r.node, r.component) for r in found) == [(k, smallest[k]) for k in sorted(linked)]
    assert smallest[379] == 300


def test_repeated_strings_go_everywhere(odd_docs, odd_texts, no_docs):
    length = 200
    texts = {doc_id: (text or "").encode() for doc_id, text, _ in odd_texts}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in remove_repeated(odd_docs, length).collect():
        text = texts[row.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        assert row.kept == bytes(c for c, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(gone)) and row.source == dict((d, s) for d, _, s in odd_texts)[row.doc_id]
    assert remove_repeated(no_docs, length).count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 6))
    vectors = [list(map(float, c + rng.normal(scale=0.25, size=6))) for c in centres for _ in range(15)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], [0.0] * 6, None, [1.0, None], [math.nan] * 6, [math.inf, 1.0], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    unit = np.array([v for v in vectors[:302]]) / np.linalg.norm(vectors[:302], axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    for r in near_duplicate_vectors(rows).collect():
        reached, size = {r.vec_id}, 0
        while r.vec_id < 302 and len(reached) > size:
            size = len(reached)
            reached = set(np.flatnonzero(near[list(reached)].any(axis=0)).tolist())
        links = int(near[r.vec_id].sum()) - 1 if r.vec_id < 302 else 0
        assert (r.n_links, r.component_id, r.kept) == (links, min(reached), min(reached) == r.vec_id)


def test_vectors_travel_to_few_blocks(spark, monkeypatch):
    rng = np.random.default_rng(9)
    vectors = np.concatenate([rng.normal(size=(40, 5)).repeat(10, axis=0) + rng.normal(scale=0.1, size=(400, 5)), rng.normal(size=(200, 5))])
    n_blocks, near_blocks = [], vector_dedup._near_blocks
    monkeypatch.setattr(vector_dedup, "BLOCK", 8)
    monkeypatch.setattr(vector_dedup, "PART", 4)
    monkeypatch.setattr(vector_dedup, "_near_blocks", lambda boxes, eps: n_blocks.append(boxes.count()) or near_blocks(boxes, eps))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(rows).collect()}
    assert n_blocks == [8]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    smallest = np.arange(len(near))
    for _ in near:
        smallest = np.where(near, smallest[None, :], len(near)).min(axis=1)
    assert [found[k].n_links for k in range(len(near))] == (near.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(len(near))] == smallest.tolist()
