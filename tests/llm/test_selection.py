"""Quality rules, mixing, shards and toxicity on small tables."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from cellpulse.llm.mixing import mix, n_words, repeated
from cellpulse.llm.quality_rules import judge
from cellpulse.llm.shards import assign_slots, rebalance, shard_documents
from cellpulse.llm.toxicity import fit_toxicity, score_toxicity
from conftest import scale_dir
from odd_rows import no_docs, odd_docs, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts_and_verdict(odd_docs, odd_texts, no_docs):
    got = {r.doc_id: r for r in judge(odd_docs).collect()}
    for doc_id, text, _ in odd_texts:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeat = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(words), len(repeat))
    assert {doc_id for doc_id, r in got.items() if r.kept} == {1, 2, 3, 4, 5, 10, 13}
    assert judge(no_docs).count() == 0


def test_mix_meets_targets_and_repeats_texts(odd_docs, no_docs):
    mixed = mix(odd_docs, [5, 2, 1], share=1.5)
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 1 for r in per_source.collect())
    assert mixed.where("taken > 2 * size").count() == 0
    texts = repeated(mixed).agg(F.sum(n_words(F.col("text")))).first()[0]
    assert texts == mixed.agg(F.sum("taken")).first()[0]
    assert mix(no_docs, [5, 2, 1]).count() == 0


def test_shards_are_gapless_and_rebalancing_moves_little(spark, odd_docs, no_docs, tmp_path):
    rows = shard_documents(odd_docs, 3, str(tmp_path / "map")).toPandas()
    assert len(rows) == 13
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in rows.groupby("shard"))
    loads = [(slot, 10 + slot % 7) for slot in range(8192)]
    before = assign_slots(loads, 40)
    after = rebalance(before, loads, 41)
    moved = {slot for slot in before if before[slot] != after[slot]}
    assert {after[slot] for slot in moved} == {40} and len(moved) < 8192 / 30
    assert shard_documents(no_docs, 3, str(tmp_path / "none")).count() == 0


def test_toxicity_on_held_out_labels(spark):
    docs = spark.read.parquet(scale_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(scale_dir("sf0.1") + "/labels.parquet")
    classifier = fit_toxicity(docs, labels.where("doc_id % 2 = 0"))
    scored = score_toxicity(docs, classifier).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    toxic = scored.toxic == 1
    assert (scored.score[toxic] >= 0.7).mean() > 0.85 and (scored.score[~toxic] >= 0.7).mean() < 0.02
