"""Packing whole documents by length patterns: every token once, next to no padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellpulse.llm.length_patterns import fit_patterns, plan_sequences
from cellpulse.llm.pattern_packing import pack_whole_documents
from odd_rows import no_docs, odd_docs, odd_texts


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def places(histogram: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Offset and length of every document, by sequence."""
    runs = plan_sequences(histogram).tolist()
    found: dict[int, list[tuple[int, int]]] = {}
    for at, (length, first, times, sequence, offset) in enumerate(runs):
        following = runs[at + 1] if at + 1 < len(runs) and runs[at + 1][0] == length else None
        end = following[1] if following else int(histogram[length])
        for k in range(end - first):
            found.setdefault(sequence + k // times, []).append((offset + k % times * length, length))
    return found


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
def test_plan_places_every_length_once(counts):
    histogram = np.array([0, *counts])
    found = places(histogram)
    assert sorted(found) == list(range(len(found)))
    lengths = [length for held in found.values() for _, length in held]
    assert np.array_equal(np.bincount(lengths, minlength=len(histogram)), histogram)
    for held in found.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= len(histogram) - 1


def test_plan_needs_hardly_more_sequences_than_tokens_do():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(4.5, 0.9, 50_000).astype(int) + 1, 512)
    histogram = np.bincount(lengths, minlength=513)
    assert len(places(histogram)) <= 1.002 * lengths.sum() / 512
    # A plan for very many documents takes no longer and wastes no more.
    runs = plan_sequences(histogram * 10**6)
    assert len(runs) < 20_000


def test_fitted_patterns_fill_a_sequence_and_come_near_the_histogram():
    histogram = np.zeros(65, dtype=int)
    histogram[[40, 24, 30, 20, 14, 16]] = [500, 300, 100, 100, 300, 400]
    patterns, repeats = fit_patterns(histogram)
    assert (patterns.sum(axis=1) == 64).all()
    used = np.bincount(patterns.ravel(), np.repeat(repeats, 4), 65)[1:]
    assert np.abs(used - histogram[1:]).sum() < 0.3 * histogram.sum()


def test_every_token_of_odd_documents_is_placed_once(odd_docs, odd_texts, tokenizer):
    encode = Tokenizer.from_file(tokenizer)
    want = {doc_id: [*encode.encode(text or "", add_special_tokens=False).ids, 1] for doc_id, text, _ in odd_texts}
    pieces = pack_whole_documents(odd_docs, 1, tokenizer, capacity=256).toPandas()
    assert set(pieces.doc_id) == set(want)
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = want[doc_id]
        assert list(own.piece) == list(range(-(-len(ids) // 256)))
        for piece in own.itertuples():
            assert piece.start == piece.piece * 256 and piece.length == min(256, len(ids) - piece.start)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256


def test_copies_null_ids_and_clashing_columns(spark, no_docs, tokenizer):
    rows = [(None, "same words", 1, "x")] * 300 + [(5, None, 2, "y"), (5, "one", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int, sequence_id string").repartition(7)
    pieces = pack_whole_documents(docs, 1, tokenizer, capacity=64).toPandas()
    assert len(pieces) == 302 and pieces.groupby("sequence_id").length.sum().max() <= 64
    assert not pieces.duplicated(["sequence_id", "offset"]).any()
    assert pieces.sequence_id.nunique() == -(-int(pieces.length.sum()) // 64)
    assert pack_whole_documents(no_docs, 1, tokenizer).count() == 0
