"""Token files and packing against plain encoding, and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellpulse.llm import simple8b
from cellpulse.llm.encoder import WordEncoder, default_tokenizer
from cellpulse.llm.packing import pack_documents
from cellpulse.llm.token_files import read_token_ids, read_token_index, write_token_files
from odd_rows import no_docs, odd_docs, odd_texts


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("top", [1, 2, 300, 32766, 32767, 32768, 2**32 - 1])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(top)
    lengths = np.array([1, 70, 1, 4, 5, 333])
    ids = rng.integers(0, top, lengths.sum(), endpoint=True).astype(np.uint32)
    words, escapes, word_ends, _ = simple8b.pack(ids, lengths)
    assert np.array_equal(simple8b.unpack(words, escapes, word_ends, lengths), ids)


def test_token_files_hold_the_ids_in_document_order(spark, odd_docs, odd_texts, encode, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, end_id=2)
    want = {doc_id: [*encode(text), 2] for doc_id, text, _ in odd_texts}
    assert {r.doc_id: list(r.ids) for r in read_token_ids(spark, path).collect()} == want
    start = 0
    for row in sorted(read_token_index(spark, path).collect()):
        ids = want[row.doc_id]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_word_by_word_equals_encoding_whole_texts(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        tokenizer_json = f.read()
    texts = ["one <|endoftext|> two", "a  <|endoftext|>  b", "<|endoftext|>", None, "", " ", "x\u0391\u03a3 \u03a3. don't 'S", "\t a  \u0308b\u00a0c"]
    plain = Tokenizer.from_str(tokenizer_json)
    ids, n = WordEncoder(tokenizer_json).encode(texts, 7)
    want = [[*plain.encode(text or "", add_special_tokens=False).ids, 7] for text in texts]
    assert [own.tolist() for own in np.split(ids, np.cumsum(n)[:-1])] == want


def test_packing_places_every_token_once(odd_docs, odd_texts, encode):
    want = {doc_id: [*encode(text), 1] for doc_id, text, _ in odd_texts}
    pieces = pack_documents(odd_docs, end_id=1, capacity=256).toPandas()
    assert set(pieces.doc_id) == set(want)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(want[doc_id])
        for piece in own.itertuples():
            ids = np.array(want[doc_id][piece.start : piece.start + piece.length], "<u4")
            assert zlib.crc32(ids.tobytes()) == piece.ids_crc32
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == 1 << (int(own.length.sum()).bit_length() - 1) <= 256


def test_empty_table(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path / "none"), end_id=2)
    assert read_token_index(spark, str(tmp_path / "none")).count() == 0
    assert pack_documents(no_docs, end_id=1).count() == 0
