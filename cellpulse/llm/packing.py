"""Packing documents into training sequences of balanced attention cost.

The cost of a piece of ``n`` tokens is estimated as a linear part (layers that
work token by token) plus a quadratic part (attention within the piece). In
every window of documents, pieces go in descending length to the sequence of
lowest cost that still has room. A piece that fits nowhere whole is cut, so
sequences are full and there is next to no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cellpulse.llm.encoder import default_tokenizer, worker_encoder
from cellpulse.llm.tables import documents
from cellpulse.llm.words import slices

#: Tokens that are packed together; bounds a task's memory.
WINDOW_TOKENS = 1 << 20
#: A piece of n tokens costs LINEAR * n + n * n; attention outweighs the rest
#: of a layer for pieces longer than this many tokens.
LINEAR = 6144

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def assign(lengths: np.ndarray, capacity: int, n_sequences: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``capacity`` tokens into ``n_sequences``.

    Returns ``(piece, start in the piece, length, sequence, offset)``. Tokens
    beyond the room of all sequences stay out; the caller packs them later.
    """
    room = np.full(n_sequences, capacity, dtype=np.int64)
    cost = np.zeros(n_sequences)
    placed = []

    def put(piece: int, start: int, length: int, sequence: int) -> None:
        placed.append((piece, start, length, sequence, int(capacity - room[sequence])))
        room[sequence] -= length
        cost[sequence] += LINEAR * length + float(length) ** 2

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, start = int(lengths[piece]), 0
        while start < length:
            left = length - start
            fits = np.flatnonzero(room >= left)
            if len(fits):
                put(piece, start, left, int(fits[np.argmin(cost[fits])]))
                break
            widest = int(np.argmax(room)) if n_sequences else -1
            if widest < 0 or room[widest] == 0:
                break
            cut = int(room[widest])
            put(piece, start, cut, widest)
            start += cut
    return placed


def _packed(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer_json)
    next_sequence = TaskContext.get().partitionId() << 33
    # Waiting pieces: document, start in it, ids, tokens of the document.
    waiting: list[tuple[int, int, np.ndarray, int]] = []
    held = 0

    def rows(pieces, placed, first_sequence):
        cut = [pieces[p][2][start : start + length] for p, start, length, _, _ in placed]
        columns = [
            [pieces[p][0] for p, *_ in placed],
            [pieces[p][1] + start for p, start, *_ in placed],
            [len(ids) for ids in cut],
            [zlib.crc32(ids.astype("<u4")) for ids in cut],
            [pieces[p][3] for p, *_ in placed],
            [first_sequence + sequence for *_, sequence, _ in placed],
            [offset for *_, offset in placed],
        ]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def pack(pieces, n_sequences, size):
        placed = assign(np.array([len(p[2]) for p in pieces], dtype=np.int64), size, n_sequences)
        done = np.zeros(len(pieces), dtype=np.int64)
        for p, start, length, _, _ in placed:
            done[p] = max(done[p], start + length)
        left = [(d, s + int(k), ids[k:], n) for (d, s, ids, n), k in zip(pieces, done) if k < len(ids)]
        return placed, left

    for part in slices(batches):
        ids, n = encoder.encode(part.column(1).to_pylist(), end_id)
        for doc_id, own in zip(part.column(0).to_pylist(), np.split(ids, np.cumsum(n)[:-1])):
            for start in range(0, len(own), capacity):
                waiting.append((doc_id, start, own[start : start + capacity], len(own)))
        held += len(ids)
        if held >= max(WINDOW_TOKENS, capacity):
            n_sequences = held // capacity
            placed, left = pack(waiting, n_sequences, capacity)
            yield rows(waiting, placed, next_sequence)
            next_sequence += n_sequences
            waiting, held = left, sum(len(p[2]) for p in left)
    # The rest fills whole sequences, then shorter ones whose lengths are
    # powers of two, which need no padding either.
    size = capacity
    while held:
        if n_sequences := held // size:
            placed, left = pack(waiting, n_sequences, size)
            yield rows(waiting, placed, next_sequence)
            next_sequence += n_sequences
            waiting, held = left, sum(len(p[2]) for p in left)
        size = 1 << (held.bit_length() - 1) if held else 0


def pack_documents(docs: DataFrame, end_id: int, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text of ``docs`` (columns ``doc_id``, ``text``), close
    it with ``end_id`` and pack all ids into sequences of ``capacity`` tokens.

    Returns one row per piece: the document, where the piece starts in it, its
    length and checksum, the document's length, the sequence, and the piece's
    offset there. Texts are packed where they are read, so nothing is shuffled.
    A null text is an empty document; an empty table gives no pieces.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _packed(batches, tokenizer_json, end_id, capacity), PIECES
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each closed by id 1, packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), end_id=1)
