"""Packing whole documents into as few training sequences as possible.

Documents are encoded where they are read. Only the histogram of their lengths,
whose size the capacity bounds, reaches the driver, where
:mod:`cellpulse.llm.length_patterns` plans which lengths share a sequence. Each
document then finds its place from its length and its rank among the documents of
that length, so that no group of equal lengths is ever gathered in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.encoder import worker_encoder
from cellpulse.llm.length_patterns import plan_sequences
from cellpulse.llm.tables import documents
from cellpulse.llm.words import slices
from cellpulse.sinks.workspace import materialize

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = f"{PIECES}, sequence_id bigint, offset bigint"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every text, each with its task and its rank among the task's pieces of that length."""
    encoder = worker_encoder(tokenizer_json)
    task = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, dtype=np.int64)
    for part in slices(batches):
        ids, n = encoder.encode(part.column("text").to_pylist(), end_id)
        ids = ids.astype("<u4")
        pieces = -(-n // capacity)
        doc = np.repeat(np.arange(len(n)), pieces)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = number * capacity
        length = np.minimum(n[doc] - start, capacity)
        ends = np.cumsum(length)
        crc = [zlib.crc32(ids[end - size : end]) for end, size in zip(ends.tolist(), length.tolist())]
        by_length = np.argsort(length, kind="stable")
        lengths, first, counts = np.unique(length[by_length], return_index=True, return_counts=True)
        rank = np.empty(len(length), dtype=np.int64)
        rank[by_length] = np.arange(len(length)) - np.repeat(first, counts) + seen[length[by_length]]
        seen[lengths] += counts
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array(doc)),
                pa.array(number, pa.int32()),
                pa.array(start),
                pa.array(length),
                pa.array(crc, pa.int64()),
                pa.array(np.full(len(doc), task), pa.int32()),
                pa.array(rank),
            ],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"],
        )


def _placed(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    lengths, first, times, sequence, offset = plan.T
    keys = (lengths << 40) + first
    for batch in batches:
        length, rank = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "rank"))
        run = np.searchsorted(keys, (length << 40) + rank, side="right") - 1
        after = rank - first[run]
        places = [sequence[run] + after // times[run], offset[run] + after % times[run] * length]
        names = [field.split()[0] for field in PLACED.split(", ")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, places)], names=names)


def pack_whole_documents(docs: DataFrame, end_id: int, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Encode every whole text of ``docs`` (columns ``doc_id``, ``text``) with the
    tokenizer file, close it with ``end_id``, and pack the documents into few
    sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut, into full sequences and a
    rest. Returns one row per piece: the document, the piece's number and start
    in it, its length and checksum, its sequence, and its offset there. Further
    columns of ``docs`` are ignored. A null text is an empty document, which still
    has its end id; equal texts and rows with a null or repeated id are packed
    like any others; an empty table gives no pieces. The plan takes time in
    proportion to the square of ``capacity``.
    """
    with open(tokenizer, encoding="utf-8") as f:
        tokenizer_json = f.read()
    encoded = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer_json, end_id, capacity), f"{PIECES}, task int, rank bigint"
    )
    pieces = materialize(encoded, "pieces")
    per_task = materialize(pieces.groupBy("length", "task").count(), "piece_lengths")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in per_task.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    plan = plan_sequences(histogram)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    names = [field.split()[0] for field in PIECES.split(", ")]
    return ranked.select(*names, "rank").mapInArrow(lambda batches: _placed(batches, plan), PLACED)


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each closed by id 1, packed into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole_documents(documents(spark, data_dir), end_id=1, tokenizer=tokenizer)
