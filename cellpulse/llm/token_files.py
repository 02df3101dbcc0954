"""Token-id files: every text as token ids, packed in Simple-8b blocks.

A file set is a Parquet folder written by Spark, so it can lie in any store
that the cluster reaches and a lost executor's part is simply written again.
Each row is one block of whole documents in ascending id order:

* ``shard``, ``block``: the block's place; shards follow each other in id order
* ``doc_ids``, ``n_tokens``: the documents of the block and their lengths
* ``word_ends``, ``escape_ends``: where each document's packed words and
  escapes end, so that one document can be decoded alone
* ``words``, ``escapes``: the packed ids (see :mod:`cellpulse.llm.simple8b`)
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellpulse.llm import simple8b
from cellpulse.llm.encoder import default_tokenizer, worker_encoder
from cellpulse.llm.tables import documents
from cellpulse.llm.words import slices
from cellpulse.sinks.workspace import new_output_path

#: Texts encoded at once, and ids after which a block is closed.
BLOCK_IDS = 1 << 18

BLOCKS = (
    "shard int, block int, doc_ids array<bigint>, n_tokens array<int>, "
    "word_ends array<int>, escape_ends array<int>, words binary, escapes binary"
)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer_json)
    shard, block = TaskContext.get().partitionId(), 0
    doc_ids: list[int] = []
    ids: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    held = 0

    def close() -> pa.RecordBatch:
        n = np.concatenate(lengths)
        words, escapes, word_ends, escape_ends = simple8b.pack(np.concatenate(ids), n)
        row = {
            "shard": pa.array([shard], pa.int32()),
            "block": pa.array([block], pa.int32()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_tokens": pa.array([n], pa.list_(pa.int32())),
            "word_ends": pa.array([word_ends], pa.list_(pa.int32())),
            "escape_ends": pa.array([escape_ends], pa.list_(pa.int32())),
            "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
            "escapes": pa.array([escapes.astype("<u4").tobytes()], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(row)

    for part in slices(batches):
        encoded, n = encoder.encode(part.column(1).to_pylist(), end_id)
        doc_ids += part.column(0).to_pylist()
        ids.append(encoded)
        lengths.append(n)
        held += len(encoded)
        if held >= BLOCK_IDS:
            yield close()
            doc_ids, ids, lengths, held, block = [], [], [], 0, block + 1
    if doc_ids:
        yield close()


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode every whole text of ``docs`` (columns ``doc_id``, ``text``) and
    write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` closes each document; a null text is an empty document. Equal
    ids are allowed and ordered by text. An empty table gives an empty file set.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _blocks(batches, tokenizer_json, end_id), BLOCKS).write.parquet(path)


def _decoded(row: dict) -> Iterator[np.ndarray]:
    n = np.array(row["n_tokens"], dtype=np.int64)
    ids = simple8b.unpack(
        np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u4"), np.array(row["word_ends"]), n
    )
    yield from np.split(ids, np.cumsum(n)[:-1])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            n = np.array(row["n_tokens"], dtype=np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([row["shard"]] * len(n), pa.int32()),
                    "block": pa.array([row["block"]] * len(n), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "within": pa.array(np.cumsum(n) - n, pa.int64()),
                    "n_tokens": pa.array(n, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4")) for ids in _decoded(row)], pa.int64()),
                }
            )


def _texts_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "ids": pa.array([ids.astype(np.int64) for ids in _decoded(row)], pa.list_(pa.int64())),
                }
            )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The decoded documents of a file set: ``doc_id`` and its ``ids``."""
    return spark.read.parquet(path).mapInArrow(_texts_of_ids, "doc_id bigint, ids array<bigint>")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set, from its decoded ids: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.parquet(path)
    block_ids = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # Few rows: one for each block, then one for each shard.
    blocks = files.select("shard", "block", block_ids.alias("block_ids"))
    shards = blocks.groupBy("shard").agg(F.sum("block_ids").alias("shard_ids"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = shards.select(
        "shard", F.coalesce(F.sum("shard_ids").over(before.orderBy("shard")), F.lit(0)).alias("shard_start")
    )
    in_shard = F.coalesce(F.sum("block_ids").over(before.partitionBy("shard").orderBy("block")), F.lit(0))
    starts = blocks.withColumn("block_start", in_shard).join(shard_starts, "shard")
    digests = files.mapInArrow(
        _digests, "shard int, block int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return digests.join(starts, ["shard", "block"]).select(
        "doc_id",
        (F.col("shard_start") + F.col("block_start") + F.col("within")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, each closed by id 2, and read
    back where every document lies in them and the checksum of its ids."""
    path = new_output_path(spark, "token_files")
    write_token_files(documents(spark, data_dir), path, end_id=2)
    return read_token_index(spark, path)
