"""Sharding by fixed virtual slots.

Every record hashes into one of thousands of virtual slots, for good. Which
shard a slot lies in is written in a small versioned table. Rebalancing edits
that table and never the hash, so only the records of moved slots move.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from cellpulse.llm.tables import documents
from cellpulse.sinks.workspace import materialize, new_output_path

VIRTUAL_SLOTS = 8192
SLOT_MAP = StructType([StructField(name, IntegerType(), False) for name in ("version", "virtual_slot", "shard")])


def virtual_slot(key: str, n_slots: int = VIRTUAL_SLOTS):
    """The virtual slot of a record, from its key alone. A null key has one too."""
    return F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(n_slots)).cast("int")


def assign_slots(loads: Iterable[tuple[int, int]], n_shards: int, n_slots: int = VIRTUAL_SLOTS) -> dict[int, int]:
    """First map: slots in descending load, each to the lightest shard so far."""
    load_of = dict(loads)
    shards = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for slot in sorted(range(n_slots), key=lambda s: (-load_of.get(s, 0), s)):
        load, shard = heapq.heappop(shards)
        placed[slot] = shard
        heapq.heappush(shards, (load + load_of.get(slot, 0), shard))
    return placed


def rebalance(
    current: dict[int, int], loads: Iterable[tuple[int, int]], n_shards: int, tolerance: float = 0.01
) -> dict[int, int]:
    """An edited map for ``n_shards`` shards that moves few slots: the heaviest
    shard gives a slot that narrows the gap to the lightest one, until the gap
    is within ``tolerance`` of a mean shard or no slot narrows it. Slots of
    shards that are gone are placed anew."""
    load_of = dict(loads)
    slots: dict[int, list[int]] = {shard: [] for shard in range(n_shards)}
    homeless = []
    for slot, shard in sorted(current.items()):
        (slots[shard] if shard < n_shards else homeless).append(slot)
    total = {shard: sum(load_of.get(s, 0) for s in own) for shard, own in slots.items()}
    for slot in sorted(homeless, key=lambda s: -load_of.get(s, 0)):
        shard = min(total, key=lambda k: (total[k], k))
        slots[shard].append(slot)
        total[shard] += load_of.get(slot, 0)
    while True:
        high, low = max(total, key=lambda k: (total[k], -k)), min(total, key=lambda k: (total[k], k))
        gap = total[high] - total[low]
        movable = [s for s in slots[high] if 0 < load_of.get(s, 0) < gap]
        if not movable or gap <= tolerance * sum(total.values()) / n_shards:
            break
        slot = min(movable, key=lambda s: (abs(gap / 2 - load_of[s]), s))
        slots[high].remove(slot)
        slots[low].append(slot)
        total[high] -= load_of[slot]
        total[low] += load_of[slot]
    return {slot: shard for shard, own in slots.items() for slot in own}


def write_slot_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> None:
    """Append a version of the map to the table at ``path``; older ones stay."""
    rows = [(version, slot, shard) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, SLOT_MAP).coalesce(1).write.mode("append").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the map, by default the newest: ``virtual_slot, shard``."""
    table = spark.read.schema(SLOT_MAP).parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == version).select("virtual_slot", "shard")


def shard_documents(docs: DataFrame, n_shards: int, map_path: str, n_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Put every row of ``docs`` (columns ``doc_id``, ``text``) into a shard so
    that the shards hold nearly the same number of bytes.

    A row's size is its text in UTF-8 plus 16 bytes; a null text has none. The
    map is stored at ``map_path`` as version 1. ``slot`` is the row's place in
    its shard, from 0 without gaps. The driver sees one number for each virtual
    slot, and the map that is broadcast has ``n_slots`` rows at any data size.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot("doc_id", n_slots).alias("virtual_slot"),
        ),
        "shard_sizes",
    )
    loads = sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows")).collect()
    write_slot_map(spark, map_path, 1, assign_slots([(r.virtual_slot, r.bytes) for r in loads], n_shards, n_slots))
    counts = spark.createDataFrame([(r.virtual_slot, r.n_rows) for r in loads], "virtual_slot int, n_rows bigint")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        read_slot_map(spark, map_path)
        .join(counts, "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("first"))
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        sized.withColumn("in_slot", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(placed), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("in_slot")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly the same number of bytes."""
    return shard_documents(documents(spark, data_dir), 40, new_output_path(spark, "slot_map"))
