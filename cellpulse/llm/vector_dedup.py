"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least ``t`` lie within ``eps = sqrt(2 - 2 t)``
of each other. Vectors are turned onto the principal dimensions of all vectors
and sorted by grid cells of width eps on the leading ones. The sorted sequence
is cut into blocks. Two blocks are joined by halving them again and again and
skipping every pair of parts whose bounding boxes are further apart than eps.
Only parts that may hold a link are compared, by exact cosines. Every block travels
to all blocks near it, so blocks grow with the table: there are few of them as
long as a task can hold two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellpulse.llm.components import connected_components, local_components
from cellpulse.llm.streams import starts_of_groups, whole_groups
from cellpulse.llm.tables import embeddings
from cellpulse.sinks.workspace import materialize

#: Vectors that a block holds at least, and those in the parts that are compared whole.
BLOCK = 4096
PART = 256
#: Blocks that a table is cut into unless they would hold more than so many bytes.
BLOCKS = 8
BLOCK_BYTES = 32 << 20
#: Principal dimensions in the sort key, and in bounding boxes.
GRID_DIMENSIONS = 4
BOX_DIMENSIONS = 16
#: Allowance for rounding when parts are skipped.
SLACK = 1e-9


def _unit(arrays: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros."""
    lengths = np.diff(arrays.offsets.to_numpy())
    out = np.zeros((len(arrays), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = arrays.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps the squares in range
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _boxes(unit: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors on the leading axes, and the length of what the others hold,
    which bounds the distance as well."""
    box = unit @ axes[:, :BOX_DIMENSIONS]
    return np.column_stack([box, np.sqrt(np.maximum(0, 1 - (box * box).sum(axis=1)))])


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of all ``embedding`` values, by descending spread. Every
    task adds up its products; Spark sums ``width * width`` cells."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit = _unit(batch.column(0), width)
            total += unit.T @ unit
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(width * width)), "value": pa.array(total.ravel())})

    summed = vectors.select("embedding").mapInArrow(products, "cell bigint, value double").groupBy("cell").sum("value")
    total = np.zeros(width * width)
    for cell, value in summed.collect():
        total[cell] = value
    _, axes = np.linalg.eigh(total.reshape(width, width))
    return axes[:, ::-1]


def _joined_parts(boxes_a, boxes_b, a: slice, b: slice, eps: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of parts that may hold points within ``eps``, found by halving."""
    if same and a.start >= b.stop:
        return
    pa_, pb = boxes_a[a], boxes_b[b]
    gap = np.maximum(0, np.maximum(pa_.min(axis=0) - pb.max(axis=0), pb.min(axis=0) - pa_.max(axis=0)))
    if (gap**2).sum() > eps * eps + SLACK:
        return
    size_a, size_b = a.stop - a.start, b.stop - b.start
    if max(size_a, size_b) <= PART:
        yield a, b
    elif size_a >= size_b:
        middle = a.start + size_a // 2
        yield from _joined_parts(boxes_a, boxes_b, slice(a.start, middle), b, eps, same)
        yield from _joined_parts(boxes_a, boxes_b, slice(middle, a.stop), b, eps, same)
    else:
        middle = b.start + size_b // 2
        yield from _joined_parts(boxes_a, boxes_b, a, slice(b.start, middle), eps, same)
        yield from _joined_parts(boxes_a, boxes_b, a, slice(middle, b.stop), eps, same)


def join_blocks(unit_a, unit_b, boxes_a, boxes_b, widths_a, widths_b, weights_a, weights_b, threshold, same):
    """Join two blocks, or one with itself.

    Returns how many vectors (by ``weights``) each row of either block links
    with, and for each row the smallest row it is connected with inside the two
    blocks, rows of the second counted behind those of the first.
    """
    n_a, n = len(unit_a), len(unit_a) + (0 if same else len(unit_b))
    shift = 0 if same else n_a
    links = np.zeros(n, dtype=np.int64)
    ends_a, ends_b, waiting = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 0
    eps = float(np.sqrt(2 - 2 * threshold))
    for a, b in _joined_parts(boxes_a, boxes_b, slice(0, n_a), slice(0, len(unit_b)), eps, same):
        near = unit_a[a] @ unit_b[b].T >= threshold
        near &= widths_a[a][:, None] == widths_b[b][None, :]
        if same:  # each pair once
            near &= np.arange(a.start, a.stop)[:, None] < np.arange(b.start, b.stop)[None, :]
        if not near.any():
            continue
        links[a] += near @ weights_b[b]
        links[shift + b.start : shift + b.stop] += weights_a[a] @ near
        # Within the part, only a forest of the links is kept.
        rows, columns = np.nonzero(near)
        label = local_components(near.shape[0] + near.shape[1], rows, columns + near.shape[0])
        place = np.append(np.arange(a.start, a.stop), np.arange(b.start, b.stop) + shift)
        tied = np.flatnonzero(label != np.arange(len(label)))
        ends_a.append(place[tied])
        ends_b.append(place[label[tied]])
        waiting += len(tied)
        if waiting > 4 * n:  # so that links do not pile up
            label = local_components(n, np.concatenate(ends_a), np.concatenate(ends_b))
            tied = np.flatnonzero(label != np.arange(n))
            ends_a, ends_b, waiting = [tied], [label[tied]], 0
    return links, local_components(n, np.concatenate(ends_a), np.concatenate(ends_b))


def _sorted_blocks(vectors: DataFrame, axes: np.ndarray, eps: float, size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors in grid order with their ``block`` of ``size`` and ``place``,
    and the bounding box of each block."""
    width = len(axes)
    kind = vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, copies bigint, embedding {kind}, cells array<int>, box array<double>"

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            box = _boxes(_unit(batch.column("embedding"), width), axes)
            cells = np.floor(box[:, : min(GRID_DIMENSIONS, width)] / eps).astype(np.int32)
            columns = {
                **{name: batch.column(name) for name in ("vec_id", "copies", "embedding")},
                "cells": pa.array(list(cells), pa.list_(pa.int32())),
                "box": pa.array(list(box), pa.list_(pa.float64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            extra = [pa.array([part] * batch.num_rows, pa.int32()), pa.array(np.arange(at, at + batch.num_rows))]
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "part", "at"])

    in_order = (
        vectors.select("vec_id", "copies", "embedding")
        .mapInArrow(turned, schema)
        .repartitionByRange("cells", "vec_id")
        .sortWithinPartitions("cells", "vec_id")
        .mapInArrow(numbered, f"{schema}, part int, at bigint")
    )
    in_order = materialize(in_order, "grid_order")
    parts = in_order.groupBy("part").count()  # one row for each task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    placed = in_order.join(F.broadcast(parts), "part").withColumn("place", F.col("first") + F.col("at"))
    placed = placed.withColumn("block", F.floor(F.col("place") / size))
    dims = range(min(BOX_DIMENSIONS, width) + 1)
    boxes = placed.groupBy("block").agg(
        F.array(*[F.min(F.get("box", F.lit(k))) for k in dims]).alias("low"),
        F.array(*[F.max(F.get("box", F.lit(k))) for k in dims]).alias("high"),
    )
    return placed.select("block", "place", "vec_id", "copies", "embedding"), materialize(boxes, "grid_blocks")


def _near_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """Pairs of blocks whose bounding boxes are within ``eps``, each once."""
    boxes = blocks.select("block", "low", "high")
    cell = lambda side: F.floor(F.get(side, F.lit(0)) / eps).cast("int")
    left = boxes.select(
        F.col("block").alias("a"), F.struct("low", "high").alias("box_a"),
        F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"),
    )
    right = boxes.select(
        F.col("block").alias("b"), F.struct("low", "high").alias("box_b"),
        F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"),
    )
    gaps = F.zip_with(
        F.zip_with("box_a.low", "box_b.high", lambda x, y: x - y),
        F.zip_with("box_b.low", "box_a.high", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    squared = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return left.join(right, "cell").where("a <= b").where(squared <= eps * eps + SLACK).select("a", "b").distinct()


def _links(placed: DataFrame, boxes: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """``vec_id``, ``links`` and a connected ``other`` for each pair of blocks."""

    def unpacked(rows: pa.Table):
        arrays = rows.column("embedding").combine_chunks()
        unit = _unit(arrays, len(axes))
        return unit, _boxes(unit, axes), np.diff(arrays.offsets.to_numpy()), rows.column("copies").to_numpy()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["a", "b"], lambda batch: batch.num_rows, 1):
            starts = np.flatnonzero(starts_of_groups(rows, ["a", "b"]))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
                pair = rows.slice(start, end - start)
                n_a = int(np.searchsorted(pair.column("side").to_numpy(), 1))
                same = n_a == len(pair)
                side_a = unpacked(pair.slice(0, n_a))
                side_b = side_a if same else unpacked(pair.slice(n_a))
                each = [column for both in zip(side_a, side_b) for column in both]
                links, label = join_blocks(*each, threshold, same)
                ids = pair.column("vec_id").to_numpy()
                found = np.flatnonzero(links)
                columns = {"vec_id": ids[found], "links": links[found], "other": ids[label[found]]}
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    pairs = materialize(_near_blocks(boxes, float(np.sqrt(2 - 2 * threshold))), "near_blocks")
    sides = pairs.select("a", "b", F.lit(0).alias("side"), F.col("a").alias("block")).union(
        pairs.where("a < b").select("a", "b", F.lit(1), "b")
    )
    rows = placed.join(F.broadcast(sides), "block").drop("block")
    rows = rows.repartition("a", "b").sortWithinPartitions("a", "b", "side", "place")
    return rows.mapInArrow(joined, "vec_id bigint, links bigint, other bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between all vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per vector:
    ``n_links`` (vectors it links with), ``component_id`` (the smallest id it
    reaches) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero, or hold a null or non-finite component, link with nothing;
    nor do vectors of different lengths. Equal vectors are joined as one.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.select(
        "vec_id",
        F.when(usable, F.col("embedding")).alias("embedding"),
        *[F.xxhash64(F.lit(seed), "embedding").alias(f"hash_{seed}") for seed in (1, 2)],
    )
    copies = (
        keyed.where("embedding is not null")
        .groupBy("hash_1", "hash_2")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    copies = materialize(copies, "distinct_vectors")
    width, n_distinct = copies.agg(F.max(F.size("embedding")), F.count("*")).first()
    if width is None:
        return vectors.select(
            "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    eps = float(np.sqrt(2 - 2 * threshold))
    axes = principal_axes(copies, width)
    size = max(BLOCK, min(-(-n_distinct // BLOCKS), BLOCK_BYTES // (8 * width)))
    placed, boxes = _sorted_blocks(copies, axes, eps, size)
    links = materialize(_links(placed, boxes, axes, threshold), "vector_links")
    components = connected_components(links.select("vec_id", "other"))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        copies.select("vec_id", "copies", "hash_1", "hash_2")
        .join(counted, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "hash_1",
            "hash_2",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    unusable = keyed.where("embedding is null").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    linked = keyed.where("embedding is not null").drop("embedding").join(classes, ["hash_1", "hash_2"])
    return (
        linked.select("vec_id", "n_links", "component_id")
        .union(unusable)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and class at a cosine of 0.9 or more."""
    return near_duplicate_vectors(embeddings(spark, data_dir))
