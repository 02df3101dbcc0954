"""Exact removal of long byte strings that occur more than once.

Every string of ``length`` bytes has an anchor: the place of the smallest hash
among the short grams in it. Equal strings have the same anchor, so only texts
around equal anchors need to be compared. Neighbouring strings with one anchor
form a segment. Equal segments are counted first. Segments that share an anchor
but differ are cut into pieces at fixed distances from it, and equal pieces are
counted. What differs still goes through a suffix array, where neighbours with a
common prefix of ``length`` bytes are repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from cellpulse.llm.suffixes import common_prefixes, suffix_array
from cellpulse.llm.tables import documents
from cellpulse.llm.words import mix, slices, text_bytes
from cellpulse.sinks.workspace import materialize

#: String starts in a piece of a segment.
PIECE = 64
#: Bytes of segments that are held, and of pieces that are sorted, together.
HELD_BYTES = 1 << 22
SORTED_BYTES = 1 << 18

SEGMENTS = "doc_id bigint, start int, n int, anchor bigint, anchor_at int, digest binary"


def gram_bytes(length: int) -> int:
    """Bytes of a gram: the largest power of two up to a third of the strings' length.
    Longer grams are shared by fewer texts, but give more segments."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First string start, number of string starts, anchor place and anchor hash
    of every segment in the texts that ``offsets`` mark in ``data``."""
    none = (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    if len(data) < length:
        return none
    grams = data.astype(np.uint64) + np.uint64(1)
    step = 1
    base = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
    gram = gram_bytes(length)
    while step < gram:
        grams = grams[:-step] * base + grams[step:]
        base, step = base * base, 2 * step
    grams = mix(grams)
    # The hash's upper half above the place: ties go to the first gram.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    window, width = length - gram + 1, 1
    while 2 * width <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < window:
        low = np.minimum(low[: len(low) - (window - width)], low[window - width :])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(place))
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(place)]
    inside = starts + length <= ends
    fresh = inside.copy()
    fresh[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(fresh)
    counts = np.add.reduceat(inside.astype(np.int64), first) if len(first) else first
    return first, counts, place[first], grams[place[first]]


def _segmented(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        first, counts, places, anchors = segments(data, offsets, length)
        text = np.searchsorted(offsets, first, side="right") - 1
        raw = data.tobytes()
        digests = [
            hashlib.blake2b(raw[a : a + n + length - 1], digest_size=16).digest()
            for a, n in zip(first.tolist(), counts.tolist())
        ]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id").take(pa.array(text)),
                "start": pa.array(first - offsets[text], pa.int32()),
                "n": pa.array(counts, pa.int32()),
                "anchor": pa.array(anchors.view(np.int64)),
                "anchor_at": pa.array(places - first, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        lists = batch.column("segments")
        text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        segment = lists.flatten()
        start, n = segment.field("start").to_numpy() + offsets[text], segment.field("n").to_numpy()
        raw = data.tobytes()
        yield pa.RecordBatch.from_pydict(
            {
                "anchor": segment.field("anchor"),
                "anchor_at": segment.field("anchor_at"),
                "digest": segment.field("digest"),
                "bytes": pa.array([raw[a : a + k + length - 1] for a, k in zip(start.tolist(), n.tolist())], pa.binary()),
            }
        )


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its strings of ``length`` bytes that also
    start elsewhere in any of them."""
    # UTF-8 has no byte 255, so raising all by one leaves 0 to close each text.
    text = np.concatenate([np.append(np.frombuffer(t, np.uint8) + 1, 0).astype(np.uint8) for t in texts])
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    order = suffix_array(text, length)
    order = order[order + length <= ends[order]]
    equal = common_prefixes(text, order, length) >= length
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[:-1][equal]] = True
    repeated[order[1:][equal]] = True
    return [np.flatnonzero(part) for part in np.split(repeated, np.cumsum(sizes)[:-1])]


def repeated_in_segments(texts: list[bytes], anchors_at: list[int], length: int) -> list[np.ndarray]:
    """Like :func:`repeated_starts`, for segments with their anchors' places.

    All strings that start in one piece share the ``length - PIECE + 1`` bytes of
    its core. Only pieces with the same core can hold equal strings, and only one
    of several equal pieces is sorted.
    """
    digest = lambda part: hashlib.blake2b(part, digest_size=16).digest()
    by_core: dict[bytes, dict[bytes, list[tuple[int, int, int]]]] = {}
    found = [np.zeros(len(text) - length + 1, dtype=bool) for text in texts]
    for k, (text, at) in enumerate(zip(texts, anchors_at)):
        last = len(text) - length
        for piece in range((at - last) // PIECE, at // PIECE + 1):
            core = at - piece * PIECE
            low, high = max(0, core - PIECE + 1), min(last, core)
            pieces = by_core.setdefault(digest(text[core : core - PIECE + 1 + length]), {})
            pieces.setdefault(digest(text[low : high + length]), []).append((k, low, high))
    batch: list[list[tuple[int, int, int]]] = []
    held = 0

    def sort_batch() -> None:
        firsts = [texts[k][low : high + length] for k, low, high in (places[0] for places in batch)]
        for places, starts in zip(batch, repeated_starts(firsts, length)):
            for k, low, _ in places:
                found[k][low + starts] = True

    for pieces in by_core.values():
        for places in pieces.values():
            if len(places) > 1:
                for k, low, high in places:
                    found[k][low : high + 1] = True
        if len(pieces) > 1:
            batch += pieces.values()
            held += sum(high - low + length for (_, low, high), *_ in pieces.values())
            if held >= SORTED_BYTES:
                sort_batch()
                batch, held = [], 0
    if batch:
        sort_batch()
    return [np.flatnonzero(repeated) for repeated in found]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring numbers."""
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)]


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of segments that come sorted by anchor."""
    anchors: list[int] = []
    anchors_at: list[int] = []
    digests: list[bytes] = []
    texts: list[bytes] = []
    held = 0

    def finish() -> pa.RecordBatch:
        rows = [
            (anchor, digest, low, high)
            for anchor, digest, found in zip(anchors, digests, repeated_in_segments(texts, anchors_at, length))
            if len(found)
            for low, high in zip(*_runs(found))
        ]
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32())
        names = ["anchor", "digest", "low", "high"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for batch in batches:
        names = ("anchor", "anchor_at", "digest", "bytes")
        for anchor, at, digest, text in zip(*(batch.column(c).to_pylist() for c in names)):
            if held >= HELD_BYTES and anchor != anchors[-1]:
                yield finish()
                anchors, anchors_at, digests, texts, held = [], [], [], [], 0
            anchors.append(anchor)
            anchors_at.append(at)
            digests.append(digest)
            texts.append(text)
            held += len(text)
    if texts:
        yield finish()


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, low, high``: ranges of starts in a text's bytes at which a
    string of ``length`` bytes begins that also begins anywhere else."""
    found = docs.select("doc_id", "text").mapInArrow(lambda b: _segmented(b, length), SEGMENTS)
    found = materialize(found, "segments")
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = materialize(found.join(shared, "anchor"), "shared_segments")
    distinct = found.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n", "anchor_at")).alias("first")
    )
    distinct = materialize(distinct, "distinct_segments")

    # Segments that share an anchor but differ: their texts are compared.
    mixed = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    segment = F.struct("first.start", "first.n", "first.anchor_at", "anchor", "digest").alias("segment")
    places = distinct.join(mixed, "anchor").select("first.doc_id", segment)
    places = places.groupBy("doc_id").agg(F.collect_list("segment").alias("segments"))
    texts = docs.select("doc_id", "text").join(places, "doc_id")
    texts = texts.mapInArrow(lambda b: _cut_out(b, length), "anchor bigint, anchor_at int, digest binary, bytes binary")
    partly = (
        texts.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda b: _compared(b, length), "anchor bigint, digest binary, low int, high int")
    )
    wholly = distinct.where("copies > 1").select("anchor", "digest", F.lit(0).alias("low"), (F.col("first.n") - 1).alias("high"))
    repeated = materialize(partly.union(wholly), "repeated_strings")
    return found.join(repeated, ["anchor", "digest"]).select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


def kept_bytes(text: bytes, low: np.ndarray, high: np.ndarray, length: int) -> tuple[bytes, int]:
    """What is left of ``text`` without the strings that start in the ranges,
    and how many runs of bytes go."""
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, low, 1)
    np.add.at(edges, high + length, -1)
    keep = np.cumsum(edges[:-1]) == 0
    n_spans = int(np.count_nonzero(~keep & np.append(True, keep[:-1])))
    return np.frombuffer(text, np.uint8)[keep].tobytes(), n_spans


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove from every text the bytes covered by a string of ``length`` bytes
    that also starts anywhere else, in the same text or another.

    ``docs`` has ``doc_id`` and ``text``; ids tell texts apart. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the bytes left) to
    its columns, replacing those of the same names. Strings are judged on the
    input, so all copies go, also of rows that are repeated whole. A null text
    is an empty one; texts shorter than ``length`` stay whole.
    """
    added = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    docs = docs.drop(*added, "_ranges")
    given = docs.columns
    ranges = repeated_strings(docs, length).groupBy("doc_id")
    ranges = ranges.agg(F.collect_list(F.struct("low", "high")).alias("_ranges"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, found in zip(batch.column("text"), batch.column("_ranges")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not found.is_valid:
                    rows.append((len(raw), 0, 0, raw))
                    continue
                low, high = (found.values.field(k).to_numpy().astype(np.int64) for k in ("low", "high"))
                kept, n_spans = kept_bytes(raw, low, high, length)
                rows.append((len(raw), len(raw) - len(kept), n_spans, kept))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), added.values())]
            own = [batch.column(c) for c in given]
            yield pa.RecordBatch.from_arrays([*own, *columns], names=[*given, *added])

    schema = StructType(docs.schema.fields)
    for name in added:
        schema = schema.add(name, BinaryType() if name == "kept" else LongType())
    return docs.join(ranges, "doc_id", "left").mapInArrow(removed, schema)


def removed_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    out = remove_repeated(documents(spark, data_dir).select("doc_id", "text"), 400)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
