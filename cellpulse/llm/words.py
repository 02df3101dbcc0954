"""Hashes of the words of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit value for each one, different for each seed."""
    x = x + np.uint64((_BASE * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    while len(_POWERS[0]) < n:
        known = _POWERS[0]
        _POWERS[0] = np.concatenate([known, known * (known[-1:] * np.uint64(_BASE))])
    return _POWERS[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and the last ends.
    A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of ``texts``, in text order, and the number
    of words of each text. Words are separated by ASCII white space."""
    data, offsets = text_bytes(texts)
    in_word = ~_SPACE[data]
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    opening = offsets[:-1][np.diff(offsets) > 0]
    starts[opening] = in_word[opening]
    letters = np.flatnonzero(in_word)
    first = np.flatnonzero(starts[letters])
    if not len(first):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = (data[letters].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, first))
    ends = np.searchsorted(letters[first], offsets)
    return hashes, np.diff(ends)


def slices(batches: Iterator[pa.RecordBatch], n_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``n_bytes``, or one text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + n_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
