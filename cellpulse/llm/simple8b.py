"""Simple-8b packing of token ids into 64-bit words.

The top four bits of a word select how many ids it holds and how wide they are;
the other 60 bits hold the ids, the first one lowest. The widest slot has 15
bits. An id that does not fit below the slot's highest code is written as that
code and kept in full, as 32 bits, in a list of escapes. Every document starts
a new word, so it can be decoded without its neighbours.
"""

from __future__ import annotations

import numpy as np

#: Ids per word and bits per id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15])
#: In the widest slot, this code stands for an id kept in the escapes.
ESCAPE = (1 << 15) - 1


def _selectors(slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the selector of the fullest word that can start there.
    Slots behind a document's end are free, so they never limit a word."""
    n = len(slots)
    best = np.full(n, len(COUNTS) - 1, dtype=np.int8)
    open_at = np.arange(n)
    for selector in range(len(COUNTS) - 2, -1, -1):
        too_wide = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(slots >= (1 << BITS[selector]), out=too_wide[1:])
        stop = np.minimum(open_at + COUNTS[selector], ends[open_at])
        open_at = open_at[too_wide[stop] == too_wide[open_at]]
        if not len(open_at):
            break
        best[open_at] = selector
    return best


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of consecutive documents.

    Returns the words, the escapes, and for each document where its words and
    its escapes end.
    """
    slots = np.minimum(ids, ESCAPE).astype(np.int64)
    doc_ends = np.cumsum(lengths)
    ends = np.repeat(doc_ends, lengths)
    selectors = _selectors(slots, ends)
    # A memory view makes an integer only for the places where a word starts.
    nexts = np.minimum(np.arange(len(ids)) + COUNTS[selectors], ends).data
    starts, at, n = [], 0, len(ids)
    while at < n:
        starts.append(at)
        at = nexts[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        first, end = starts[rows], ends[starts[rows]]
        packed = words[rows]
        for k in range(COUNTS[selector]):
            at = first + k
            inside = at < end
            value = np.where(inside, slots[np.minimum(at, n - 1)], 0).astype(np.uint64)
            packed |= value << np.uint64(k * BITS[selector])
        words[rows] = packed
    escaped = np.flatnonzero(slots == ESCAPE)
    return (
        words,
        ids[escaped].astype(np.uint32),
        np.searchsorted(starts, doc_ends),
        np.searchsorted(escaped, doc_ends),
    )


def unpack(words: np.ndarray, escapes: np.ndarray, word_ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of consecutive documents, decoded word by selector at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selectors]
    before = np.cumsum(held) - held
    # A document's last word may have free slots; they shift what follows.
    word_starts = np.append(0, word_ends)[:-1]
    words_of = np.diff(np.append(0, word_ends))
    doc_starts = np.cumsum(lengths) - lengths
    some = words_of > 0
    shift = np.zeros(len(lengths), dtype=np.int64)
    shift[some] = doc_starts[some] - before[word_starts[some]]
    place = before + np.repeat(shift, words_of)
    end = np.repeat(doc_starts + lengths, words_of)
    out = np.zeros(int(np.sum(lengths)), dtype=np.uint32)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << BITS[selector]) - 1)
        for k in range(COUNTS[selector]):
            at = place[rows] + k
            inside = at < end[rows]
            out[at[inside]] = (words[rows[inside]] >> np.uint64(k * BITS[selector])) & mask
    if len(escapes):
        out[out == ESCAPE] = escapes  # only the widest slots reach this code
    return out
