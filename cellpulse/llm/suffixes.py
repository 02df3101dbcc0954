"""Two-stage suffix sorting of byte strings.

A suffix that is smaller than the one behind it is sorted directly. All others
follow from a scan of the buckets of first bytes in ascending order: the suffix
in front of each sorted one takes the next place in its own bucket. A scan
handles whole runs of a bucket at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in ascending order of their
    first ``depth`` bytes at least; a suffix that ends earlier is smaller."""
    n = len(text)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # A suffix compares to the next one as its first byte to the first other one.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run_end = change[np.searchsorted(change, np.arange(n))]
    smaller = (run_end < n - 1) & (text[np.minimum(run_end + 1, n - 1)] > text)

    raw = text.tobytes()
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i : i + depth]), dtype=np.int64)
    direct_byte = text[direct]
    direct_ends = np.searchsorted(direct_byte, np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(found: np.ndarray, least: int) -> np.ndarray:
        """Deal the suffixes in front of ``found`` to later buckets, and return
        those that belong to bucket ``least - 1`` itself."""
        before = found[found > 0] - 1
        first = text[before].astype(np.int64)
        same = before[first == least - 1]
        before, first = before[first >= least], first[first >= least]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part, byte in zip(np.split(before, cuts), first[np.append(0, cuts)] if len(first) else ()):
            induced[byte].append(part)
        return same

    for byte in range(256):
        waiting = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, dtype=np.int64)
        while len(waiting):
            out.append(waiting)
            waiting = induce(waiting, byte + 1)
        own = direct[direct_ends[byte] : direct_ends[byte + 1]]
        if len(own):
            out.append(own)
            induce(own, byte + 1)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each two neighbours in ``order``, how many first bytes they share, at
    most ``most``."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    n = len(text)
    shared = np.zeros(max(0, len(order) - 1), dtype=np.int64)
    active = np.arange(len(shared))
    for at in range(0, most, 8):
        a, b = order[active] + at, order[active + 1] + at
        left = np.minimum(n - np.maximum(a, b), min(8, most - at))
        active, a, b, left = active[left > 0], a[left > 0], b[left > 0], left[left > 0]
        if not len(active):
            break
        differs = words[a] != words[b]
        equal = np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1), 8), left)
        shared[active] += equal
        active = active[equal == 8]
    return shared
