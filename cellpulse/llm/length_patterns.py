"""Plans how documents of known lengths share sequences, from a length histogram.

Three steps, whose work depends on the capacity and not on the number of documents:

1. Patterns of two to four documents that fill a sequence exactly are enumerated
   where the histogram still has documents to place, and repeat counts are fitted
   to the histogram by non-negative least squares.
2. The repeat counts are rounded to whole sequences, as far as documents last.
3. What remains is packed by best fit, longest documents first. Documents of one
   length are placed together, however many they are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

PRICING_ROUNDS = 6
FIT_STEPS = 60


def _best_pairs(value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every total of two lengths: the largest sum of their values, and the shorter length."""
    best = np.full(capacity + 1, -np.inf)
    shorter = np.zeros(capacity + 1, dtype=np.int64)
    for total in range(2, capacity + 1):
        a = value[1 : total // 2 + 1]
        sums = a + value[total - 1 : total - 1 - len(a) : -1]
        at = int(np.argmax(sums))
        best[total], shorter[total] = sums[at], at + 1
    return best, shorter


def _promising(value: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to four lengths that fill ``capacity`` and whose lengths have
    a positive value together: all pairs, and for every length and every total
    the best triple and quadruple with it. Rows are sorted and padded with 0."""
    best, shorter = _best_pairs(value, capacity)
    one = np.arange(1, capacity)
    two = np.arange(2, capacity - 1)
    half = np.arange(1, capacity // 2 + 1)
    zeros = np.zeros_like
    pairs = np.stack([half, capacity - half, zeros(half), zeros(half)], axis=1)
    rest = capacity - one
    triples = np.stack([one, shorter[rest], rest - shorter[rest], zeros(one)], axis=1)
    other = capacity - two
    quadruples = np.stack([shorter[two], two - shorter[two], shorter[other], other - shorter[other]], axis=1)
    worth = np.concatenate([value[half] + value[capacity - half], value[one] + best[rest], best[two] + best[other]])
    found = np.concatenate([pairs, triples, quadruples])[worth > 0]
    return np.unique(np.sort(found, axis=1), axis=0)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and repeat counts (not whole yet) whose lengths come near ``histogram``.

    ``histogram[n]`` counts the documents of length ``n``; its last index is the capacity."""
    capacity = len(histogram) - 1
    wanted = histogram.astype(float)
    wanted[[0, capacity]] = 0
    patterns, repeats = np.zeros((0, 4), dtype=np.int64), np.zeros(0)
    left = wanted
    for _ in range(PRICING_ROUNDS if capacity > 1 else 0):
        known = len(patterns)
        fresh = _promising(np.where(wanted > 0, left, -np.inf), capacity)
        patterns, first = np.unique(np.concatenate([patterns, fresh]), axis=0, return_index=True)
        start = max(1e-3, wanted.sum() / (4 * len(patterns) + 1) / 10)
        repeats = np.concatenate([repeats, np.full(len(fresh), start)])[first]
        if len(patterns) == known:
            break
        goal = wanted[patterns].sum(axis=1)
        for _ in range(FIT_STEPS):
            used = np.bincount(patterns.ravel(), np.repeat(repeats, 4), capacity + 1)
            used[0] = 0
            repeats = repeats * goal / np.maximum(used[patterns].sum(axis=1), 1e-12)
        left = wanted - np.bincount(patterns.ravel(), np.repeat(repeats, 4), capacity + 1)
    return patterns, repeats


class _OpenSequences:
    """Sequences under construction, grouped where they hold the same lengths."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._by_room: dict[int, list[tuple[int, list]]] = {}
        self._rooms: list[int] = []

    def add(self, room: int, count: int, held: list[tuple[int, int]]) -> None:
        """``count`` sequences that hold ``(length, times)`` each and have ``room`` left."""
        if count:
            if room not in self._by_room:
                self._by_room[room] = []
                insort(self._rooms, room)
            self._by_room[room].append((count, held))

    def _tightest(self, length: int, waiting: int) -> tuple[int, int, list[tuple[int, int]]]:
        at = bisect_left(self._rooms, length)
        if at == len(self._rooms):
            return self.capacity, -(-waiting // (self.capacity // length)), []
        room = self._rooms[at]
        count, held = self._by_room[room].pop()
        if not self._by_room[room]:
            del self._by_room[room], self._rooms[at]
        return room, count, held

    def place(self, length: int, waiting: int) -> None:
        """Put ``waiting`` documents of one length where the least room is left over."""
        while waiting:
            room, count, held = self._tightest(length, waiting)
            times = room // length
            full = min(count, waiting // times)
            self.add(room - times * length, full, [*held, (length, times)])
            waiting -= full * times
            count -= full
            if count and waiting:
                self.add(room - waiting * length, 1, [*held, (length, waiting)])
                waiting, count = 0, count - 1
            self.add(room, count, held)

    def groups(self) -> list[tuple[int, list[tuple[int, int]]]]:
        return [group for room in self._rooms for group in self._by_room[room]]


def plan_sequences(histogram: np.ndarray) -> np.ndarray:
    """Places for all documents of ``histogram`` (``histogram[n]`` documents of
    length ``n``; its last index is the capacity) in few sequences.

    Each row places a run of documents of one length: ``length, first`` (how many
    documents of that length come before), ``times`` (how many of them share a
    sequence), ``sequence`` (of the first one) and ``offset`` there. Rows are
    sorted by length and ``first``."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64)
    open_sequences = _OpenSequences(capacity)
    patterns, repeats = fit_patterns(left)
    for at in np.argsort(-repeats, kind="stable").tolist():
        lengths, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
        count = min(max(1, round(repeats[at])), int((left[lengths] // times).min()))
        left[lengths] -= count * times
        open_sequences.add(0, count, list(zip(lengths.tolist(), times.tolist())))
    for length in range(capacity, 0, -1):
        open_sequences.place(length, int(left[length]))

    placed = np.zeros(capacity + 1, dtype=np.int64)
    runs, sequence = [], 0
    for count, held in open_sequences.groups():
        offset = 0
        for length, times in held:
            runs.append((length, placed[length], times, sequence, offset))
            placed[length] += count * times
            offset += length * times
        sequence += count
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
