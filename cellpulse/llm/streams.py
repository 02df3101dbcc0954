"""Cutting a task's sorted rows where a group ends."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], size: Callable[[pa.RecordBatch], int], enough: int
) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``enough`` by ``size``, or of one
    group. Rows with equal ``keys`` (never null) must follow each other."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        held.append(batch)
        total += size(batch)
        if total < enough:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        last = np.ones(len(rows), dtype=bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            last &= values == values[-1]
        end = 0 if last.all() else len(rows) - int(np.argmin(last[::-1]))
        if end:
            yield rows.slice(0, end)
        held = rows.slice(end).to_batches()
        total = sum(map(size, held))
    if held:
        yield pa.Table.from_batches(held)


def starts_of_groups(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Whether each row's ``keys`` differ from those of the row before."""
    changes = np.zeros(len(rows), dtype=bool)
    changes[:1] = True
    for key in keys:
        values = rows.column(key).to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return changes
