"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast_right: bool = False
) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Group keys such as a governorate can be NULL, and a NULL group is still a
    group: a plain equi-join would silently drop its rows. ``broadcast_right``
    ships the right side to every task; pass it only for a side whose size
    the caller has checked.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right))
    if broadcast_right:
        right = F.broadcast(right)
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        out = out.withColumns({k: F.coalesce(F.col(k), F.col(f"__r_{k}")) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])
