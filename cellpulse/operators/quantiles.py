"""Exact, skew-safe percentiles per group.

Spark's ``median``/``percentile`` keep every distinct value of a group in one
aggregation buffer, so one very large group (a busy cell, or the "Other" bucket
of a ranking, or a whole table) ends up in the memory of a single task. This
operator computes the same interpolated percentiles without that:

1. One mergeable sketch per group (``percentile_approx``, bounded memory) gives
   a value bracket around each wanted rank. The sketch's rank error is at most
   ``n / accuracy``; the bracket is widened by a margin that provably covers the
   target ranks once a group holds ``SMALL_GROUP`` values or more. Smaller
   groups need no bracket and are ranked whole (they are small by definition).
2. Rows are joined with the brackets of the large groups. Few brackets are
   broadcast by Spark; many are shuffled on (group, salt), the salt a hash of
   the value, so a hot group is spread either way.
3. Values below a bracket are counted together where they are read, values above
   it are dropped, and only the distinct values inside are shuffled and ranked,
   with a running sum of counts.

The result is the linearly interpolated percentile at position ``p * (n - 1)``
of the ascending non-null values (repeats counted), the same definition as
``percentile``/``median`` in Spark and ``quantile_cont`` in DuckDB.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.joins import null_safe_join
from cellpulse.sinks.workspace import materialize

DEFAULT_ACCURACY = 20_000
_EPS = 1.0 / DEFAULT_ACCURACY
# Bracket half-width in quantile units (several times the sketch's error).
_MARGIN = 4 * _EPS
# Groups at least this large use the bracket; the margin then exceeds the
# sketch error plus the two ranks lost to rank rounding: (MARGIN - EPS) * n >= 2.
SMALL_GROUP = int(math.ceil(4.0 / (_MARGIN - _EPS)))
# Salts of the bracket join, so that one hot group's distinct values are
# spread over this many tasks when the brackets are too many to broadcast.
JOIN_SALTS = 32


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    Returns ``(keys..., p, n_rows, n_values, percentile)``: one row per group and
    probability for every group present in ``df``. NULL values are ignored (pass
    non-finite values as NULL); ``percentile`` is NULL when a group has none.
    With ``keys=[]`` the whole frame is one group.
    """
    keys = list(keys)
    if not keys:
        return exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs).drop("_all")
    v = F.col(value) if isinstance(value, str) else value
    probs = [float(p) for p in probs]
    base = df.select(*keys, v.cast("double").alias("_v"))
    edges = [max(0.0, p - _MARGIN) for p in probs] + [min(1.0, p + _MARGIN) for p in probs]
    groups = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_v").alias("n_values"),
        F.percentile_approx("_v", F.array(*[F.lit(e) for e in edges]), DEFAULT_ACCURACY).alias("_edges"),
    )
    # Read twice, and small; as a stored table its size is known to the planner.
    groups = materialize(groups, "percentile_brackets")

    wanted = groups.select(*keys, "n_rows", "n_values", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_idx", "p"))
    near = null_safe_join(values_near_ranks(base, groups, keys, len(probs)), wanted, [*keys, "_idx"])
    upto = Window.partitionBy(*keys, "_idx").orderBy("_kind", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.when(F.col("_kind") > 0, F.col("_n")).otherwise(F.lit(0))
    ranked = near.withColumn("_end", F.sum(weight).over(upto)).withColumn("_start", F.col("_end") - weight)
    position = F.col("p") * (F.col("n_values") - F.lit(1))

    def value_at(rank: Column) -> Column:
        here = (F.col("_kind") == 2) & (rank >= F.col("_start")) & (rank < F.col("_end"))
        return F.max(F.when(here, F.col("_v")))

    picked = ranked.groupBy(*keys, "p", "n_rows", "n_values").agg(
        value_at(F.floor(position)).alias("_low"), value_at(F.ceil(position)).alias("_high")
    )
    between = F.col("_low") + (F.col("_high") - F.col("_low")) * (position - F.floor(position))
    missed = F.raise_error(F.lit("no value at the rank of a percentile")).cast("double")
    result = F.when(F.col("n_values") > 0, F.coalesce(between, missed))
    return picked.select(*keys, "p", "n_rows", "n_values", result.alias("percentile"))


def values_near_ranks(base: DataFrame, groups: DataFrame, keys: Sequence[str], n_probs: int) -> DataFrame:
    """The values that can decide each wanted percentile, with their counts ``_n``.

    ``_kind`` is 2 for a value that is ranked, 1 for all values below a large
    group's bracket together, and 0 for its NULLs; values above are left out.
    Rows meet the brackets before any are shuffled, so that a large group sends
    only what lies in them.
    """
    large = groups.where(F.col("n_values") >= SMALL_GROUP).select(
        *keys, "_edges", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1))).alias("_salt")
    )
    salted = base.withColumn("_salt", F.pmod(F.xxhash64("_v"), F.lit(JOIN_SALTS)).cast("int"))
    joined = null_safe_join(salted, large, [*keys, "_salt"], "left")
    brackets = [
        F.struct(F.lit(i).alias("idx"), F.col("_edges")[i].alias("low"), F.col("_edges")[n_probs + i].alias("high"))
        for i in range(n_probs)
    ]
    v = F.col("_v")
    each = joined.select(*keys, "_v", F.explode(F.array(*brackets)).alias("_t"))
    each = each.where(v.isNull() | F.col("_t.high").isNull() | (v <= F.col("_t.high")))
    kind = F.when(v.isNull(), 0).when(v < F.col("_t.low"), 1).otherwise(2)
    each = each.select(*keys, F.col("_t.idx").alias("_idx"), kind.alias("_kind"), F.when(kind == 2, v).alias("_v"))
    return each.groupBy(*keys, "_idx", "_kind", "_v").agg(F.count(F.lit(1)).alias("_n"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str | Column, alias: str = "median") -> DataFrame:
    """Exact interpolated median per group: ``(keys..., alias, n_values, n_rows)``."""
    q = exact_percentiles(df, keys, value, [0.5])
    return q.select(*keys, F.col("percentile").alias(alias), "n_values", "n_rows")


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    accuracy: int = 1000,
) -> DataFrame:
    """Sketch-based percentiles per group, bounded memory per group.

    The rank error is at most ``n / accuracy`` (0.1% of a group's values by
    default). Returns ``(keys..., p, n_rows, n_values, percentile)``.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    probs = [float(p) for p in probs]
    stats = df.select(*keys, v.cast("double").alias("_v")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_v").alias("n_values"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("q")) for i, p in enumerate(probs)])
    ).alias("t")
    return stats.select(*keys, "n_rows", "n_values", pairs).select(
        *keys, F.col("t.p").alias("p"), "n_rows", "n_values", F.col("t.q").alias("percentile")
    )
