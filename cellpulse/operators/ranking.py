"""Per-key medians, top-N rankings with an "Other" bucket, and latest-row picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.quantiles import approx_percentiles, exact_median
from cellpulse.operators.value_counts import OTHER_BUCKET, median_of_counts, top_of_counts, value_counts
from cellpulse.sinks.workspace import materialize


def median_by(
    df: DataFrame,
    key: str,
    metric: str,
    alias: str | None = None,
    exact: bool = True,
    accuracy: int = 1000,
) -> DataFrame:
    """Median of ``metric`` per non-null ``key``: ``(key, alias, n_values, n_rows)``.

    Keys group exactly as stored. NULL metric values are ignored (``n_values``
    counts the rest, ``n_rows`` all rows); a key without values gets NULL.
    ``exact=False`` uses a bounded sketch instead (rank error ``n / accuracy``).
    """
    alias = alias or f"median_{metric}"
    keyed = df.where(F.col(key).isNotNull())
    if exact:
        return exact_median(keyed, [key], metric, alias)
    q = approx_percentiles(keyed, [key], metric, [0.5], accuracy)
    return q.select(key, F.col("percentile").alias(alias), "n_values", "n_rows")


def top_terms(
    df: DataFrame,
    key: str,
    metric: str,
    n: int,
    other: bool = True,
    exact: bool = True,
    accuracy: int = 1000,
    alias: str | None = None,
) -> DataFrame:
    """Top ``n`` keys by median ``metric`` (descending, NULL last, ties by key),
    plus one "Other" bucket for the remaining keyed rows.

    Returns ``(bucket, is_other, alias, n_rows)``. Rows with a NULL key are in
    no bucket. "Other" takes the median of its raw rows, not a median of
    medians, and is omitted when empty. Exact medians all follow from one table
    of value counts, so ``df`` is read once. Only the ``n`` winners are broadcast.
    """
    alias = alias or f"median_{metric}"
    keyed = df.where(F.col(key).isNotNull())
    if exact:
        counts = materialize(value_counts(keyed, [key], metric), "value_counts")
        medians = materialize(median_of_counts(counts, [key], metric, alias), "medians")
        return top_of_counts(counts, medians, key, metric, n, alias, other)
    per_key = median_by(keyed, key, metric, "_m", exact=False, accuracy=accuracy)
    winners = materialize(per_key.orderBy(F.col("_m").desc_nulls_last(), F.col(key).asc()).limit(n))
    top = winners.select(
        F.col(key).alias("bucket"),
        F.lit(False).alias("is_other"),
        F.col("_m").alias(alias),
        F.col("n_rows"),
    )
    if not other:
        return top
    rest = keyed.join(F.broadcast(winners.select(key)), key, "left_anti")
    rest_median = approx_percentiles(rest, [], metric, [0.5], accuracy)
    other_row = rest_median.where(F.col("n_rows") > 0).select(
        F.lit(OTHER_BUCKET).alias("bucket"),
        F.lit(True).alias("is_other"),
        F.col("percentile").alias(alias),
        F.col("n_rows"),
    )
    return top.unionByName(other_row)


def order_buckets(df: DataFrame, metric: str) -> DataFrame:
    """Presentation order of a ranking: winners by metric, then "Other"."""
    return df.orderBy(F.col("is_other"), F.col(metric).desc_nulls_last(), F.col("bucket"))


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    fields: Sequence[str],
) -> DataFrame:
    """For each non-null ``key`` the row with the greatest ``order_by`` tuple.

    Built as ``max(struct(order..., fields...))``: an aggregate with map-side
    partial results, so a very busy key never has to be sorted in one task
    (a ``row_number`` window would). Put a unique column last in ``order_by``
    to break ties.
    """
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_by)], *[F.col(f) for f in fields])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{f}").alias(f) for f in fields])


def top_hits(df: DataFrame, key: str, order_by: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each non-null ``key`` in descending ``order_by``
    order (put a unique column last to break ties).

    ``n = 1`` uses :func:`latest_per_key` (a partial aggregate). Larger ``n``
    uses ``row_number`` with a limit, which Spark applies on every task before
    the shuffle, so a busy key ships at most ``n`` rows per task.
    """
    keyed = df.where(F.col(key).isNotNull())
    if n == 1:
        fields = [c for c in df.columns if c != key]
        return latest_per_key(keyed, key, list(order_by), fields).select(*df.columns)
    w = Window.partitionBy(key).orderBy(*[c.desc() for c in order_by])
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def rank_models(scores: DataFrame, keys: Sequence[str], metric: str = "rmse", model: str = "model") -> DataFrame:
    """Rank models within each group by ``metric`` (lowest first, NULL last,
    ties by model name): adds ``rank``. Groups hold one row per model."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).asc_nulls_last(), F.col(model))
    return scores.withColumn("rank", F.rank().over(w).cast("int"))
