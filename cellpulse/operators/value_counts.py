"""Medians and rankings from counts of values, which can be kept and merged.

``value_counts`` holds how often each value occurs per key. Counts of new rows
are added to older ones without reading the older rows again, and every exact
median follows from them, also that of many keys together.

A median is found in two steps, so that no task ranks all values of a large key:
values are counted in buckets whose number is bounded, and only the values in
the bucket of the middle are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.joins import null_safe_join

OTHER_BUCKET = "Other"
#: Buckets for each time that a value grows by a factor of e.
FINENESS = 1024


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys..., value, n)``: how many rows of each key have each value, NULL included."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Add up rows of equal keys and value."""
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _bucket(value: Column) -> Column:
    """Never falls as ``value`` rises."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * FINENESS)).cast("bigint")


def median_of_counts(counts: DataFrame, keys: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """Exact interpolated median per group: ``(keys..., alias, n_values, n_rows)``.

    NULL values count as rows only; a group without other values has a NULL median."""
    keys = list(keys)
    if not keys:
        return median_of_counts(counts.withColumn("_all", F.lit(0)), ["_all"], value, alias).drop("_all")
    counts = counts.select(*keys, F.col(value).alias("_v"), "n", _bucket(F.col(value)).alias("_bucket"))
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("n").alias("_in"))
    upto = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("_bucket").isNotNull(), F.col("_in")).otherwise(0)
    placed = buckets.select(
        *keys,
        "_bucket",
        F.sum("_in").over(Window.partitionBy(*keys)).alias("n_rows"),
        F.sum(known).over(Window.partitionBy(*keys)).alias("n_values"),
        (F.sum(known).over(upto) - known).alias("_before"),
        known.alias("_in"),
    )
    low, high = F.floor((F.col("n_values") - 1) / 2), F.ceil((F.col("n_values") - 1) / 2)
    middle = ((low >= F.col("_before")) & (low < F.col("_before") + F.col("_in"))) | (
        (high >= F.col("_before")) & (high < F.col("_before") + F.col("_in"))
    )
    middle = placed.where(middle | (F.col("n_values") == 0)).drop("_in")
    near = null_safe_join(counts, middle, [*keys, "_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_end", F.col("_before") + F.sum("n").over(within))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_end") > rank, F.col("_v")))

    found = ranked.groupBy(*keys, "n_values", "n_rows").agg(value_at(low).alias("_low"), value_at(high).alias("_high"))
    return found.select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias(alias), "n_values", "n_rows")


def top_of_counts(counts: DataFrame, medians: DataFrame, key: str, value: str, n: int, alias: str, other: bool = True) -> DataFrame:
    """The ``n`` keys of the highest median (NULL last, ties by key), and "Other".

    ``medians`` comes from :func:`median_of_counts` with the same ``alias``. Returns
    ``(bucket, is_other, alias, n_rows)``. "Other" takes the median of all remaining
    rows with a key and is left out when there are none."""
    winners = medians.where(F.col(key).isNotNull()).orderBy(F.col(alias).desc_nulls_last(), F.col(key)).limit(n)
    top = winners.select(F.col(key).alias("bucket"), F.lit(False).alias("is_other"), alias, "n_rows")
    if not other:
        return top
    rest = counts.where(F.col(key).isNotNull()).join(F.broadcast(winners.select(key)), key, "left_anti")
    rest = median_of_counts(merge_counts(rest.select(value, "n")), [], value, alias)
    return top.unionByName(rest.select(F.lit(OTHER_BUCKET).alias("bucket"), F.lit(True).alias("is_other"), alias, "n_rows"))
