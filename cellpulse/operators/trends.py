"""KPI trends and the daily series every forecast reads.

Trends are grouped aggregations with map-side partial results, so a busy key
is pre-aggregated on every task before the shuffle. A series has one row per
key and calendar day, so its size is bounded by keys times days and never
grows with the number of readings; models work on series, not raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.columns import week_start
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.sinks.workspace import materialize

#: Readings of one key that a task takes into memory together.
ROWS_AT_ONCE = 200_000


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


_AGGREGATES = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def kpi_trend(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    grain: str = "day",
    day: str = "day",
    alias: str | None = None,
    agg: str = "avg",
    fill: bool = False,
) -> DataFrame:
    """Aggregate of ``metric`` and row count per key and time bucket.

    ``grain`` is ``"day"`` (bucket column ``day``) or ``"week"`` (``week_start``,
    the Monday on or before the day); ``agg`` is avg, sum, min, max or count.
    Rows with a NULL key or day are left out. With ``fill`` every bucket from
    a key's first to its last one is present, missing ones with NULL metric
    and ``n_rows`` 0 (a calendar per key, bounded by keys times buckets).
    """
    alias = alias or f"{agg}_{metric}"
    if grain == "day":
        bucket_name, bucket, step = "day", F.col(day), 1
    elif grain == "week":
        bucket_name, bucket, step = "week_start", week_start(day), 7
    else:
        raise ValueError(f"unknown grain {grain!r}")
    kept = df.where(_not_null([*keys, day]))
    out = kept.groupBy(*keys, bucket.alias(bucket_name)).agg(
        _AGGREGATES[agg](metric).alias(alias), F.count(F.lit(1)).alias("n_rows")
    )
    if not fill:
        return out
    span = out.groupBy(*keys).agg(F.min(bucket_name).alias("_first"), F.max(bucket_name).alias("_last"))
    calendar = span.select(
        *keys, F.explode(F.sequence("_first", "_last", F.expr(f"INTERVAL {step} DAYS"))).alias(bucket_name)
    )
    filled = calendar.join(out, [*keys, bucket_name], "left")
    return filled.select(*keys, bucket_name, alias, F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"))


def daily_series(df: DataFrame, keys: Sequence[str], value: str, day: str = "day") -> DataFrame:
    """``(keys..., ds, y)``: the daily mean of ``value`` per key, one row for every
    calendar day from the key's first to its last counted day; days without
    counted rows have ``y`` NULL. Rows count when keys, day and value are non-null.
    """
    counted = df.where(_not_null([*keys, day, value]))
    daily = counted.groupBy(*keys, F.col(day).alias("ds")).agg(F.avg(value).alias("y"))
    span = daily.groupBy(*keys).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    calendar = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias("ds"))
    return calendar.join(daily, [*keys, "ds"], "left").select(*keys, "ds", "y")


def daily_rollup(df: DataFrame, levels: Sequence[str], names: Sequence[str], day: str = "day") -> DataFrame:
    """Traffic, users and load per day at every level of a hierarchy.

    ``levels`` are its columns from the top down, and ``names`` name the levels,
    the one above all columns first. Rows are summed up once, at the lowest
    level; the levels above add up those sums. A NULL name is a group of its
    own; rows without a day are left out.
    """
    means = {"avg_users_mean": "avg_users", "avg_prb_load_dl": "prb_load_dl"}
    lowest = df.where(F.col(day).isNotNull()).groupBy(day, *levels).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_traffic_gb").alias("_traffic"),
        *[F.sum(c).alias(f"_sum_{c}") for c in means.values()],
        *[F.count(c).alias(f"_n_{c}") for c in means.values()],
    )
    sets = [[day, *levels[:depth]] for depth in range(len(levels) + 1)]
    # The grouping id has one bit for every column that a level leaves out.
    level = F.element_at(F.array(*[F.lit(n) for n in reversed(names)]), (F.bit_count(F.grouping_id()) + 1).cast("int"))
    return lowest.groupingSets(sets, day, *levels).agg(
        level.alias("level"),
        F.sum("_traffic").alias("traffic_gb"),
        *[(F.sum(f"_sum_{c}") / F.nullif(F.sum(f"_n_{c}"), F.lit(0))).alias(a) for a, c in means.items()],
        F.sum("_rows").alias("n_rows"),
        F.count_distinct(levels[-1]).alias("n_cells"),
    )


def reporting_gaps(df: DataFrame, key: str, day: str = "day") -> DataFrame:
    """Every unbroken run of days on which a key has no row, after its first day and
    up to the newest day of any key: ``(key, gap_start, gap_end, n_days, is_open)``.

    ``is_open`` marks a run that reaches the newest day. Rows without key or day
    are left out. The window sees one row per key and day, however busy the key.
    """
    days = df.where(_not_null([key, day])).select(key, day).distinct()
    newest = days.agg(F.max(day).alias("_newest"))
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    gaps = days.withColumn("_next", following).crossJoin(F.broadcast(newest)).select(
        key,
        F.date_add(day, 1).alias("gap_start"),
        F.coalesce(F.date_sub("_next", 1), F.col("_newest")).alias("gap_end"),
        F.col("_next").isNull().alias("is_open"),
    )
    n_days = (F.datediff("gap_end", "gap_start") + 1).alias("n_days")
    return gaps.where("gap_start <= gap_end").select(key, "gap_start", "gap_end", n_days, "is_open")


def unbroken_runs(df: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """The run of consecutive days that each key's day belongs to: ``(keys..., day,
    run_start, run_end)``, one row per key and day. Rows without key or day are left out."""
    days = df.where(_not_null([*keys, day])).select(*keys, day).distinct()
    # Within a run, the day and its number among the key's days grow alike.
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    run = Window.partitionBy(*keys, "_run")
    days = days.withColumn("_run", F.date_sub(day, number))
    return days.withColumns({"run_start": F.min(day).over(run), "run_end": F.max(day).over(run)}).drop("_run")


def _shifts(metrics: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The rows of :func:`period_shift` from all recent readings of one key."""

    def percentile(ordered: np.ndarray, n: np.ndarray, p: float) -> np.ndarray:
        place, column = p * (np.maximum(n, 1) - 1), np.arange(ordered.shape[1])
        low, high = ordered[np.floor(place).astype(int), column], ordered[np.ceil(place).astype(int), column]
        return low + (high - low) * (place - np.floor(place))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[list(metrics)].to_numpy(dtype=float)
        last = rows["_last"].to_numpy(dtype=bool)
        before, week = (np.sort(values[period], axis=0) for period in (~last, last))  # missing values last
        n_before, n_week = (np.count_nonzero(~np.isnan(v), axis=0) for v in (before, week))
        both = np.flatnonzero((n_before > 0) & (n_week > 0))
        before, week, n_before, n_week = before[:, both], week[:, both], n_before[both], n_week[both]
        low, median, high = (percentile(before, n_before, p) for p in (0.25, 0.5, 0.75)) if len(both) else [np.zeros(0)] * 3
        median_week = percentile(week, n_week, 0.5) if len(both) else np.zeros(0)
        moved, width = median_week - median, high - low
        shift = np.divide(moved, width, out=np.full(len(both), np.nan), where=width != 0)
        columns = {"median_before": median, "median_week": median_week, "n_before": n_before, "n_week": n_week, "shift": shift}
        found = pd.DataFrame({"kpi": np.array(metrics, dtype=object)[both], **columns})
        found.insert(0, "key", rows.iloc[0, 0])
        return found

    return shifts


def period_shift(
    df: DataFrame, key: str, metrics: Sequence[str], day: str = "day", last_days: int = 7, days_before: int = 28
) -> DataFrame:
    """How far each metric of a key moved in the last days, against the time before.

    The last period ends on the newest day of ``df``. Returns ``(key, kpi, median_before,
    median_week, n_before, n_week, shift)`` for every metric with a value in both: the
    medians' difference in interquartile ranges of the time before, NULL if that range is 0.
    Whole readings are grouped by key, so each travels once; only the metrics of keys with
    more than ``ROWS_AT_ONCE`` readings are ranked one by one, over many tasks.
    """
    newest = F.lit(df.agg(F.max(day)).first()[0]).cast("date")
    recent = df.where(F.col(key).isNotNull() & (F.col(day) > F.date_sub(newest, last_days + days_before)))
    recent = recent.select(key, (F.col(day) > F.date_sub(newest, last_days)).alias("_last"), *metrics)
    large = recent.groupBy(key).count().where(F.col("count") > ROWS_AT_ONCE).select(key)
    large = materialize(large, "large_keys")
    schema = "key string, kpi string, median_before double, median_week double, n_before bigint, n_week bigint, shift double"
    grouped = recent.join(F.broadcast(large), key, "left_anti").groupBy(key).applyInPandas(_shifts(metrics), schema)
    # NaN stands for a missing shift there.
    grouped = grouped.withColumn("shift", F.nanvl("shift", F.lit(None).cast("double"))).withColumnRenamed("key", key)
    if large.isEmpty():
        return grouped
    return grouped.union(_ranked_shifts(recent.join(F.broadcast(large), key, "left_semi"), key, metrics))


def _ranked_shifts(recent: DataFrame, key: str, metrics: Sequence[str]) -> DataFrame:
    """The rows of :func:`period_shift` for keys of any number of readings."""
    values = recent.unpivot([key, "_last"], list(metrics), "kpi", "_value").where("_value IS NOT NULL")
    found = exact_percentiles(values, [key, "kpi", "_last"], "_value", [0.25, 0.5, 0.75])

    def of(column: str, last: bool, p: float):
        return F.max(F.when((F.col("_last") == last) & (F.col("p") == p), F.col(column)))

    both = found.groupBy(key, "kpi").agg(
        of("percentile", False, 0.5).alias("median_before"),
        of("percentile", True, 0.5).alias("median_week"),
        of("n_values", False, 0.5).alias("n_before"),
        of("n_values", True, 0.5).alias("n_week"),
        (of("percentile", False, 0.75) - of("percentile", False, 0.25)).alias("_range"),
    )
    shift = F.when(F.col("_range") != 0, (F.col("median_week") - F.col("median_before")) / F.col("_range"))
    return both.where("n_before > 0 AND n_week > 0").withColumn("shift", shift).drop("_range")


def holdout(series: DataFrame, keys: Sequence[str], n: int = 14) -> DataFrame:
    """Split each key's non-null points: the ``n`` latest are 'test', the rest
    'train' (a series of ``n`` points or fewer is all test)."""
    pts = series.where(F.col("y").isNotNull())
    recent = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    rn = F.row_number().over(recent)
    return pts.withColumn("split", F.when(rn <= n, F.lit("test")).otherwise(F.lit("train"))).select(
        *keys, "ds", "y", "split"
    )


def lagged(series: DataFrame, keys: Sequence[str], col: str, k: int, alias: str) -> DataFrame:
    """Add the value of ``col`` ``k`` rows earlier in ds order.

    On a gap-filled daily series that is exactly ``k`` days earlier.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    return series.withColumn(alias, F.lag(col, k).over(w))


def days_until_full(daily: DataFrame, key: str, full: float = 99.999, horizon: int = 365) -> DataFrame:
    """When each key's daily value reaches ``full``, apart from its weekly pattern.

    ``daily`` has one row ``(key, day, y)`` per day with a value. Least squares fit
    ``y`` by a slope over time and a level for each weekday. Returns ``(key, n_days,
    slope, full_on)``: the slope per day, and the first of the ``horizon`` days after the
    newest day of any key on which the fit is at least ``full``. Both are NULL unless all
    weekdays have a value and one of them has two.

    Deviations from a weekday's mean give the slope, so a key's fit is two aggregates
    whose size is bounded by its weekdays."""
    newest = daily.agg(F.max("day").alias("_newest"))
    t = F.datediff("day", "_newest").cast("double")
    weekdays = (
        daily.crossJoin(F.broadcast(newest))
        .groupBy(key, "_newest", F.weekday("day").alias("_weekday"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(t).alias("_t"),
            F.avg("y").alias("_y"),
            (F.covar_pop(t, F.col("y")) * F.count(F.lit(1))).alias("_ty"),
            (F.var_pop(t) * F.count(F.lit(1))).alias("_tt"),
        )
    )
    unique = (F.count(F.lit(1)) == 7) & (F.max("_n") > 1)
    level = F.struct("_weekday", "_t", "_y")
    fits = weekdays.groupBy(key, "_newest").agg(
        F.sum("_n").alias("n_days"),
        F.when(unique, F.sum("_ty") / F.sum("_tt")).alias("slope"),
        F.array_sort(F.collect_list(level)).alias("_levels"),
    )

    def is_full(ahead):
        own = F.get("_levels", F.weekday(F.date_add("_newest", ahead)))
        return own["_y"] + F.col("slope") * (ahead - own["_t"]) >= full

    days = F.filter(F.sequence(F.lit(1), F.lit(horizon)), is_full)
    first = F.when(F.col("slope").isNotNull(), F.date_add("_newest", F.get(days, 0)))
    return fits.select(key, "n_days", "slope", first.alias("full_on"))
