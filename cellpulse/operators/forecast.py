"""Baseline forecasters and their evaluation, as column expressions.

Each works on a daily series ``(keys..., ds, y)`` (see
:func:`cellpulse.operators.trends.daily_series`). Fits are grouped aggregates
(ordinary least squares from ``covar_pop``/``var_pop``), forecasts are an
``explode`` of the horizon with the recursion written as an ``aggregate`` over
the steps, all inside the JVM. Forecast frames are
``(keys..., model, ds, step, yhat, status)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.operators.trends import holdout, lagged


def _ols(x: Column, y: Column, use: Column, min_points: int = 2) -> tuple[Column, Column, Column]:
    """(slope, intercept, n) aggregates of y on x over rows where ``use`` holds.

    Slope and intercept are NULL with fewer than ``min_points`` points or a
    constant x.
    """
    xs, ys = F.when(use, x), F.when(use, y)
    n = F.count_if(use)
    var_x = F.var_pop(xs)
    slope = F.when((n >= min_points) & (var_x > 0), F.covar_pop(xs, ys) / var_x)
    intercept = F.avg(ys) - slope * F.avg(xs)
    return slope, intercept, n


def fit_ar1(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First-order autoregression per key: ``(keys..., phi, intercept, n_pairs)``.

    Pairs are (y of day d-1, y of day d) with both non-null.
    """
    s = lagged(series, keys, "y", 1, "_x")
    pair = F.col("_x").isNotNull() & F.col("y").isNotNull()
    phi, c, n = _ols(F.col("_x"), F.col("y"), pair)
    return s.groupBy(*keys).agg(phi.alias("phi"), c.alias("intercept"), n.alias("n_pairs"))


def last_point(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., last_ds, last_y)``: the latest non-null point of each series."""
    pts = series.where(F.col("y").isNotNull())
    return pts.groupBy(*keys).agg(F.max("ds").alias("last_ds"), F.max_by("y", "ds").alias("last_y"))


def ar1_path(phi: Column, intercept: Column, start: Column, k: Column) -> Column:
    """y_k of the recursion y_j = intercept + phi * y_(j-1) from y_0 = start."""
    return F.aggregate(F.sequence(F.lit(1), k), start, lambda acc, _: intercept + phi * acc)


def _steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def forecast_ar1(series: DataFrame, keys: Sequence[str], horizon: int = 14) -> DataFrame:
    """AR(1) forecast from the last non-null point; falls back to that value
    (status 'fallback') when the fit is undefined."""
    fit = fit_ar1(series, keys)
    base = last_point(series, keys).join(fit, list(keys)).select(*keys, "last_ds", "last_y", "phi", "intercept", _steps(horizon))
    ok = F.col("phi").isNotNull()
    return base.select(
        *keys,
        F.lit("ar1").alias("model"),
        F.date_add("last_ds", F.col("step")).alias("ds"),
        F.col("step").cast("int").alias("step"),
        F.when(ok, ar1_path(F.col("phi"), F.col("intercept"), F.col("last_y"), F.col("step")))
        .otherwise(F.col("last_y"))
        .alias("yhat"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("fallback")).alias("status"),
    )


def forecast_linear_trend(series: DataFrame, keys: Sequence[str], horizon: int = 14) -> DataFrame:
    """Straight-line trend of y on days since the series start, extrapolated."""
    first = series.groupBy(*keys).agg(F.min("ds").alias("_first"))
    s = series.join(first, list(keys)).withColumn("_t", F.datediff("ds", "_first").cast("double"))
    b, a, n = _ols(F.col("_t"), F.col("y"), F.col("y").isNotNull())
    fit = s.groupBy(*keys, "_first").agg(b.alias("b"), a.alias("a"), n.alias("n"))
    base = last_point(series, keys).join(fit, list(keys)).select(
        *keys, "_first", "last_ds", "last_y", "a", "b", _steps(horizon)
    )
    ds = F.date_add("last_ds", F.col("step"))
    ok = F.col("b").isNotNull()
    trend = F.col("a") + F.col("b") * F.datediff(ds, "_first").cast("double")
    return base.select(
        *keys,
        F.lit("linear_trend").alias("model"),
        ds.alias("ds"),
        F.col("step").cast("int").alias("step"),
        F.when(ok, trend).otherwise(F.col("last_y")).alias("yhat"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("fallback")).alias("status"),
    )


def rmse_by(scored: DataFrame, keys: Sequence[str], actual: str = "y", predicted: str = "yhat") -> DataFrame:
    """``(keys..., rmse, n)`` over rows with both values."""
    both = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err2 = F.pow(F.col(actual) - F.col(predicted), 2)
    return both.groupBy(*keys).agg(F.sqrt(F.avg(err2)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def naive_holdout_rmse(series: DataFrame, keys: Sequence[str], n_test: int = 14) -> DataFrame:
    """RMSE of the last-value forecast on each key's holdout: ``(keys..., model, rmse, n)``."""
    split = holdout(series, keys, n_test)
    last_train = split.where(F.col("split") == "train").groupBy(*keys).agg(F.max_by("y", "ds").alias("yhat"))
    test = split.where(F.col("split") == "test").join(last_train, list(keys))
    return rmse_by(test, keys).select(*keys, F.lit("last_value").alias("model"), "rmse", "n")


def ar1_holdout_predictions(series: DataFrame, keys: Sequence[str], n_test: int = 14) -> DataFrame:
    """Fit AR(1) on training days only and forecast each test day.

    Pairs are consecutive calendar days that are both in train. Test day ``ds``
    is ``k = ds - T`` steps after the last train day ``T``. Returns
    ``(keys..., ds, step, y, yhat, status)`` for keys with train and test points.
    """
    split = holdout(series, keys, n_test)
    full = series.join(split.select(*keys, "ds", "split"), [*keys, "ds"], "left")
    full = lagged(lagged(full, keys, "y", 1, "_x"), keys, "split", 1, "_xs")
    pair = (F.col("split") == "train") & (F.col("_xs") == "train")
    phi, c, _ = _ols(F.col("_x"), F.col("y"), F.coalesce(pair, F.lit(False)))
    fit = full.groupBy(*keys).agg(phi.alias("phi"), c.alias("intercept"))
    train = split.where(F.col("split") == "train")
    last = train.groupBy(*keys).agg(F.max("ds").alias("_t"), F.max_by("y", "ds").alias("_yt"))
    test = split.where(F.col("split") == "test").join(last, list(keys)).join(fit, list(keys))
    k = F.datediff("ds", "_t")
    ok = F.col("phi").isNotNull()
    return test.select(
        *keys,
        "ds",
        k.cast("int").alias("step"),
        "y",
        F.when(ok, ar1_path(F.col("phi"), F.col("intercept"), F.col("_yt"), k)).otherwise(F.col("_yt")).alias("yhat"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("fallback")).alias("status"),
    )
