"""Experiment tracking views over ``model_runs`` and ``run_metrics``.

A metric can be logged several times for one run; its current value is the
one with the highest step, then the latest ``logged_at``, then the largest
value. That pick is a ``max(struct(...))`` aggregate, which Spark combines on
each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.sources.tables import model_runs, run_metrics


def current_metrics(metrics: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``(run_id, metric, value)``: the current value of each metric of each run."""
    if names is not None:
        metrics = metrics.where(F.col("metric").isin(list(names)))
    best = F.max(F.struct("step", "logged_at", "value")).alias("_cur")
    return metrics.groupBy("run_id", "metric").agg(best).select("run_id", "metric", F.col("_cur.value").alias("value"))


def wide_metrics(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per run with a column per metric (NULL when never logged)."""
    cur = current_metrics(metrics, names)
    return cur.groupBy("run_id").agg(
        *[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names]
    )


def params_map(params: str = "params"):
    """The logged key/value list as a map; a repeated key keeps its last value."""
    entries = F.col(params)
    last_only = F.filter(
        entries,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda later: later["key"] == e["key"]),
    )
    return F.map_from_entries(last_only)


def leaderboard(runs: DataFrame, metrics: DataFrame, experiment: str = "forecast_user_load") -> DataFrame:
    """Rank models per governorate by the best current RMSE of their finished runs."""
    finished = runs.where(
        (F.col("experiment") == experiment) & (F.col("status") == "FINISHED") & F.col("governorate").isNotNull()
    ).select("run_id", "governorate", "model")
    rmse = current_metrics(metrics, ["rmse"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    joined = finished.join(rmse.select("run_id", F.col("value").alias("rmse")), "run_id")
    best = joined.groupBy("governorate", "model").agg(
        F.min(F.struct("rmse", "run_id")).alias("_best"), F.count(F.lit(1)).alias("n_runs")
    )
    ranked = best.select(
        "governorate", "model", F.col("_best.rmse").alias("best_rmse"), F.col("_best.run_id").alias("best_run_id"), "n_runs"
    )
    order = Window.partitionBy("governorate").orderBy("best_rmse", "model")
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting models ranked per governorate by their best logged RMSE."""
    return leaderboard(model_runs(spark, data_dir), run_metrics(spark, data_dir))


HEADLINE_METRICS = ["rmse", "mae", "mape", "anomaly_rate"]


def history(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run: identity, duration, parameters and current headline metrics."""
    wide = wide_metrics(metrics, HEADLINE_METRICS)
    duration = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(1e6)
    base = runs.select(
        "run_id", "experiment", "model", "governorate", "status",
        duration.cast("double").alias("duration_s"),
        params_map("params").alias("params"),
    )
    return base.join(wide, "run_id", "left")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every experiment run with its current headline metrics."""
    return history(model_runs(spark, data_dir), run_metrics(spark, data_dir))


def curves(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per-epoch training and validation loss of every run: latest value per step."""
    losses = metrics.where(F.col("metric").isin("train_loss", "val_loss"))
    cur = losses.groupBy("run_id", "metric", "step").agg(F.max(F.struct("logged_at", "value")).alias("_cur"))
    return cur.join(runs.select("run_id", "model"), "run_id").select(
        "run_id", "model", "metric", "step", F.col("_cur.value").alias("value")
    )


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss curves of the neural-network runs."""
    return curves(model_runs(spark, data_dir), run_metrics(spark, data_dir))


def latest_detector_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """The latest finished anomaly-detection run per governorate and model, with its counts."""
    finished = runs.where(
        (F.col("experiment") == "anomaly_detection") & (F.col("status") == "FINISHED") & F.col("governorate").isNotNull()
    )
    latest = finished.groupBy("governorate", "model").agg(F.max(F.struct("end_time", "run_id")).alias("_l")).select(
        "governorate", "model", F.col("_l.run_id").alias("run_id")
    )
    wide = wide_metrics(metrics, ["n_rows", "n_anomalies", "anomaly_rate"])
    return latest.join(wide, "run_id", "left").select("governorate", "model", "run_id", "n_rows", "n_anomalies", "anomaly_rate")


def detector_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both anomaly detectors per governorate, compared by their latest finished runs."""
    return latest_detector_runs(model_runs(spark, data_dir), run_metrics(spark, data_dir))


_CURRENT = """
current AS (
  SELECT run_id, metric, arg_max(value, (step, logged_at, value)) AS value
  FROM run_metrics GROUP BY run_id, metric)
"""
MODEL_LEADERBOARD_SQL = "WITH " + _CURRENT + """
, r AS (
  SELECT m.run_id, m.governorate, m.model, c.value AS rmse
  FROM model_runs m JOIN current c ON c.run_id = m.run_id AND c.metric = 'rmse'
  WHERE m.experiment = 'forecast_user_load' AND m.status = 'FINISHED' AND m.governorate IS NOT NULL
    AND c.value IS NOT NULL AND NOT isnan(c.value)),
b AS (
  SELECT governorate, model, min(rmse) AS best_rmse, arg_min(run_id, (rmse, run_id)) AS best_run_id, count(*) AS n_runs
  FROM r GROUP BY 1, 2)
SELECT governorate, model, best_rmse, best_run_id, n_runs,
       CAST(row_number() OVER (PARTITION BY governorate ORDER BY best_rmse, model) AS INTEGER) AS rank
FROM b
"""
TRAINING_CURVES_SQL = """
SELECT m.run_id, r.model, m.metric, m.step, arg_max(m.value, (m.logged_at, m.value)) AS value
FROM run_metrics m JOIN model_runs r ON r.run_id = m.run_id
WHERE m.metric IN ('train_loss', 'val_loss')
GROUP BY 1, 2, 3, 4
"""
DETECTOR_RUN_COMPARISON_SQL = "WITH " + _CURRENT + """
, l AS (
  SELECT governorate, model, arg_max(run_id, (end_time, run_id)) AS run_id
  FROM model_runs
  WHERE experiment = 'anomaly_detection' AND status = 'FINISHED' AND governorate IS NOT NULL
  GROUP BY 1, 2)
SELECT l.governorate, l.model, l.run_id,
       max(c.value) FILTER (WHERE c.metric = 'n_rows') AS n_rows,
       max(c.value) FILTER (WHERE c.metric = 'n_anomalies') AS n_anomalies,
       max(c.value) FILTER (WHERE c.metric = 'anomaly_rate') AS anomaly_rate
FROM l LEFT JOIN current c ON c.run_id = l.run_id
GROUP BY 1, 2, 3
"""
RUN_HISTORY_SQL = "WITH " + _CURRENT + """
, p AS (
  SELECT run_id, e.key AS k, e.value AS v, pos
  FROM (SELECT run_id, unnest(params) AS e, generate_subscripts(params, 1) AS pos FROM model_runs)
  WHERE e.key IS NOT NULL),
pl AS (SELECT run_id, k, arg_max(v, pos) AS v FROM p GROUP BY 1, 2),
pm AS (SELECT run_id, map_from_entries(list({'key': k, 'value': v})) AS params FROM pl GROUP BY 1),
w AS (
  SELECT run_id,
         max(value) FILTER (WHERE metric = 'rmse') AS rmse,
         max(value) FILTER (WHERE metric = 'mae') AS mae,
         max(value) FILTER (WHERE metric = 'mape') AS mape,
         max(value) FILTER (WHERE metric = 'anomaly_rate') AS anomaly_rate
  FROM current GROUP BY 1)
SELECT m.run_id, m.experiment, m.model, m.governorate, m.status,
       CAST(epoch_us(m.end_time) - epoch_us(m.start_time) AS DOUBLE) / 1e6 AS duration_s,
       coalesce(pm.params, MAP {}) AS params, w.rmse, w.mae, w.mape, w.anomaly_rate
FROM model_runs m LEFT JOIN pm ON pm.run_id = m.run_id LEFT JOIN w ON w.run_id = m.run_id
"""
