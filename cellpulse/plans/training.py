"""Training jobs that keep what they learn: every run's parameters, metrics,
losses, fitted model and predictions go to the run store and can be read back."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.models.forecasters import Additive, Arima, Lstm
from cellpulse.operators import models as md
from cellpulse.operators.joins import null_safe_join
from cellpulse.operators.ranking import rank_models
from cellpulse.operators.training import fit_on_training_days, root_mean_square_error
from cellpulse.plans.common import HORIZON_DAYS, enriched_readings
from cellpulse.plans.models import CONTAMINATION, DETECTOR_FEATURES
from cellpulse.plans.trends import GOV, user_load_series
from cellpulse.sinks.runs import log_runs, read_store, run_id_column, run_store
from cellpulse.sinks.workspace import materialize

FORECASTERS = {"arima_1_1_1": Arima(), "sarima": Arima(seasonal=(0, 1, 1)), "additive": Additive(), "lstm": Lstm()}
DETECTORS = {"isolation_forest": md.IsolationForest(), "autoencoder": md.Autoencoder()}
SCALING = ["n", "typical", "mean", "deviation"]
ORDERS = ((1, 1, 0), (1, 1, 1), (2, 1, 1), (2, 1, 2))


def _save_forecasters(series: DataFrame, store: str, batch_id: str) -> None:
    fitted = materialize(fit_on_training_days(series, GOV, FORECASTERS, HORIZON_DAYS), "fitted_forecasters")
    log_runs(
        fitted.withColumn("rmse", root_mean_square_error()),
        store,
        "forecast_user_load",
        {"horizon": HORIZON_DAYS, "holdout_days": HORIZON_DAYS},
        ["rmse"],
        predictions=fitted.select(*GOV, "model", F.inline("predictions")),
        batch_id=batch_id,
        losses="losses",
        fitted=["fitted", "status"],
    )


def _save_detectors(rows: DataFrame, store: str, batch_id: str) -> None:
    models = md.fit_detectors(rows, GOV, DETECTOR_FEATURES, DETECTORS)
    scored = materialize(md.score_rows(rows, models, GOV, DETECTOR_FEATURES, DETECTORS), "scored_rows")
    models = null_safe_join(models, md.score_thresholds(scored, GOV, DETECTORS, CONTAMINATION), GOV)
    parts = {"fitted": "model", "losses": "losses", "threshold": "threshold"}
    each = [
        F.struct(F.lit(name).alias("model"), *[F.col(f"{part}_{name}").alias(alias) for alias, part in parts.items()])
        for name in DETECTORS
    ]
    models = materialize(models.select(*GOV, *SCALING, F.inline(F.array(*each))), "detectors")
    scores = F.inline(F.array(*[F.struct(F.lit(n).alias("model"), F.col(f"score_{n}").alias("score")) for n in DETECTORS]))
    limits = models.select(*GOV, "model", "threshold")
    flagged = null_safe_join(scored.select("row_id", *GOV, scores), limits, [*GOV, "model"])
    flagged = materialize(flagged.withColumn("is_anomaly", F.col("score") > F.col("threshold")).drop("threshold"), "flagged_rows")
    rates = flagged.groupBy(*GOV, "model").agg(F.avg(F.col("is_anomaly").cast("double")).alias("anomaly_rate"))
    log_runs(
        null_safe_join(models, rates, [*GOV, "model"]),
        store,
        "anomaly_detection",
        {"contamination": CONTAMINATION, "features": ",".join(DETECTOR_FEATURES)},
        ["anomaly_rate"],
        predictions=flagged,
        batch_id=batch_id,
        losses="losses",
        fitted=["fitted", "threshold", *SCALING],
    )


def saved_detectors(spark: SparkSession, store: str, batch_id: str) -> DataFrame:
    """The detectors that a training saved, in the form that ``score_rows`` takes."""
    runs = read_store(spark, store, "model_runs", "anomaly_detection", batch_id).select("run_id", *GOV, "model")
    saved = read_store(spark, store, "models", "anomaly_detection", batch_id).join(runs, "run_id")
    return saved.groupBy(*GOV).agg(
        *[F.first(c).alias(c) for c in SCALING],
        *[F.max(F.when(F.col("model") == n, F.col("fitted"))).alias(f"model_{n}") for n in DETECTORS],
    )


def train_and_save(spark: SparkSession, readings: DataFrame, store: str) -> str:
    """Train all forecasters and detectors per governorate on enriched ``readings``; the batch's id.

    Governorates with no more days than are held out are left out."""
    batch_id = uuid.uuid4().hex
    series = materialize(user_load_series(readings), "user_load")
    _save_forecasters(series, store, batch_id)
    old_enough = series.where("y is not null").groupBy(*GOV).count().where(F.col("count") > HORIZON_DAYS).select(*GOV)
    rows = readings.select("row_id", *GOV, *DETECTOR_FEATURES).join(old_enough, GOV, "left_semi")
    _save_detectors(rows, store, batch_id)
    return batch_id


def saved_results(spark: SparkSession, store: str, batch_id: str) -> DataFrame:
    """One row per run of a batch, all of it read from the store: its metric over the
    saved predictions, their number, and the number of epochs with a saved loss."""
    out = None
    errors = F.sqrt(F.avg(F.pow(F.col("yhat") - F.col("y"), F.lit(2.0))))
    flags = F.avg(F.col("is_anomaly").cast("double"))
    for experiment, metric, value in (("forecast_user_load", "rmse", errors), ("anomaly_detection", "anomaly_rate", flags)):
        runs = read_store(spark, store, "model_runs", experiment, batch_id).select("run_id", *GOV, "model")
        saved = read_store(spark, store, "predictions", experiment, batch_id).groupBy("run_id")
        saved = saved.agg(value.alias("value"), F.count(F.lit(1)).alias("n_predictions"))
        losses = read_store(spark, store, "run_metrics", experiment, batch_id).where("metric = 'train_loss'")
        runs = runs.join(saved, "run_id").join(losses.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")), "run_id", "left")
        rows = runs.select(
            "run_id", *GOV, "model", F.lit(metric).alias("metric"), "value", "n_predictions", F.coalesce("n", F.lit(0)).alias("n_epochs")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def train_and_save_models(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train four forecasters and two anomaly detectors per governorate, save them with
    their parameters, losses, metrics and predictions, and report what was saved."""
    store = store or run_store(spark)
    return saved_results(spark, store, train_and_save(spark, enriched_readings(spark, data_dir), store))


def search_orders(series: DataFrame, keys: Sequence[str], orders: Sequence[Sequence[int]], min_train: int = 30) -> DataFrame:
    """Fit each ARIMA order to each series and rank them by their error on the last 14 points.

    Series with fewer than ``min_train`` training points, or equal ones only, are left out."""
    named = {f"({','.join(map(str, order))})": Arima(tuple(order)) for order in orders}
    fitted = materialize(fit_on_training_days(series, keys, named, HORIZON_DAYS, min_train).where("status = 'ok'"), "fitted_orders")
    scored = fitted.withColumnRenamed("model", "arima_order").withColumn("rmse", root_mean_square_error())
    return rank_models(scored, keys, model="arima_order")


def arima_order_search(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """ARIMA orders per governorate, ranked by their holdout error, each trial logged as a run."""
    series = materialize(user_load_series(enriched_readings(spark, data_dir)), "user_load")
    ranked = search_orders(series, GOV, ORDERS)
    log_runs(
        ranked.withColumn("model", F.lit("ARIMA")),
        store or run_store(spark),
        "arima_order_search",
        {"holdout_days": HORIZON_DAYS},
        ["rmse", "css"],
        by=["arima_order"],
        fitted=["fitted"],
    )
    return ranked.select(
        *GOV, "arima_order", "intercept", F.col("ar").alias("phi"), F.col("ma").alias("theta"), "css", "rmse", "rank"
    )
