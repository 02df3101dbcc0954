"""Per-governorate forecasting, anomaly detection and model comparison.

Forecasters read the daily user-load series (bounded by governorates times
days); detectors are fitted on every enriched KPI row of a governorate and
score all of them (see :mod:`cellpulse.operators.models`).
The comparisons score every model on the same 14-day holdout, rank them per
governorate and log one run per governorate and model to the run store.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.columns import first_included_day, parse_instant
from cellpulse.operators import forecast as fc
from cellpulse.operators import models as md
from cellpulse.operators.ranking import rank_models
from cellpulse.operators.trends import holdout
from cellpulse.plans.common import HORIZON_DAYS, SAVED_TIME_START, enriched_readings
from cellpulse.plans.trends import GOV, governorate_user_load_series, user_load_series
from cellpulse.sinks.runs import log_runs, run_store
from cellpulse.sinks.workspace import materialize

DETECTOR_FEATURES = ["prb_load_dl", "prb_load_ul", "dl_user_thrput", "avg_users"]
CONTAMINATION = 0.01


def seasonal_ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day forecast from an AR(1) on weekly differences, per governorate."""
    return md.forecast_seasonal_ar1(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) by conditional least squares, 14 days ahead, per governorate."""
    return md.forecast_arima(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def forecast_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA(1,1,1)(0,1,1) with a weekly season, 14 days ahead."""
    return md.forecast_sarima(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise-linear trend plus weekly Fourier seasonality, 14 days ahead."""
    return md.forecast_additive(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def forecast_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """LSTM on 7-day lagged windows, rolled forward 14 days, per governorate."""
    return md.forecast_lstm(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def _detector_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_readings(spark, data_dir).select("row_id", *GOV, *DETECTOR_FEATURES)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation Forest score and flag for every KPI row, fitted per governorate."""
    return md.isolation_forest(_detector_input(spark, data_dir), GOV, DETECTOR_FEATURES, contamination=CONTAMINATION)


def autoencoder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoencoder reconstruction-error score and flag for every KPI row, per governorate."""
    return md.autoencoder_scores(_detector_input(spark, data_dir), GOV, DETECTOR_FEATURES, contamination=CONTAMINATION)


def score_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings of the saved time range by detectors that know only older ones.

    The detectors are fitted per governorate on the readings before the range,
    stored, and read back to score the new ones. A reading is flagged if its score
    is above the 99th percentile of the older readings' scores.
    """
    detectors = {"isolation_forest": md.IsolationForest(), "autoencoder": md.Autoencoder()}
    rows = enriched_readings(spark, data_dir).select("row_id", *GOV, "day", *DETECTOR_FEATURES)
    rows = rows.where("governorate IS NOT NULL AND day IS NOT NULL")
    first_new = F.lit(first_included_day(parse_instant(SAVED_TIME_START)))
    older, newer = rows.where(F.col("day") < first_new), rows.where(F.col("day") >= first_new)
    models = md.fit_detectors(older, GOV, DETECTOR_FEATURES, detectors)
    known = materialize(md.score_rows(older, models, GOV, DETECTOR_FEATURES, detectors), "scored_rows")
    thresholds = md.score_thresholds(known, GOV, detectors, CONTAMINATION)
    scored = md.score_rows(newer, models, GOV, DETECTOR_FEATURES, detectors).join(thresholds, GOV, "left")
    each = [
        F.struct(F.lit(n).alias("model"), F.col(f"score_{n}").alias("score"), F.col(f"threshold_{n}").alias("threshold"))
        for n in detectors
    ]
    each = scored.select("row_id", *GOV, "day", F.inline(F.array(*each)))
    return each.withColumn("is_anomaly", F.col("score") > F.col("threshold"))


# ------------------------------------------------------------- comparisons

HOLDOUT_MODELS = ["seasonal_ar1", "arima_1_1_1", "sarima_1_1_1_0_1_1_7", "additive", "lstm"]


def holdout_predictions(series: DataFrame, keys: list[str], models: list[str], n_test: int = HORIZON_DAYS) -> DataFrame:
    """Fit each model on the training days of every series and predict its test days.

    Returns ``(keys..., model, ds, y, yhat, status)``. One pandas call per
    series runs all models, so the series is shipped once.
    """
    split = holdout(series, keys, n_test).select(*keys, "ds", "split")
    full = series.join(split, [*keys, "ds"], "left")
    key_ddl = ", ".join(f"`{k}` {full.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_ddl}, model string, ds date, y double, yhat double, status string"

    def per_group(key_values, pdf):
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        pdf["y"] = pdf["y"].astype(float)
        is_train = (pdf["split"] == "train").to_numpy()
        test = pdf[pdf["split"] == "test"]
        cols = [*keys, "model", "ds", "y", "yhat", "status"]
        if not is_train.any() or test.empty:
            return pd.DataFrame(columns=cols)
        last_train = int(np.flatnonzero(is_train)[-1])
        train = pdf.iloc[: last_train + 1]
        t_day = pd.Timestamp(pdf["ds"].iloc[last_train])
        steps = ((pd.to_datetime(test["ds"]) - t_day).dt.days).to_numpy()
        horizon = int(steps.max())
        frames = []
        for name in models:
            yhat, status = md.FORECASTERS[name](train, horizon, md.key_seed(key_values))
            frames.append(
                pd.DataFrame(
                    {"model": name, "ds": test["ds"].to_numpy(), "y": test["y"].to_numpy(float),
                     "yhat": np.asarray(yhat, float)[steps - 1], "status": status}
                )
            )
        out = pd.concat(frames, ignore_index=True)
        for k, v in zip(keys, key_values):
            out.insert(0, k, v)
        return out[cols]

    return md.spread_groups(full, keys).groupBy(*keys).applyInPandas(per_group, schema)


def compare_forecasters(series: DataFrame, keys: list[str], n_test: int = HORIZON_DAYS) -> tuple[DataFrame, DataFrame]:
    """Holdout predictions of every forecaster (the pandas models plus the
    JVM-side AR(1), linear trend and last-value baselines) and their ranking.

    Returns ``(predictions, scores)``; scores are ``(keys..., model, rmse, n, rank)``
    with rank 1 the lowest RMSE (ties by model name).
    """
    preds = holdout_predictions(series, keys, HOLDOUT_MODELS, n_test)
    ar1 = fc.ar1_holdout_predictions(series, keys, n_test).select(
        *keys, F.lit("ar1").alias("model"), "ds", "y", "yhat", "status"
    )
    split = holdout(series, keys, n_test)
    train = split.where(F.col("split") == "train")
    last = train.groupBy(*keys).agg(F.max("ds").alias("_t"), F.max_by("y", "ds").alias("_yt"))
    test = split.where(F.col("split") == "test").join(last, keys)
    naive = test.select(*keys, F.lit("last_value").alias("model"), "ds", "y", F.col("_yt").alias("yhat"), F.lit("ok").alias("status"))
    trend_fit = train.join(train.groupBy(*keys).agg(F.min("ds").alias("_f")), keys).withColumn(
        "_x", F.datediff("ds", "_f").cast("double")
    )
    xs, ys = F.col("_x"), F.col("y")
    b = F.when((F.count(F.lit(1)) >= 2) & (F.var_pop(xs) > 0), F.covar_pop(xs, ys) / F.var_pop(xs))
    coef = trend_fit.groupBy(*keys, "_f").agg(b.alias("_b"), (F.avg(ys) - b * F.avg(xs)).alias("_a"))
    trend = test.join(coef, keys).select(
        *keys,
        F.lit("linear_trend").alias("model"),
        "ds",
        "y",
        F.when(F.col("_b").isNotNull(), F.col("_a") + F.col("_b") * F.datediff("ds", "_f")).otherwise(F.col("_yt")).alias("yhat"),
        F.when(F.col("_b").isNotNull(), F.lit("ok")).otherwise(F.lit("fallback")).alias("status"),
    )
    all_preds = preds.unionByName(ar1).unionByName(naive).unionByName(trend)
    return all_preds, rank_models(fc.rmse_by(all_preds, [*keys, "model"]), keys)


def forecast_model_comparison(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every forecaster per governorate on the 14-day holdout: RMSE, rank, and a logged run each."""
    # The series (governorates x days) feeds every model branch: compute it once.
    series = materialize(user_load_series(enriched_readings(spark, data_dir)))
    preds, _ = compare_forecasters(series, GOV)
    preds = materialize(preds)
    scores = rank_models(fc.rmse_by(preds, [*GOV, "model"]), GOV)
    logged = log_runs(
        scores,
        store or run_store(spark),
        "forecast_user_load",
        {"horizon": str(HORIZON_DAYS), "holdout_days": str(HORIZON_DAYS)},
        ["rmse", "n"],
        predictions=preds,
    )
    return logged.select(*GOV, "model", "rmse", "n", "rank", "run_id")


def _holdout_predictions_of_all(series: DataFrame) -> DataFrame:
    preds, _ = compare_forecasters(series, GOV)
    trained_to = holdout(series, GOV, HORIZON_DAYS).where("split = 'train'").groupBy(*GOV).agg(F.max("ds").alias("_last"))
    name = F.when(F.col("model").startswith("sarima"), "sarima").otherwise(F.col("model"))
    return preds.join(trained_to, GOV).select(
        *GOV, name.alias("model"), "ds", F.datediff("ds", "_last").alias("step"), "y", "yhat"
    )


def forecast_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each forecaster, fitted on the days before, says about each of a
    governorate's last 14 days, next to the true user load."""
    return _holdout_predictions_of_all(materialize(user_load_series(enriched_readings(spark, data_dir))))


#: Forecasters by the names under which their holdout predictions are compared.
FORECASTS = {
    "additive": md.forecast_additive,
    "ar1": fc.forecast_ar1,
    "arima_1_1_1": md.forecast_arima,
    "linear_trend": fc.forecast_linear_trend,
    "lstm": md.forecast_lstm,
    "sarima": md.forecast_sarima,
    "seasonal_ar1": md.forecast_seasonal_ar1,
}


def forecast_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each governorate's next 14 days of user load, from the model with the smallest
    error on its last 14 days, fitted again on all days.

    A governorate too young for a holdout gets its last value.
    """
    series = materialize(user_load_series(enriched_readings(spark, data_dir)))
    errors = fc.rmse_by(_holdout_predictions_of_all(series), [*GOV, "model"])
    best = rank_models(errors, GOV).where("rank = 1").select(*GOV, "model", F.col("rmse").alias("holdout_rmse"))
    last = series.where("y IS NOT NULL").groupBy(*GOV).agg(F.max("ds").alias("_last"), F.max_by("y", "ds").alias("_y"))
    chosen = last.join(best, GOV, "left").withColumn("model", F.coalesce("model", F.lit("last_value")))
    chosen = materialize(chosen, "chosen_models")
    steps = F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))).alias("step")
    out = chosen.where("model = 'last_value'").select(*GOV, "_last", steps, F.col("_y").alias("yhat"))
    out = out.select(*GOV, F.expr("date_add(_last, step)").alias("ds"), "step", "yhat")
    for name, forecast in FORECASTS.items():
        own = series.join(chosen.where(F.col("model") == name).select(*GOV), GOV, "left_semi")
        out = out.unionByName(forecast(own, GOV, HORIZON_DAYS).select(*GOV, "ds", "step", "yhat"))
    return out.join(chosen, GOV).select(*GOV, "model", "holdout_rmse", "ds", "step", "yhat")


def compare_detectors(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Flag counts of the two detectors per group and the overlap of their flags,
    from rows scored by both in one pass (one aggregate, no join of row sets)."""
    fa = F.col("is_anomaly_iforest").cast("int")
    fb = F.col("is_anomaly_autoencoder").cast("int")
    out = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(fa).alias("n_flagged_iforest"),
        F.sum(fb).alias("n_flagged_autoencoder"),
        F.sum(fa * fb).alias("n_flagged_both"),
    )
    either = F.col("n_flagged_iforest") + F.col("n_flagged_autoencoder") - F.col("n_flagged_both")
    return out.withColumn("jaccard", F.when(either > 0, F.col("n_flagged_both") / either))


def anomaly_model_comparison(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Both detectors per governorate: flag counts, overlap, and one logged run per detector."""
    both = {"iforest": md.IsolationForest(), "autoencoder": md.Autoencoder()}
    scored = md.detect_anomalies(_detector_input(spark, data_dir), GOV, DETECTOR_FEATURES, both, contamination=CONTAMINATION)
    summary = materialize(compare_detectors(scored, GOV))
    per_model = summary.select(
        *GOV,
        F.explode(
            F.array(
                F.struct(F.lit("IsolationForest").alias("model"), F.col("n_flagged_iforest").alias("n_anomalies")),
                F.struct(F.lit("Autoencoder").alias("model"), F.col("n_flagged_autoencoder").alias("n_anomalies")),
            )
        ).alias("m"),
        "n_rows",
    ).select(*GOV, "m.model", "n_rows", "m.n_anomalies", (F.col("m.n_anomalies") / F.col("n_rows")).alias("anomaly_rate"))
    log_runs(
        per_model,
        store or run_store(spark),
        "anomaly_detection",
        {"contamination": str(CONTAMINATION), "features": ",".join(DETECTOR_FEATURES)},
        ["n_rows", "n_anomalies", "anomaly_rate"],
    )
    return summary
