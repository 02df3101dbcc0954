"""Fitting forecasters on the training days of many series, for keeps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.models.forecasters import Forecaster, from_bytes, predict, to_bytes
from cellpulse.operators.models import key_seed, spread_groups
from cellpulse.operators.trends import holdout

#: An ARIMA's coefficients; NULL for other models and for series continued by their last value.
COEFFICIENTS = "intercept double, ar array<double>, sar array<double>, ma array<double>, sma array<double>, css double"
FITTED = f"model string, status string, fitted binary, losses array<double>, {COEFFICIENTS}"
PREDICTED = "predictions array<struct<ds: date, step: int, y: double, yhat: double>>"


def _row(name: str, fitted: dict) -> dict:
    found = fitted.get("fit", {}) if fitted["model"] == "arima" else {}
    coefficients = {"intercept": found.get("c"), "css": found.get("css"), **{k: found.get(k) for k in ("ar", "sar", "ma", "sma")}}
    return {"model": name, "status": fitted["status"], "fitted": to_bytes(fitted), "losses": fitted["losses"], **coefficients}


def fit_on_training_days(
    series: DataFrame, keys: Sequence[str], forecasters: Mapping[str, Forecaster], n_test: int = 14, min_train: int = 1
) -> DataFrame:
    """Fit every forecaster on each series without its last ``n_test`` points, and predict those.

    ``series`` has one row per key and day, missing days with a NULL ``y``. Series with
    fewer than ``min_train`` training points are left out. One row per key and
    forecaster: its name, the stored fit, training losses, an ARIMA's coefficients,
    and the predictions, one for each point held out."""
    keys = list(keys)
    split = holdout(series, keys, n_test).select(*keys, "ds", "split")
    full = series.select(*keys, "ds", "y").join(split, [*keys, "ds"], "left")
    key_fields = ", ".join(f"`{k}` {full.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_fields}, {FITTED}, {PREDICTED}"
    names = [field.name for field in full.sparkSession.createDataFrame([], schema).schema]

    def per_group(key_values, days):
        days = days.sort_values("ds").reset_index(drop=True)
        days["y"] = days["y"].astype(float)
        is_train, test = (days["split"] == "train").to_numpy(), days[days["split"] == "test"]
        if is_train.sum() < max(1, min_train) or test.empty:
            return pd.DataFrame(columns=names)
        last = int(np.flatnonzero(is_train)[-1])
        steps = (pd.to_datetime(test["ds"]) - pd.Timestamp(days["ds"].iloc[last])).dt.days.to_numpy()
        rows = []
        for name, forecaster in forecasters.items():
            fitted = forecaster.fit(days.iloc[: last + 1], key_seed(key_values))
            yhat = predict(fitted, int(steps.max()))[steps - 1]
            predictions = [
                {"ds": ds, "step": int(step), "y": y, "yhat": float(p)} for ds, step, y, p in zip(test["ds"], steps, test["y"], yhat)
            ]
            rows.append({**dict(zip(keys, key_values)), **_row(name, fitted), "predictions": predictions})
        return pd.DataFrame(rows, columns=names)

    return spread_groups(full, keys).groupBy(*keys).applyInPandas(per_group, schema)


def predict_again(models: DataFrame, days: int) -> DataFrame:
    """What stored forecasters (``run_id, fitted``) say about the ``days`` after their last
    training day: ``run_id, step, yhat``."""

    def rows(batches):
        for batch in batches:
            for run_id, fitted in zip(batch["run_id"], batch["fitted"]):
                yhat = predict(from_bytes(fitted), days)
                yield pd.DataFrame({"run_id": run_id, "step": np.arange(1, days + 1, dtype="int32"), "yhat": yhat})

    return models.select("run_id", "fitted").mapInPandas(rows, "run_id string, step int, yhat double")


def root_mean_square_error(predictions: str = "predictions"):
    """Of a column of predictions, over the points with a true value."""
    squares = F.transform(predictions, lambda p: F.pow(p["yhat"] - p["y"], F.lit(2.0)))
    total = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    return F.sqrt(total / F.size(predictions))
