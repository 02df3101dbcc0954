"""Stored models repeat their predictions; ranked ARIMA orders follow from their own coefficients."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cellpulse.plans import training
from cellpulse.plans.common import enriched_readings
from cellpulse.plans.trends import holdout_split
from conftest import scale_dir


def test_order_search_follows_from_its_coefficients(spark):
    store = tempfile.mkdtemp(prefix="cellpulse-orders-test-")
    found = training.arima_order_search(spark, scale_dir("sf0.001"), store).toPandas()
    points = holdout_split(spark, scale_dir("sf0.001")).toPandas().sort_values("ds")
    assert len(found) and (found.groupby("governorate").size() == 4).all()
    for row in found.itertuples():
        own = points[points.governorate == row.governorate]
        train, test = own[own.split == "train"], own[own.split == "test"]
        y = train.y.to_numpy(float)
        z, p, q = np.diff(y), len(row.phi), len(row.theta)
        assert row.arima_order == f"({p},1,{q})"
        e = np.zeros(len(z) + 200)
        z = np.append(z, np.zeros(200))
        for t in range(p, len(z)):
            value = row.intercept + sum(row.phi[i] * z[t - 1 - i] for i in range(p)) + sum(row.theta[j] * e[t - 1 - j] for j in range(q) if t > j)
            if t < len(y) - 1:
                e[t] = z[t] - value
            else:
                z[t] = value
        assert row.css == pytest.approx(float(e @ e))
        steps = (pd.to_datetime(test.ds) - pd.Timestamp(train.ds.iloc[-1])).dt.days.to_numpy()
        yhat = y[-1] + np.cumsum(z[len(y) - 1 :])[steps - 1]
        assert row.rmse == pytest.approx(float(np.sqrt(np.mean((yhat - test.y.to_numpy(float)) ** 2))))
    for _, own in found.groupby("governorate"):
        assert list(own.sort_values(["rmse", "arima_order"])["rank"]) == [1, 2, 3, 4]
    logged = spark.read.parquet(f"{store}/model_runs")
    orders = F.filter("params", lambda param: param["key"] == "arima_order")[0]["value"]
    assert {tuple(r) for r in logged.select("governorate", orders).collect()} == set(zip(found.governorate, found.arima_order))
