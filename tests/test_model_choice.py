"""Holdout predictions, the choice of a forecaster, and detectors used on later readings."""

from __future__ import annotations

import numpy as np

from cellpulse.plans import models, trends
from conftest import scale_dir


def test_best_forecaster_is_chosen_on_the_holdout(spark):
    d = scale_dir("sf0.01")
    preds = models.forecast_holdout_predictions(spark, d).toPandas()
    test = trends.holdout_split(spark, d).toPandas().query("split == 'test'")
    assert preds["yhat"].notna().all() and (preds["step"] > 0).all()
    assert preds["model"].nunique() == 8
    assert len(preds) == 8 * len(test[test["governorate"].isin(preds["governorate"])])
    rmse = preds.assign(e=(preds["yhat"] - preds["y"]) ** 2).groupby(["governorate", "model"])["e"].mean() ** 0.5

    chosen = models.forecast_with_best_model(spark, d).toPandas()
    assert set(chosen["governorate"]) == set(test["governorate"])
    for governorate, days in chosen.groupby("governorate"):
        assert sorted(days["step"]) == list(range(1, 15)) and days["yhat"].notna().all()
        if governorate in rmse.index:
            np.testing.assert_allclose(days["holdout_rmse"], rmse[governorate].min(), rtol=1e-6)
        else:
            assert set(days["model"]) == {"last_value"} and days["holdout_rmse"].isna().all()


def test_new_readings_are_scored_by_models_of_older_ones(spark):
    d = scale_dir("sf0.01")
    got = models.score_new_readings(spark, d).toPandas()
    newer = trends.enriched_readings(spark, d).where("governorate IS NOT NULL AND day >= DATE '2024-05-05'")
    assert len(got) == 2 * newer.count()
    assert (got.groupby(["governorate", "model"])["threshold"].nunique() <= 1).all()
    known = got[got["threshold"].notna()]
    assert len(known) > 0.9 * len(got) and known["score"].notna().all()
    assert (known["is_anomaly"] == (known["score"] > known["threshold"])).all()
    assert 0 < known["is_anomaly"].mean() < 0.1
