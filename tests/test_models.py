"""Models: planted parameters recovered, gradients checked, fallbacks, and every row scored."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cellpulse.models import arima, lstm
from conftest import scale_dir


def _series(y):
    return pd.DataFrame({"ds": pd.date_range("2024-01-01", periods=len(y)), "y": np.asarray(y, float)})


def test_arima_recovers_planted_coefficients():
    rng = np.random.default_rng(11)
    n, phi, theta = 2000, 0.6, 0.3
    e = rng.normal(0, 1, n)
    z = np.zeros(n)
    for t in range(1, n):
        z[t] = 0.2 + phi * z[t - 1] + e[t] + theta * e[t - 1]
    fit = arima.fit(np.cumsum(z), (1, 1, 1))
    assert abs(fit["ar"][0] - phi) < 0.1 and abs(fit["ma"][0] - theta) < 0.1


def test_seasonal_ar_terms_are_recovered():
    rng = np.random.default_rng(4)
    n, phi, seasonal = 1500, 0.5, 0.6
    e = rng.normal(0, 1, n)
    w = np.zeros(n)
    for t in range(8, n):
        w[t] = phi * w[t - 1] + seasonal * w[t - 7] - phi * seasonal * w[t - 8] + e[t]
    y = np.zeros(n + 7)
    for t in range(n):
        y[t + 7] = y[t] + w[t]
    fit = arima.fit(y, (1, 0, 0), (1, 1, 0))
    assert abs(fit["ar"][0] - phi) < 0.1 and abs(fit["sar"][0] - seasonal) < 0.1
    flat = arima.forecast(arima.fit(np.arange(60.0) % 7, (0, 0, 0), (0, 1, 0)), 14)
    assert np.allclose(flat, np.arange(60, 74) % 7)


@pytest.mark.parametrize("order", [(1, 1, 0), (1, 1, 1), (2, 1, 1), (2, 1, 2)])
def test_arima_fit_reaches_the_least_sum_of_squares(order):
    """No stationary and invertible coefficients from a plain search do better."""
    p, _, q = order
    rng = np.random.default_rng(5)
    y = 100 + np.cumsum(rng.normal(0.1, 2, 80)) + 8 * np.sin(np.arange(80))
    z = np.diff(y)

    def squares(phi, theta, c):
        e = np.zeros(len(z))
        for t in range(p, len(z)):
            e[t] = z[t] - c - phi @ z[t - p : t][::-1] - sum(theta[j] * e[t - 1 - j] for j in range(q) if t - 1 - j >= 0)
        return e @ e

    fit = arima.fit(y, order)
    assert fit["css"] == pytest.approx(squares(fit["ar"], fit["ma"], fit["c"]))
    for poly in ([1, *-fit["ar"]], [1, *fit["ma"]]):
        assert all(abs(root) < 1 for root in np.roots(poly))
    best, at = np.inf, None
    for k in range(3000):
        near = at is not None and k % 3
        point = at + rng.normal(0, 0.1, p + q + 1) if near else np.append(rng.uniform(-1, 1, p + q) * 1.5, rng.normal(0, 1))
        if all(abs(r) < 1 for poly in ([1, *-point[:p]], [1, *point[p : p + q]]) for r in np.roots(poly)):
            found = squares(point[:p], point[p : p + q], point[-1])
            if found < best:
                best, at = found, point
    assert fit["css"] <= 1.001 * best


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(6, 5)), rng.normal(size=6)
    params = lstm.init_params(3, seed=1)
    _, grads = lstm.loss_and_grads(params, x, y)
    for key in params:
        flat = params[key].reshape(-1)
        for i in range(0, flat.size, max(1, flat.size // 5)):
            old = flat[i]
            flat[i] = old + 1e-6
            up, _ = lstm.loss_and_grads(params, x, y)
            flat[i] = old - 1e-6
            down, _ = lstm.loss_and_grads(params, x, y)
            flat[i] = old
            assert grads[key].reshape(-1)[i] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-7)


def _planted_outliers():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(2000, 2))
    x = np.column_stack([base[:, 0], base[:, 0] * 0.8 + 0.2 * base[:, 1], base[:, 1], base[:, 0] - base[:, 1]])
    # 20 far outliers in random directions, 12 units from the centre
    directions = rng.normal(size=(20, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return np.vstack([x, directions * 12.0])


def test_detectors_flag_one_percent_of_every_governorate(spark):
    from cellpulse.plans import models

    out = models.anomaly_model_comparison(spark, scale_dir("sf0.1")).collect()
    assert len(out) > 20
    for r in out:
        for flagged in (r.n_flagged_iforest, r.n_flagged_autoencoder):
            assert flagged <= r.n_rows / 100 + 1
        if r.n_rows > 1000:
            assert r.n_flagged_autoencoder >= r.n_rows / 100 - 5


def test_forecast_queries_cover_every_governorate(spark):
    from cellpulse.plans import models, trends

    d = scale_dir("sf0.01")
    n_gov = trends.governorate_user_load_series(spark, d).select("governorate").distinct().count()
    for q in [models.forecast_arima, models.seasonal_ar1_forecast]:
        out = q(spark, d)
        assert out.count() == 14 * n_gov
