"""Additive trend-plus-seasonality model for one daily series (NumPy).

y(t) = k + m t + sum_j delta_j max(0, t - s_j) + sum_h [a_h sin(2 pi h t / P) + b_h cos(2 pi h t / P)]

a piecewise-linear trend with changepoints ``s_j`` spread over the first 80%
of the history, plus Fourier seasonality of period ``P`` (the decomposition of
Taylor and Letham, 2018). Fitted by ridge-penalised least squares on the
changepoint and seasonal coefficients; no holidays and no intervals.
"""

from __future__ import annotations

import numpy as np


def _design(t: np.ndarray, changepoints: np.ndarray, period: float, harmonics: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(0.0, t - s) for s in changepoints]
    for h in range(1, harmonics + 1):
        angle = 2.0 * np.pi * h * t / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_additive(
    t: np.ndarray,
    y: np.ndarray,
    changepoints: int = 5,
    period: float = 7.0,
    harmonics: int = 3,
    ridge: float = 1.0,
) -> dict:
    """Fit on time ``t`` (days since start) and values ``y``."""
    t = t.astype(float)
    scale = max(float(t.max()), 1.0)
    span = t.min() + 0.8 * (t.max() - t.min())
    cps = np.linspace(t.min(), span, changepoints + 2)[1:-1] if changepoints else np.array([])
    x = _design(t / scale, cps / scale, period / scale, harmonics)
    penalty = np.full(x.shape[1], ridge)
    penalty[:2] = 1e-9
    beta = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ y)
    return {"beta": beta, "changepoints": cps, "scale": scale, "period": period, "harmonics": harmonics}


def predict_additive(fit: dict, t: np.ndarray) -> np.ndarray:
    scale = fit["scale"]
    x = _design(t.astype(float) / scale, fit["changepoints"] / scale, fit["period"] / scale, fit["harmonics"])
    return x @ fit["beta"]
