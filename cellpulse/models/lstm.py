"""A single-layer LSTM regressor in NumPy (Hochreiter and Schmidhuber, 1997).

Inputs are windows of the last ``lookback`` scaled values; the output is the
next value from a linear read-out of the final hidden state. Training is
full-batch back-propagation through time with Adam; forecasting feeds each
prediction back as the newest input. Seeds make a run repeatable.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def init_params(hidden: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    s = 1.0 / np.sqrt(hidden)
    params = {
        "W": rng.uniform(-s, s, (1, 4 * hidden)),
        "U": rng.uniform(-s, s, (hidden, 4 * hidden)),
        "b": np.zeros(4 * hidden),
        "v": rng.uniform(-s, s, hidden),
        "c": np.zeros(1),
    }
    params["b"][hidden : 2 * hidden] = 1.0  # forget-gate bias starts open
    return params


def forward(params: dict, x: np.ndarray) -> tuple[np.ndarray, list]:
    """x: (batch, steps) scaled inputs. Returns predictions and the cache."""
    n, steps = x.shape
    hdim = params["U"].shape[0]
    h = np.zeros((n, hdim))
    c = np.zeros((n, hdim))
    cache = []
    for t in range(steps):
        z = x[:, t : t + 1] @ params["W"] + h @ params["U"] + params["b"]
        i = _sigmoid(z[:, :hdim])
        f = _sigmoid(z[:, hdim : 2 * hdim])
        o = _sigmoid(z[:, 2 * hdim : 3 * hdim])
        g = np.tanh(z[:, 3 * hdim :])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        cache.append((x[:, t : t + 1], h, c, i, f, o, g, tc))
        h, c = h_new, c_new
    pred = h @ params["v"] + params["c"][0]
    cache.append(h)
    return pred, cache


def loss_and_grads(params: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
    """Mean squared error and its exact gradient by back-propagation through time."""
    pred, cache = forward(params, x)
    n = len(y)
    err = pred - y
    loss = float(np.mean(err**2))
    hdim = params["U"].shape[0]
    grads = {k: np.zeros_like(v) for k, v in params.items()}
    d_pred = 2.0 * err / n
    h_last = cache[-1]
    grads["v"] = h_last.T @ d_pred
    grads["c"] = np.array([d_pred.sum()])
    dh = np.outer(d_pred, params["v"])
    dc = np.zeros((n, hdim))
    for xt, h_prev, c_prev, i, f, o, g, tc in reversed(cache[:-1]):
        do = dh * tc
        dc = dc + dh * o * (1.0 - tc**2)
        di = dc * g
        df = dc * c_prev
        dg = dc * i
        dz = np.concatenate(
            [di * i * (1 - i), df * f * (1 - f), do * o * (1 - o), dg * (1 - g**2)], axis=1
        )
        grads["W"] += xt.T @ dz
        grads["U"] += h_prev.T @ dz
        grads["b"] += dz.sum(axis=0)
        dh = dz @ params["U"].T
        dc = dc * f
    return loss, grads


def windows(series: np.ndarray, lookback: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(series) - lookback
    x = np.stack([series[i : i + lookback] for i in range(n)])
    return x, series[lookback:]


def train(
    series: np.ndarray,
    lookback: int = 7,
    hidden: int = 8,
    epochs: int = 300,
    lr: float = 0.02,
    seed: int = 0,
) -> tuple[dict, list[float]]:
    """Fit on a scaled series; returns the parameters and the loss per epoch."""
    x, y = windows(series, lookback)
    params = init_params(hidden, seed)
    m = {k: np.zeros_like(v) for k, v in params.items()}
    s = {k: np.zeros_like(v) for k, v in params.items()}
    b1, b2, eps = 0.9, 0.999, 1e-8
    losses = []
    for step in range(1, epochs + 1):
        loss, grads = loss_and_grads(params, x, y)
        losses.append(loss)
        for k in params:
            m[k] = b1 * m[k] + (1 - b1) * grads[k]
            s[k] = b2 * s[k] + (1 - b2) * grads[k] ** 2
            m_hat = m[k] / (1 - b1**step)
            s_hat = s[k] / (1 - b2**step)
            params[k] = params[k] - lr * m_hat / (np.sqrt(s_hat) + eps)
    return params, losses


def roll_forward(params: dict, history: np.ndarray, lookback: int, horizon: int) -> np.ndarray:
    window = list(history[-lookback:])
    out = []
    for _ in range(horizon):
        pred, _ = forward(params, np.array([window[-lookback:]]))
        out.append(float(pred[0]))
        window.append(out[-1])
    return np.array(out)
