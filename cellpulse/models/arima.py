"""Seasonal ARIMA of any order for one series, by conditional least squares (NumPy).

    (1 - ar_1 B - ..)(1 - sar_1 B^s - ..) w_t = c + (1 + ma_1 B + ..)(1 + sma_1 B^s + ..) e_t

``w`` is the series differenced ``d`` times, and ``D`` times at the season ``s``.
Errors before the first ``t`` whose ``w`` terms all exist are 0, and the sum of
the later ones squared is minimised.

Each polynomial is searched through its partial autocorrelations. Every choice of
them between -1 and 1 is a stationary (or invertible) polynomial, so the search
space is a box. ``c`` follows in closed form. Many points of the box are tried at
once, and the best are improved by damped Gauss-Newton steps that stay in it. A
series has one value a day, so the work depends on the date span only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LIMIT = 0.9999
TRIED, IMPROVED, STEPS = 2048, 6, 40


def _coefficients(partial: np.ndarray) -> np.ndarray:
    """Stationary coefficients (points x order) from partial autocorrelations."""
    phi = np.zeros_like(partial)
    for k in range(partial.shape[1]):
        r = partial[:, k : k + 1]
        phi[:, :k] = phi[:, :k] - r * phi[:, :k][:, ::-1]
        phi[:, k : k + 1] = r
    return phi


def _product(short: np.ndarray, seasonal: np.ndarray, season: int) -> np.ndarray:
    """Coefficients of ``(1 + short B..)(1 + seasonal B^season..)``, from B^0 on."""
    n, q = short.shape
    out = np.zeros((n, q + season * seasonal.shape[1] + 1))
    first = np.concatenate([np.ones((n, 1)), short], axis=1)
    out[:, : q + 1] = first
    for k in range(seasonal.shape[1]):
        out[:, (k + 1) * season : (k + 1) * season + q + 1] += seasonal[:, k : k + 1] * first
    return out


def _errors(w: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Errors (time x points) with the best constant of each point, and the constants."""
    lags, n = ar.shape[1] - 1, len(ar)
    known = len(w) - lags
    left = np.zeros((known, 2 * n))
    for k in range(lags + 1):
        left[:, :n] += w[lags - k : len(w) - k, None] * ar[:, k]
    left[:, n:] = 1.0
    used = [k for k in range(1, ma.shape[1]) if ma[:, k].any()]
    weights = {k: np.tile(ma[:, k], 2) for k in used}
    for t in range(known):
        for k in used:
            if k <= t:
                left[t] -= weights[k] * left[t - k]
    value, one = left[:, :n], left[:, n:]
    c = (value * one).sum(axis=0) / np.maximum((one * one).sum(axis=0), 1e-300)
    return value - c * one, c


class Order:
    """The orders ``(p, d, q)`` and ``(P, D, Q)`` of a model with its season."""

    def __init__(self, order: Sequence[int], seasonal: Sequence[int] = (0, 0, 0), season: int = 7):
        (self.p, self.d, self.q), (self.sp, self.sd, self.sq), self.season = order, seasonal, season

    def difference(self) -> np.ndarray:
        """Coefficients of the differencing polynomial, from B^0 on."""
        out = np.ones(1)
        for lag in [1] * self.d + [self.season] * self.sd:
            out = np.convolve(out, [1.0, *[0.0] * (lag - 1), -1.0])
        return out

    def shortest(self) -> int:
        """The fewest values from which the model can be fitted."""
        lags = self.p + self.season * self.sp + self.d + self.season * self.sd
        return lags + self.p + self.q + self.sp + self.sq + 2

    def split(self, box: np.ndarray) -> list[np.ndarray]:
        """Coefficients ``ar, sar, ma, sma`` of points of the search box."""
        parts = np.split(box, np.cumsum([self.p, self.sp, self.q]), axis=1)
        ar, sar, ma, sma = map(_coefficients, parts)
        return [ar, sar, -ma, -sma]

    def errors(self, w: np.ndarray, box: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ar, sar, ma, sma = self.split(box)
        return _errors(w, _product(-ar, -sar, self.season), _product(ma, sma, self.season))


def _improve(order: Order, w: np.ndarray, box: np.ndarray) -> tuple[float, np.ndarray]:
    """The least sum of squares near one point of the box, and where it is."""
    size, damping, nudge = len(box), 1e-3, 1e-6
    errors = order.errors(w, box[None])[0][:, 0]
    css = float(errors @ errors)
    for _ in range(STEPS):
        inward = np.where(box > 0, -nudge, nudge)
        moved = order.errors(w, box + np.diag(inward))[0]
        slope = (moved - errors[:, None]) / inward
        downhill = -slope.T @ errors
        free = ~((np.abs(box) >= LIMIT) & (downhill * box > 0))
        if not free.any():
            break
        curve = slope[:, free].T @ slope[:, free]
        tries = damping * 10.0 ** np.arange(-2, 6)
        ahead = np.repeat(box[None], len(tries), axis=0)
        for k, amount in enumerate(tries):
            damped = curve + np.diag(amount * np.diag(curve) + 1e-12 * (1 + np.trace(curve)))
            ahead[k, free] += np.linalg.solve(damped, downhill[free])
        ahead = np.clip(ahead, -LIMIT, LIMIT)
        found = order.errors(w, ahead)[0]
        sums = (found * found).sum(axis=0)
        best = int(np.nanargmin(sums))
        if not sums[best] < css * (1 - 1e-9):
            break
        box, errors, css, damping = ahead[best], found[:, best], float(sums[best]), max(tries[best], 1e-9)
    return css, box


def fit(y: np.ndarray, order: Sequence[int], seasonal: Sequence[int] = (0, 0, 0), season: int = 7) -> dict:
    """Fit ``y`` (one value for each step, none missing). The result holds ``c``, ``ar``,
    ``sar``, ``ma``, ``sma``, ``css`` and what :func:`forecast` needs."""
    shape = Order(order, seasonal, season)
    y = np.asarray(y, dtype=float)
    if len(y) < shape.shortest():
        raise ValueError(f"{len(y)} values are too few for this order, which needs {shape.shortest()}")
    w = np.convolve(y, shape.difference(), mode="valid")
    size = shape.p + shape.sp + shape.q + shape.sq
    points = np.random.default_rng(0).uniform(-LIMIT, LIMIT, (TRIED if size else 1, size))
    points[0] = 0.0
    errors, _ = shape.errors(w, points)
    css = np.where(np.isfinite(errors).all(axis=0), (errors * errors).sum(axis=0), np.inf)
    best = points[0]
    if size:
        starts = [points[k] for k in np.argsort(css, kind="stable")[:IMPROVED]]
        best = min((_improve(shape, w, start) for start in starts), key=lambda found: found[0])[1]
    errors, c = shape.errors(w, best[None])
    ar, sar, ma, sma = (part[0] for part in shape.split(best[None]))
    return {
        "order": tuple(order), "seasonal": tuple(seasonal), "season": season, "c": float(c[0]),
        "ar": ar, "sar": sar, "ma": ma, "sma": sma, "css": float(errors[:, 0] @ errors[:, 0]),
        "y": y, "errors": errors[:, 0],
    }


def forecast(fitted: dict, horizon: int) -> np.ndarray:
    """Go on with errors of 0, and undo the differences."""
    shape = Order(fitted["order"], fitted["seasonal"], fitted["season"])
    difference = shape.difference()
    ar = _product(-fitted["ar"][None], -fitted["sar"][None], shape.season)[0]
    ma = _product(fitted["ma"][None], fitted["sma"][None], shape.season)[0]
    y = list(fitted["y"])
    w = list(np.convolve(fitted["y"], difference, mode="valid"))
    e = [0.0] * len(ma) + list(fitted["errors"])
    for _ in range(horizon):
        w.append(fitted["c"] - sum(a * w[-k] for k, a in enumerate(ar[1:], 1)) + sum(m * e[-k] for k, m in enumerate(ma[1:], 1)))
        e.append(0.0)
        y.append(w[-1] - sum(d * y[-k] for k, d in enumerate(difference[1:], 1)))
    return np.array(y[len(y) - horizon :])
