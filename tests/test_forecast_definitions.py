"""The fixed-definition forecasts recomputed independently on the stored series."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellpulse.plans import models, trends
from conftest import duckdb_rows, scale_dir


def _series_by_governorate(data_dir):
    out = {}
    for gov, ds, y in duckdb_rows(data_dir, trends.GOVERNORATE_USER_LOAD_SERIES_SQL + " ORDER BY governorate, ds"):
        out.setdefault(gov, []).append((ds, y))
    return out


def _seasonal_ar1_by_hand(points, horizon=14, season=7):
    ys = [y for _, y in points]
    last = max(i for i, y in enumerate(ys) if y is not None)
    ys = ys[: last + 1]
    s = [None] * len(ys)
    for d in range(season, len(ys)):
        if ys[d] is not None and ys[d - season] is not None:
            s[d] = ys[d] - ys[d - season]
    pairs = [(s[d - 1], s[d]) for d in range(1, len(s)) if s[d] is not None and s[d - 1] is not None]
    fallback = [ys[last]] * horizon, "fallback"
    if len(pairs) < 2 or s[last] is None:
        return fallback
    xs = [p[0] for p in pairs]
    ts = [p[1] for p in pairs]
    mx, mt = sum(xs) / len(xs), sum(ts) / len(ts)
    var = sum((x - mx) ** 2 for x in xs) / len(xs)
    if var == 0:
        return fallback
    phi = sum((x - mx) * (t - mt) for x, t in pairs) / len(xs) / var
    c = mt - phi * mx
    out, shat = [], s[last]
    for k in range(1, horizon + 1):
        shat = c + phi * shat
        if k <= season:
            base = ys[last + k - season]
            if base is None:
                return fallback
        else:
            base = out[k - season - 1]
        out.append(shat + base)
    return out, "ok"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seasonal_ar1_matches_definition(spark, scale):
    d = scale_dir(scale)
    series = _series_by_governorate(d)
    got = {}
    for r in models.seasonal_ar1_forecast(spark, d).collect():
        got.setdefault(r.governorate, {})[r.step] = (r.yhat, r.status)
    assert set(got) == set(series)
    for gov, pts in series.items():
        want, status = _seasonal_ar1_by_hand(pts)
        for k in range(1, 15):
            assert got[gov][k][1] == status
            assert got[gov][k][0] == pytest.approx(want[k - 1], rel=1e-9, abs=1e-9), (gov, k)


def _css(z, phi, theta):
    """Minimum over c of the conditional sum of squares, and that c."""
    a = np.zeros(len(z))
    b = np.zeros(len(z))
    for t in range(1, len(z)):
        a[t] = z[t] - phi * z[t - 1] - theta * a[t - 1]
        b[t] = 1 - theta * b[t - 1]
    c = (a[1:] @ b[1:]) / (b[1:] @ b[1:])
    e = a - c * b
    return float(e[1:] @ e[1:]), c, e


def test_arima_forecast_near_brute_force_minimiser(spark):
    d = scale_dir("sf0.01")
    series = _series_by_governorate(d)
    got = {}
    for r in models.forecast_arima(spark, d).collect():
        got.setdefault(r.governorate, {})[r.step] = (r.yhat, r.status)
    checked = 0
    for gov, pts in series.items():
        y = np.array([v for _, v in pts if v is not None])
        if len(y) < 10 or np.ptp(y) == 0:
            assert all(s == "fallback" for _, s in got[gov].values())
            continue
        z = np.diff(y)
        grid = np.linspace(-0.995, 0.995, 121)
        best = min(((_css(z, p, q)[0], p, q) for p in grid for q in grid))
        _, c, e = _css(z, best[1], best[2])
        zhat, level, want = c + best[1] * z[-1] + best[2] * e[-1], y[-1], []
        for k in range(14):
            if k:
                zhat = c + best[1] * zhat
            level += zhat
            want.append(level)
        for k in range(1, 15):
            assert got[gov][k][1] == "ok"
            assert math.isclose(got[gov][k][0], want[k - 1], rel_tol=0.02), (gov, k, got[gov][k][0], want[k - 1])
        checked += 1
    assert checked > 0
