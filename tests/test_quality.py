"""Faults from flagged readings, on made-up readings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cellpulse.operators import trends
from cellpulse.plans.models import DETECTOR_FEATURES
from cellpulse.plans.quality import site_faults, suspected_faults

ROWS = "row_id bigint, governorate string, enodeb_name string, cell_name string, day date"
FIRST = dt.date(2024, 2, 26)


def test_days_in_a_row_are_one_fault(spark):
    rng = random.Random(2)
    rows = [
        (k, rng.choice(["Sfax", "Tunis", None]), rng.choice(["a", "b", None]), rng.choice(["c1", "c2", "c3", None]), day)
        for k in range(60)
        for day in [rng.choice([None, *(FIRST + dt.timedelta(d) for d in range(12))])]
    ]
    want = {}
    for k, gov, site, _, day in rows:
        if None in (gov, site, day):
            continue
        same = [(r[4], r[3]) for r in rows if r[1:3] == (gov, site)]
        days = {d for d, _ in same}
        start = end = day
        while start - dt.timedelta(1) in days:
            start -= dt.timedelta(1)
        while end + dt.timedelta(1) in days:
            end += dt.timedelta(1)
        cells = {c for d, c in same if d and start <= d <= end and c is not None}
        want[k] = (start, end, len(cells))
    got = suspected_faults(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.row_id: (r.fault_start, r.fault_end, r.n_cells) for r in got} == want and len(got) == len(want)
    assert suspected_faults(spark.createDataFrame([], ROWS)).count() == 0


@pytest.fixture
def outlier_dir(spark, tmp_path):
    # 600 ordinary readings and one, stored twice, that is far off in all features.
    rng = random.Random(4)
    rows = [(k, "02-01-2024", "Sfax", "site", f"c{k % 3}", *[rng.gauss(50, 5) for _ in DETECTOR_FEATURES]) for k in range(600)]
    rows += [(600, "02-02-2024", "Sfax", "site", "c0", 900.0, 900.0, 900.0, 900.0)] * 2
    names = ["row_id", "date_raw", "governorate", "enodeb_name", "cell_name", *DETECTOR_FEATURES]
    frame = spark.createDataFrame(rows, names).selectExpr("*", "36.0D AS latitude", "10.0D AS longitude")
    frame.write.parquet(str(tmp_path / "cell_readings.parquet"))
    return str(tmp_path)


def test_a_lone_outlier_is_suspected_once(spark, outlier_dir):
    (found,) = [r for r in site_faults(spark, outlier_dir).collect() if r.row_id == 600]
    assert found.fault_end == dt.date(2024, 2, 2) and found.n_cells >= 1


def test_weekly_shift_ranks_metrics_apart_only_for_large_keys(spark, monkeypatch):
    rng = random.Random(6)
    value = lambda: rng.choice([None, 1.0, rng.gauss(50, 5)])
    rows = [
        (name, FIRST + dt.timedelta(rng.randrange(40)), value(), value() if name == "b" else 3.0, None)
        for name, n in (("a", 90), ("b", 25), ("c", 2), (None, 9))
        for _ in range(n)
    ]
    readings = spark.createDataFrame(rows, "cell string, day date, x double, y double, z double")
    shifts = lambda: sorted(map(tuple, trends.period_shift(readings, "cell", ["x", "y", "z"]).collect()))
    ranked = []
    rank = trends.exact_percentiles
    monkeypatch.setattr(trends, "exact_percentiles", lambda *a: ranked.append(a) or rank(*a))
    whole = shifts()
    assert not ranked and {r[:2] for r in whole} >= {("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")}
    assert [r[6] for r in whole if r[:2] == ("a", "y")] == [None]
    for most in (0, 50):  # every key is large, or one is
        monkeypatch.setattr(trends, "ROWS_AT_ONCE", most)
        apart = shifts()
        assert ranked and [r[:2] + r[4:6] for r in apart] == [r[:2] + r[4:6] for r in whole]
        for a, b in zip(apart, whole):
            assert [a[k] for k in (2, 3, 6)] == pytest.approx([b[k] for k in (2, 3, 6)])
