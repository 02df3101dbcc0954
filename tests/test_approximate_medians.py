"""Sketch medians and percentiles lie within their rank error of the stored loads."""

from __future__ import annotations

import numpy as np

from cellpulse.plans import dashboard
from cellpulse.plans.common import enriched_readings, saved_time_range
from conftest import scale_dir


def _loads(df):
    return df.select("cell_name", "prb_load_dl").where("prb_load_dl IS NOT NULL").toPandas()


def _assert_near_rank(values, found, p):
    values = np.sort(values)
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    slack = 0.001 * len(values) + 1
    assert low - slack <= p * len(values) <= high + slack, (found, p, len(values))


def test_median_of_every_cell(spark):
    d = scale_dir("sf0.01")
    loads = _loads(enriched_readings(spark, d)).groupby("cell_name")["prb_load_dl"]
    found = {r[0]: r[1] for r in dashboard.approx_median_load_by_cell(spark, d).collect() if r[1] is not None}
    assert found.keys() == loads.groups.keys()
    for cell, values in loads:
        _assert_near_rank(values.to_numpy(), found[cell], 0.5)


def test_top_cells_and_the_rest_in_the_saved_time_range(spark):
    d = scale_dir("sf0.01")
    loads = _loads(saved_time_range(enriched_readings(spark, d)))
    found = dashboard.approx_dashboard_top5(spark, d).collect()
    top = [r.bucket for r in found if not r.is_other]
    assert len(top) == 5 and len(found) == 6
    for r in found:
        own = ~loads["cell_name"].isin([*top]) & loads["cell_name"].notna() if r.is_other else loads["cell_name"] == r.bucket
        _assert_near_rank(loads[own]["prb_load_dl"].to_numpy(), r.median_prb_load_dl, 0.5)
