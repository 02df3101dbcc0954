"""Physical plans: pruning reaches the scan and the JVM-only queries stay JVM-only."""

from __future__ import annotations

import os
import tempfile

import pytest

from cellpulse.plans import dashboard, readings, runs, trends
from cellpulse.plans.common import enriched_readings, saved_time_range
from cellpulse.sinks.table import read_kpi_table, write_kpi_table
from conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [dashboard.median_load_by_cell, readings.dashboard_load_map, readings.load_percentile_bands,
     readings.latest_reading_per_cell, trends.daily_kpi_trend, trends.forecast_ar1, runs.run_history],
    ids=lambda q: q.__name__,
)
def test_no_python_in_sql_level_queries(spark, query):
    plan = _plan(query(spark, scale_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(dashboard.median_load_by_cell(spark, scale_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        assert "avg_users" not in line and "latitude" not in line


def test_time_range_prunes_day_partitions(spark):
    root = tempfile.mkdtemp(prefix="cellpulse-prune-test-")
    path = os.path.join(root, "kpi")
    write_kpi_table(enriched_readings(spark, scale_dir("odd")), path)
    stored = read_kpi_table(spark, path)
    filtered = saved_time_range(stored)
    plan = _plan(filtered)
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-05-05" in plan
    assert filtered.count() == saved_time_range(enriched_readings(spark, scale_dir("odd"))).count()
