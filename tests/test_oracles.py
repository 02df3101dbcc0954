"""Each SQL-expressible query against an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from cellpulse.plans import dashboard, ingest, quality, readings, runs, trends
from conftest import assert_same_rows, scale_dir

CASES = [
    (dashboard.top5_cells_all_time, dashboard.TOP5_CELLS_ALL_TIME_SQL),
    (dashboard.dashboard_top5_cells, dashboard.DASHBOARD_TOP5_CELLS_SQL),
    (dashboard.dashboard_top50_cells, dashboard.DASHBOARD_TOP50_CELLS_SQL),
    (dashboard.median_load_by_cell, dashboard.MEDIAN_LOAD_BY_CELL_SQL),
    (dashboard.median_load_by_governorate, dashboard.MEDIAN_LOAD_BY_GOVERNORATE_SQL),
    (readings.fill_coordinates, readings.FILL_COORDINATES_SQL),
    (readings.with_location, readings.WITH_LOCATION_SQL),
    (readings.parse_day, readings.PARSE_DAY_SQL),
    (readings.iso_date, readings.ISO_DATE_SQL),
    (readings.time_range_filter, readings.TIME_RANGE_FILTER_SQL),
    (readings.within_viewport, readings.WITHIN_VIEWPORT_SQL),
    (readings.map_points, readings.MAP_POINTS_SQL),
    (readings.tile_keys, readings.TILE_KEYS_SQL),
    (readings.load_color_scale, readings.LOAD_COLOR_SCALE_SQL),
    (readings.load_percentile_bands, readings.LOAD_PERCENTILE_BANDS_SQL),
    (readings.geo_bounds, readings.GEO_BOUNDS_SQL),
    (readings.geo_bounds_by_governorate, readings.GEO_BOUNDS_BY_GOVERNORATE_SQL),
    (readings.latest_reading_per_cell, readings.LATEST_READING_PER_CELL_SQL),
    (readings.dashboard_load_map, readings.DASHBOARD_LOAD_MAP_SQL),
    (readings.viewport_tile_summary, readings.VIEWPORT_TILE_SUMMARY_SQL),
    (trends.daily_kpi_trend, trends.DAILY_KPI_TREND_SQL),
    (trends.weekly_governorate_trend, trends.WEEKLY_GOVERNORATE_TREND_SQL),
    (trends.cell_daily_trend, trends.CELL_DAILY_TREND_SQL),
    (trends.governorate_user_load_series, trends.GOVERNORATE_USER_LOAD_SERIES_SQL),
    (trends.holdout_split, trends.HOLDOUT_SPLIT_SQL),
    (trends.naive_forecast_rmse, trends.NAIVE_FORECAST_RMSE_SQL),
    (trends.ar1_fit, trends.AR1_FIT_SQL),
    (trends.forecast_ar1, trends.FORECAST_AR1_SQL),
    (trends.linear_trend_forecast, trends.LINEAR_TREND_FORECAST_SQL),
    (trends.ar1_holdout_evaluation, trends.AR1_HOLDOUT_EVALUATION_SQL),
    (trends.network_daily_rollup, trends.NETWORK_DAILY_ROLLUP_SQL),
    (trends.cell_reporting_gaps, trends.CELL_REPORTING_GAPS_SQL),
    (readings.cell_load_percentile_bands, readings.CELL_LOAD_PERCENTILE_BANDS_SQL),
    (quality.weekly_kpi_shift, quality.WEEKLY_KPI_SHIFT_SQL),
    (runs.model_leaderboard, runs.MODEL_LEADERBOARD_SQL),
    (runs.run_history, runs.RUN_HISTORY_SQL),
    (runs.training_curves, runs.TRAINING_CURVES_SQL),
    (runs.detector_run_comparison, runs.DETECTOR_RUN_COMPARISON_SQL),
    (ingest.batch_stats, ingest.BATCH_STATS_SQL),
    (ingest.clean_lines, ingest.CLEAN_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb(spark, scale, query, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


# Queries whose largest group passes the bracket threshold of the exact
# percentile operator only at the larger scale.
LARGE = [
    (dashboard.top5_cells_all_time, dashboard.TOP5_CELLS_ALL_TIME_SQL),
    (dashboard.median_load_by_cell, dashboard.MEDIAN_LOAD_BY_CELL_SQL),
    (dashboard.median_load_by_governorate, dashboard.MEDIAN_LOAD_BY_GOVERNORATE_SQL),
    (readings.load_percentile_bands, readings.LOAD_PERCENTILE_BANDS_SQL),
]


@pytest.mark.parametrize("query,sql", LARGE, ids=[c[0].__name__ for c in LARGE])
def test_large_groups_match_duckdb(spark, query, sql):
    data_dir = scale_dir("sf0.1")
    assert_same_rows(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_capacity_runout_matches_duckdb(spark, scale):
    # Sums of deviations differ in their last digits with the order of the days.
    data_dir = scale_dir(scale)
    assert_same_rows(trends.cell_capacity_runout(spark, data_dir), data_dir, trends.CELL_CAPACITY_RUNOUT_SQL, digits=6)
