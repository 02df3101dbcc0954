"""The dashboard's rankings and load statistics as Spark jobs.

The bar chart ranks cells by median downlink PRB load (top 5 plus "Other"),
the table does the same with 50; both honour the saved time range. Medians
are exact by default and computed with the skew-safe percentile operator;
the ``approx_`` variants answer as a search index would, from bounded
sketches, for data too large to rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators.quantiles import approx_percentiles
from cellpulse.operators.ranking import median_by, top_terms
from cellpulse.plans.common import BAND_PERCENTILES, enriched_readings, saved_time_range
from cellpulse.plans.sql import ENRICHED_READINGS_CTE

LOAD = "prb_load_dl"
RANK_ALIAS = "median_prb_load_dl"


def top_cells_by_load(df: DataFrame, n: int, exact: bool = True) -> DataFrame:
    """Top ``n`` cells by median downlink load, plus "Other"."""
    return top_terms(df, "cell_name", LOAD, n, other=True, exact=exact, alias=RANK_ALIAS)


def top5_cells_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship bar chart over all rows: top 5 cells and Other by median load."""
    return top_cells_by_load(enriched_readings(spark, data_dir), 5)


def dashboard_top5_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar chart within the saved time range: top 5 cells plus Other."""
    return top_cells_by_load(saved_time_range(enriched_readings(spark, data_dir)), 5)


def dashboard_top50_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table panel within the saved time range: top 50 cells plus Other."""
    return top_cells_by_load(saved_time_range(enriched_readings(spark, data_dir)), 50)


def approx_dashboard_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar chart as a search index answers it: sketch medians, same buckets rules."""
    return top_cells_by_load(saved_time_range(enriched_readings(spark, data_dir)), 5, exact=False)


def median_load_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median downlink load per cell, with value and row counts."""
    out = median_by(enriched_readings(spark, data_dir), "cell_name", LOAD, RANK_ALIAS)
    return out.select("cell_name", RANK_ALIAS, "n_values", "n_rows")


def median_load_by_governorate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median downlink load per governorate, with value and row counts."""
    out = median_by(enriched_readings(spark, data_dir), "governorate", LOAD, RANK_ALIAS)
    return out.select("governorate", RANK_ALIAS, "n_values", "n_rows")


def approx_median_load_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median of downlink load per cell (rank error 0.1% of the cell's values)."""
    out = median_by(enriched_readings(spark, data_dir), "cell_name", LOAD, "approx_median_prb_load_dl", exact=False)
    return out.select("cell_name", "approx_median_prb_load_dl", "n_values", "n_rows")


def approx_load_percentile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the map's band cut points over all loads."""
    q = approx_percentiles(enriched_readings(spark, data_dir), [], LOAD, BAND_PERCENTILES)
    return q.select(F.col("p").alias("q"), F.col("percentile").alias("cut"), F.col("n_values").alias("n"))


_TOP_CELLS_SQL = (
    "WITH "
    + ENRICHED_READINGS_CTE
    + """,
keyed AS (SELECT cell_name, prb_load_dl FROM enriched WHERE cell_name IS NOT NULL {where}),
per_cell AS (SELECT cell_name, median(prb_load_dl) AS m FROM keyed GROUP BY cell_name),
winners AS (SELECT cell_name FROM per_cell ORDER BY m DESC NULLS LAST, cell_name LIMIT {n})
SELECT coalesce(w.cell_name, 'Other') AS bucket, w.cell_name IS NULL AS is_other,
       median(k.prb_load_dl) AS median_prb_load_dl, count(*) AS n_rows
FROM keyed k LEFT JOIN winners w ON k.cell_name = w.cell_name
GROUP BY 1, 2
"""
)

TOP5_CELLS_ALL_TIME_SQL = _TOP_CELLS_SQL.format(where="", n=5)
DASHBOARD_TOP5_CELLS_SQL = _TOP_CELLS_SQL.format(where="AND day >= DATE '2024-05-05'", n=5)
DASHBOARD_TOP50_CELLS_SQL = _TOP_CELLS_SQL.format(where="AND day >= DATE '2024-05-05'", n=50)

_MEDIAN_BY_SQL = (
    "WITH "
    + ENRICHED_READINGS_CTE
    + """
SELECT {key}, median(prb_load_dl) AS median_prb_load_dl,
       count(prb_load_dl) AS n_values, count(*) AS n_rows
FROM enriched WHERE {key} IS NOT NULL GROUP BY {key}
"""
)
MEDIAN_LOAD_BY_CELL_SQL = _MEDIAN_BY_SQL.format(key="cell_name")
MEDIAN_LOAD_BY_GOVERNORATE_SQL = _MEDIAN_BY_SQL.format(key="governorate")
