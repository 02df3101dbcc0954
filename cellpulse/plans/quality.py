"""Network quality: which KPIs of a cell have moved, and which sites look faulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators.models import Autoencoder, IsolationForest, detect_anomalies
from cellpulse.operators.trends import period_shift, unbroken_runs
from cellpulse.plans.common import enriched_readings
from cellpulse.plans.models import CONTAMINATION, DETECTOR_FEATURES
from cellpulse.schema import KPI_METRIC_COLUMNS
from cellpulse.sinks.workspace import materialize

# Numbers that describe a cell's set-up and not its quality.
SETTINGS = ["frequency_band", "dl_earfcn", "local_cell_id"]
QUALITY_KPIS = [c for c in KPI_METRIC_COLUMNS if c not in SETTINGS]
SITE = ["governorate", "enodeb_name"]


def weekly_kpi_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly quality report: for every cell and KPI, how far the last week's median
    moved from that of the four weeks before."""
    return period_shift(enriched_readings(spark, data_dir), "cell_name", QUALITY_KPIS)


WEEKLY_KPI_SHIFT_SQL = f"""
WITH readings AS (
  SELECT *, CASE WHEN regexp_full_match(date_raw, '[0-9][0-9]-[0-9][0-9]-[0-9][0-9][0-9][0-9]')
                 THEN CAST(try_strptime(date_raw, '%m-%d-%Y') AS DATE) END AS on_day
  FROM cell_readings),
long AS (
  UNPIVOT (SELECT cell_name, (SELECT max(on_day) FROM readings) - on_day AS age, {", ".join(QUALITY_KPIS)}
           FROM readings WHERE cell_name IS NOT NULL AND on_day IS NOT NULL)
  ON {", ".join(QUALITY_KPIS)} INTO NAME kpi VALUE v),
stats AS (
  SELECT cell_name, kpi,
         quantile_cont(v, [0.25, 0.5, 0.75]) FILTER (WHERE age BETWEEN 7 AND 34) AS q,
         quantile_cont(v, 0.5) FILTER (WHERE age < 7) AS median_week,
         count(*) FILTER (WHERE age BETWEEN 7 AND 34) AS n_before,
         count(*) FILTER (WHERE age < 7) AS n_week
  FROM long WHERE isfinite(v) GROUP BY ALL)
SELECT cell_name, kpi, q[2] AS median_before, median_week, n_before, n_week,
       CASE WHEN q[3] <> q[1] THEN (median_week - q[2]) / (q[3] - q[1]) END AS shift
FROM stats WHERE n_before > 0 AND n_week > 0
"""


def suspected_faults(suspicious: DataFrame) -> DataFrame:
    """Join suspicious readings of a site on consecutive days into faults.

    Adds ``fault_start``, ``fault_end`` and ``n_cells``, the fault's distinct cells, to
    every row of ``suspicious`` that has a governorate, a site and a day.
    """
    runs = unbroken_runs(suspicious, SITE).withColumnsRenamed({"run_start": "fault_start", "run_end": "fault_end"})
    rows = suspicious.join(runs, [*SITE, "day"])
    cells = rows.groupBy(*SITE, "fault_start").agg(F.count_distinct("cell_name").alias("n_cells"))
    return rows.join(cells, [*SITE, "fault_start"])


def site_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected network faults: days in a row on which a site has readings that both
    anomaly detectors flag. Copies of a reading count once."""
    place = ["row_id", *SITE, "cell_name", "day"]
    rows = enriched_readings(spark, data_dir).where("governorate IS NOT NULL").select(*place, *DETECTOR_FEATURES)
    rows = materialize(rows.dropDuplicates(["row_id"]), "distinct_readings")
    detectors = {"iforest": IsolationForest(), "autoencoder": Autoencoder()}
    flagged = detect_anomalies(rows, ["governorate"], DETECTOR_FEATURES, detectors, contamination=CONTAMINATION)
    flagged = flagged.where("is_anomaly_iforest AND is_anomaly_autoencoder").select("row_id")
    suspicious = materialize(rows.select(*place).join(flagged, "row_id"), "suspicious_readings")
    return suspected_faults(suspicious).select(*place, "fault_start", "fault_end", "n_cells")
