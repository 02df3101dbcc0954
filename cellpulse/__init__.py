"""cellpulse: LTE cell KPI analytics as composable Spark DataFrame jobs.

Ingest raw KPI CSV drops, enrich and store them, rank cells by load, build map
layers and KPI trends, and run per-region forecasting, anomaly detection and
model comparison, all as distributed Spark jobs.
"""

__version__ = "0.1.0"
