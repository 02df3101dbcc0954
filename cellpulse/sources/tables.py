"""Readers for the stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet carries its schema, so nothing is inferred; filters and column
    selections applied later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(table_path(data_dir, name))


def cell_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_readings")


def kpi_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_files")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")
