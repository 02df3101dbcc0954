"""Readers of the text tables. Paths go through Spark, so any store works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of some documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors: ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
