"""Continuous file ingest: KPI files dropped into a landing folder become table rows.

A Structured Streaming query watches the landing folder. Each micro-batch holds
whole files (one row per file); ``foreachBatch`` runs the same payload rules
and enrichment as batch loading, then writes accepted rows to the KPI table
and rejected lines to a rejects table.

Replays are harmless: every batch writes into its own ``batch_id=N`` folder with
``overwrite``, so a batch that is re-run after a failure replaces its own
earlier output instead of adding to it. The checkpoint, not the folder, records
which files were taken, so a restart never reads a file twice. Processed files
can be moved to an archive folder. There is no operator state, so no watermark
is needed: a late file simply adds rows to an older day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellpulse.functions.enrich import enrich_readings
from cellpulse.sinks.table import write_kpi_table
from cellpulse.sources import payloads


def write_batch(files: DataFrame, batch_id: int, table: str, rejects: str) -> None:
    """Parse, enrich and store one micro-batch of files (idempotent per batch id).

    The batch is parsed once and kept for its two writes (accepted rows and
    rejects); if an executor holding it is lost, Spark re-reads the batch's
    files, which the checkpoint still names.
    """
    parsed = payloads.parse_lines(payloads.clean_lines(files, id_col="file_path")).persist()
    try:
        good = parsed.where(F.col("_reject").isNull()).drop("line", "_reject")
        bad = parsed.where(F.col("_reject").isNotNull()).select(
            "file_path", "line_no", "line", F.col("_reject").alias("reason")
        )
        batch = os.path.join(table, f"batch_id={batch_id}")
        write_kpi_table(enrich_readings(good), batch, "overwrite", keep=["file_path", "line_no"])
        bad.write.mode("overwrite").parquet(os.path.join(rejects, f"batch_id={batch_id}"))
    finally:
        parsed.unpersist()


def ingest_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    checkpoint: str,
    archive: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = "*.csv",
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest query. With ``available_now`` it drains the folder and stops.

    A batch can be bounded by its number of files or by their bytes. Every batch has
    a fixed cost, so a bound by size suits a folder of very many small files.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("bound a batch by its files or by their size, not by both")
    reader = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    files = reader.load(landing).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("payload")
    )
    writer = files.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, table, rejects)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """All rows the stream has stored, with their ``batch_id`` and ``day``."""
    return spark.read.option("basePath", table).parquet(table)
