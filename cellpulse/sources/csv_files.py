"""KPI CSV export files read from a folder, with the payload ingest rules.

Each file is read whole (``wholetext``), which keeps a file's header detection
on one task, exactly as for a delivered payload; export files are
small (a governorate-day each), and files are spread over tasks. The file path
becomes the batch key, so the payload pipeline (:mod:`cellpulse.sources.payloads`)
applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.sources import payloads


def read_kpi_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """One row per CSV file under ``path``: ``(file_path, payload)``."""
    raw = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("payload"))


def read_kpi_csv(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Typed KPI rows of every CSV file under ``path``: ``(file_path, line_no, 68 columns)``.

    Blank lines and header lines (the first non-blank line of each file and its
    copies) are dropped; short rows are padded, long rows cut, bad numbers NULL.
    """
    return payloads.parse_payloads(read_kpi_files(spark, path, pattern), id_col="file_path")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``(file_path, place, line)``.

    Large files are read in many parts. ``place`` orders the lines of a file. Bytes that
    are no UTF-8 stay as they are, so that ``is_valid_utf8`` can tell."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line"))
    return lines.select(F.col("_metadata.file_path").alias("file_path"), place.alias("place"), F.col("value").alias("line"))


def _without_return(line: str):
    c = F.col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file of :func:`read_lines`: ``header``, its first line that is not
    blank, and ``readable``, whether the whole file is UTF-8."""
    visible = F.when(F.col("line").rlike(r"\S"), F.struct("place", "line"))
    return lines.groupBy("file_path").agg(
        F.min(visible).alias("first"), F.every(F.is_valid_utf8("line")).alias("readable")
    ).select("file_path", F.col("first.line").alias("header"), "readable")


def split_kpi_files(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the readable files (``file_path, 68 columns``), by the rules of
    :mod:`cellpulse.sources.payloads`, and the unchanged lines of all others."""
    known = lines.join(files, "file_path")
    data = known.where(F.col("readable") & F.col("line").rlike(r"\S") & (_without_return("line") != _without_return("header")))
    refused = known.where(~F.col("readable")).select("file_path", "place", F.col("line").cast("binary").alias("line"))
    data = data.select("file_path", _without_return("line").alias("line"))
    return payloads.parse_lines(data, checked=False).drop("line"), refused
