"""File-feed ingest: payload lines, per-file statistics, rejects, documents and
the quality report.

These plans read ``kpi_files`` (one row per delivered file, the payload as
text) and apply the ingest rules of :mod:`cellpulse.sources.payloads`.
Everything per file stays on the task that reads the file; only the quality
report groups lines back to their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.enrich import enrich_readings
from cellpulse.sinks.ndjson import to_ndjson, write_ndjson
from cellpulse.sinks.table import read_kpi_table, write_kpi_table
from cellpulse.sinks.workspace import materialize, new_output_path
from cellpulse.sources import payloads
from cellpulse.sources.csv_files import file_headers, read_lines, split_kpi_files
from cellpulse.sources.tables import cell_readings, kpi_files


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every dropped file: ``(file_id, line_no, line)``."""
    return payloads.clean_lines(kpi_files(spark, data_dir))


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: physical, blank, header and data line counts, and a status."""
    return payloads.batch_stats(kpi_files(spark, data_dir))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot be loaded cleanly, each with its reason."""
    _, rejects = payloads.split_rejects(kpi_files(spark, data_dir))
    return rejects


def payload_documents(files: DataFrame) -> DataFrame:
    """Every data line of every payload as an index document: ``(file_id, line_no, document)``."""
    rows = enrich_readings(payloads.parse_payloads(files))
    return to_ndjson(rows, ["file_id", "line_no"])


def process_payloads_to_ndjson(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Turn each payload into NDJSON documents, write them, and return them keyed
    by ``(file_id, line_no)``. Parsing and JSON encoding run once: the keyed
    documents are written to the shared folder, and both the NDJSON files and
    the returned frame are read from there."""
    docs = materialize(payload_documents(kpi_files(spark, data_dir)), "payload_documents_keyed", "zstd")
    write_ndjson(docs, output_path or new_output_path(spark, "payload_documents"))
    return docs


def export_index_documents(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Render loaded rows as index documents, write them as NDJSON, and return
    ``(row_id, document)``."""
    docs = to_ndjson(enrich_readings(cell_readings(spark, data_dir)), ["row_id"])
    docs = materialize(docs, "index_documents_keyed", "zstd")
    write_ndjson(docs, output_path or new_output_path(spark, "index_documents"))
    return docs


def quality_report(files: DataFrame) -> DataFrame:
    """Per dropped file: status and data lines, accepted and rejected lines by
    reason, and accepted lines lacking a day or a position.

    One pass over the payloads: every physical line is classified (blank,
    header, data and, for data, its reject reason and enriched day and
    position) and counted per file with one grouped aggregation, whose
    map-side partial counts leave about one small row per file and task.
    Files without any line (empty payloads) come back through the join with
    the file list and count as empty.
    """
    split = payloads.split_payload_lines(files.select("file_id", "payload"))
    lines = split.select("file_id", "_header", F.posexplode("_lines").alias("_pos", "line"))
    blank = ~F.col("line").rlike(r"\S")
    header = ~blank & (F.col("line") == F.col("_header"))
    parsed = enrich_readings(payloads.parse_lines(lines.withColumn("_blank", blank).withColumn("_is_header", header)))
    data = ~F.col("_blank") & ~F.col("_is_header")
    accepted = data & F.col("_reject").isNull()
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_blank")).alias("n_blank"),
        F.count_if(data).alias("n_data"),
        F.count_if(data & (F.col("_reject") == "field_count")).alias("n_field_count"),
        F.count_if(data & (F.col("_reject") == "bad_number")).alias("n_bad_number"),
        F.count_if(accepted & F.col("day").isNull()).alias("n_null_day"),
        F.count_if(accepted & ~F.col("has_location")).alias("n_no_location"),
    )
    meta = files.select("file_id", "file_name", "arrived_at")
    joined = meta.join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = ["n_lines", "n_blank", "n_data", "n_field_count", "n_bad_number", "n_null_day", "n_no_location"]
    out = joined.select("file_id", "file_name", "arrived_at", *[F.coalesce(c, zero).alias(c) for c in counts])
    status = (
        F.when(F.col("n_lines") == F.col("n_blank"), F.lit("empty"))
        .when(F.col("n_data") == 0, F.lit("header_only"))
        .otherwise(F.lit("rows"))
    )
    out = out.withColumn("status", status).withColumn(
        "n_accepted", F.col("n_data") - F.col("n_field_count") - F.col("n_bad_number")
    )
    return out.select(
        "file_id", "file_name", "arrived_at", "status", "n_data", "n_accepted",
        "n_field_count", "n_bad_number", "n_null_day", "n_no_location",
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of every file in ``kpi_files``."""
    return quality_report(kpi_files(spark, data_dir))


def kpi_store_load(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load every accepted payload line into the day-partitioned KPI table and
    report the stored rows per day (``day`` NULL for rows without a valid date).

    The count is read back from the written table, so it reflects what the
    store holds, and a day filter on it prunes folders.
    """
    good, _ = payloads.split_rejects(kpi_files(spark, data_dir))
    path = table_path or new_output_path(spark, "kpi_store")
    write_kpi_table(enrich_readings(good), path)
    stored = read_kpi_table(spark, path)
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))


def load_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load all KPI files under ``folder``, of any size, into the store, and account for each.

    ``<store>/readings`` gets the enriched rows by day, ``<store>/refused`` the unchanged
    lines of files that are not UTF-8 throughout: those are refused whole. One row per
    file: ``file_path``, ``status``, and over its stored rows ``n_rows``, ``n_null_day``,
    ``first_day``, ``last_day`` and ``traffic_gb``. A file without a line has no row."""
    lines = read_lines(spark, folder)
    files = materialize(file_headers(lines), "files")
    rows, refused = split_kpi_files(lines, files)
    write_kpi_table(enrich_readings(rows), f"{store}/readings", keep=["file_path"])
    refused.write.parquet(f"{store}/refused")
    per_file = read_kpi_table(spark, f"{store}/readings").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("day").isNull()).alias("n_null_day"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("total_traffic_gb").alias("traffic_gb"),
    )
    status = F.when(F.col("readable"), "loaded").otherwise("refused").alias("status")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null_day")]
    return files.join(per_file, "file_path", "left").select("file_path", status, *counts, "first_day", "last_day", "traffic_gb")


# Physical lines of every payload, each marked blank or not, and each file's
# header (its first non-blank line), as DuckDB SQL over kpi_files.
_PAYLOAD_LINES_CTE = r"""
WITH f AS (
  SELECT file_id,
         CASE WHEN payload IS NULL OR payload = '' THEN []::VARCHAR[]
              ELSE string_split(CASE WHEN ends_with(payload, chr(10)) THEN left(payload, length(payload) - 1)
                                     ELSE payload END, chr(10))
         END AS raw
  FROM kpi_files),
u AS (SELECT file_id, unnest(raw) AS x, generate_subscripts(raw, 1) AS pos FROM f),
l AS (SELECT file_id, pos, CASE WHEN ends_with(x, chr(13)) THEN left(x, length(x) - 1) ELSE x END AS line FROM u),
c AS (SELECT *, NOT regexp_matches(line, '[^ \t\n\x0B\f\r]') AS blank FROM l),
h AS (SELECT file_id, arg_min(line, pos) FILTER (WHERE NOT blank) AS header FROM c GROUP BY file_id)
"""
BATCH_STATS_SQL = _PAYLOAD_LINES_CTE + """
, s AS (
  SELECT c.file_id, count(*) AS n_lines, count(*) FILTER (WHERE c.blank) AS n_blank,
         count(*) FILTER (WHERE h.header IS NOT NULL AND c.line = h.header) AS n_header
  FROM c JOIN h USING (file_id) GROUP BY c.file_id)
SELECT k.file_id, coalesce(s.n_lines, 0) AS n_lines, coalesce(s.n_blank, 0) AS n_blank,
       coalesce(s.n_header, 0) AS n_header,
       coalesce(s.n_lines, 0) - coalesce(s.n_blank, 0) - coalesce(s.n_header, 0) AS n_data,
       CASE WHEN coalesce(s.n_lines, 0) = coalesce(s.n_blank, 0) THEN 'empty'
            WHEN coalesce(s.n_lines, 0) - coalesce(s.n_blank, 0) - coalesce(s.n_header, 0) = 0 THEN 'header_only'
            ELSE 'rows' END AS status
FROM kpi_files k LEFT JOIN s USING (file_id)
"""
CLEAN_LINES_SQL = _PAYLOAD_LINES_CTE + """
SELECT c.file_id, CAST(c.pos AS INTEGER) AS line_no, c.line
FROM c JOIN h USING (file_id)
WHERE NOT c.blank AND c.line <> h.header
"""
