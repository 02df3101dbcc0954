"""CSV payloads as delivered by the file feed: one row per file, the whole text in
a string column.

Splitting, header detection and per-file counts are array expressions on the
file's own row, so they run in the scan's stage with no shuffle; only the final
explode turns a file into one row per line. A payload is never sent through
the driver, and a large file is processed by the task that reads it.

Ingest rules:

* lines split at LF; one CR before an LF (or at the very end) is removed; a
  final LF adds no line; line numbers count physical lines from 1;
* a line holding only white space is blank and dropped;
* the first non-blank line is the header, whatever it holds (so a file without
  a header loses its first data line); it and every identical later line are
  dropped;
* fields bind by position: short lines are padded with NULLs, long ones cut;
  a double field that is not a decimal number, NaN, Inf or -Inf becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.columns import is_bad_number_text, text_to_double
from cellpulse.schema import COLUMN_NAMES, DOUBLE_COLUMNS, kpi_string_schema_ddl

# CSV dialect of the export: comma-separated, double quotes, quotes doubled inside.
# The parser is created per line; a small read buffer (lines are read past it
# as needed) avoids allocating the default one-million-character buffer each time.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "4096"}
# The parser fills this column when a line has too few or too many fields.
MISCOUNTED = "_miscounted"


def _drop_last_char_if(c: Column, ch: str) -> Column:
    return F.when(c.endswith(F.lit(ch)), c.substr(F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def split_payload_lines(files: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_lines`` (the physical lines) and ``_header`` (first non-blank line)."""
    text = F.col(payload)
    body = _drop_last_char_if(text, "\n")
    lines = F.when((text == F.lit("")) | text.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1)
    )
    lines = F.transform(lines, lambda ln: _drop_last_char_if(ln, "\r"))
    with_lines = files.withColumn("_lines", lines)
    header = F.get(F.filter(F.col("_lines"), lambda ln: ~_is_blank(ln)), 0)
    return with_lines.withColumn("_header", header)


def clean_lines(files: DataFrame, id_col: str = "file_id", payload: str = "payload") -> DataFrame:
    """Data lines of each payload: ``(id_col, line_no, line)``.

    Blank lines and header lines are dropped; empty, blank and header-only
    payloads give no rows.
    """
    split = split_payload_lines(files.select(id_col, payload), payload)
    exploded = split.select(
        id_col, "_header", F.posexplode("_lines").alias("_pos", "line")
    )
    kept = exploded.where(~_is_blank(F.col("line")) & (F.col("line") != F.col("_header")))
    return kept.select(id_col, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def batch_stats(files: DataFrame, id_col: str = "file_id", payload: str = "payload") -> DataFrame:
    """Per file: line counts by kind and a status of empty / header_only / rows."""
    split = split_payload_lines(files.select(id_col, payload), payload)
    n_lines = F.size("_lines").cast("bigint")
    n_blank = F.size(F.filter("_lines", _is_blank)).cast("bigint")
    n_header = F.coalesce(
        F.size(F.filter("_lines", lambda ln: ln == F.col("_header"))), F.lit(0)
    ).cast("bigint")
    counted = split.select(
        id_col,
        n_lines.alias("n_lines"),
        n_blank.alias("n_blank"),
        F.when(F.col("_header").isNull(), F.lit(0).cast("bigint")).otherwise(n_header).alias("n_header"),
    ).withColumn("n_data", F.col("n_lines") - F.col("n_blank") - F.col("n_header"))
    status = (
        F.when(F.col("n_lines") == F.col("n_blank"), F.lit("empty"))
        .when(F.col("n_data") == 0, F.lit("header_only"))
        .otherwise(F.lit("rows"))
    )
    return counted.withColumn("status", status)


def parse_lines(lines: DataFrame, line: str = "line", checked: bool = True) -> DataFrame:
    """Parse CSV data lines into the 68 typed KPI columns, keeping other columns.

    If ``checked``, adds ``_reject`` (NULL, 'field_count' or 'bad_number'), so
    one parse serves both loading and rejection.
    """
    # explode(array(x)) yields x once per row and is an optimizer barrier:
    # without it, predicate pushdown and project collapsing would copy the
    # CSV parse into every one of the 68 field references, parsing each line
    # dozens of times.
    schema = f"{kpi_string_schema_ddl()}, `{MISCOUNTED}` string"
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": MISCOUNTED}
    once = F.explode(F.array(F.from_csv(F.col(line), schema, options))).alias("_f")
    parsed = lines.select(*lines.columns, once)
    typed = [
        (text_to_double(F.col(f"_f.`{c}`")) if c in DOUBLE_COLUMNS else F.col(f"_f.`{c}`")).alias(c)
        for c in COLUMN_NAMES
    ]
    keep = [c for c in lines.columns if c not in COLUMN_NAMES]
    if not checked:
        return parsed.select(*keep, *typed)
    texts = F.array(*[F.col(f"_f.`{c}`") for c in DOUBLE_COLUMNS])
    reject = F.when(F.col(f"_f.{MISCOUNTED}").isNotNull(), F.lit("field_count")).when(
        F.exists(texts, is_bad_number_text), F.lit("bad_number")
    )
    # Exploded for the same reason: a filter on it would repeat the number tests.
    parsed = parsed.select(*lines.columns, "_f", F.explode(F.array(reject)).alias("_reject"))
    return parsed.select(*keep, *typed, "_reject")


def parse_payloads(files: DataFrame, id_col: str = "file_id", payload: str = "payload") -> DataFrame:
    """Every data line of every payload as a typed KPI row with its position:
    ``(id_col, line_no, 68 KPI columns)``; bad values are NULL, rows are kept."""
    return parse_lines(clean_lines(files, id_col, payload), checked=False).drop("line")


def split_rejects(files: DataFrame, id_col: str = "file_id", payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Split data lines into accepted typed rows and rejected lines with a reason.

    Returns ``(good, rejects)``: ``good`` as :func:`parse_payloads`, ``rejects``
    as ``(id_col, line_no, line, reason)``. Together they hold every data line.
    """
    parsed = parse_lines(clean_lines(files, id_col, payload))
    good = parsed.where(F.col("_reject").isNull()).drop("line", "_reject")
    rejects = parsed.where(F.col("_reject").isNotNull()).select(
        id_col, "line_no", "line", F.col("_reject").alias("reason")
    )
    return good, rejects
