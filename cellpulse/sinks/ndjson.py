"""Index documents: one JSON object per KPI row, source names restored.

A document holds the 68 source columns in file order under their original
header names, then ``location`` as ``{"lat": .., "lon": ..}``. ``Date`` is the
ISO-8601 midnight-UTC text of the parsed day; every NULL is written as
``null`` (never omitted); non-finite numbers, which JSON cannot carry, are
written as ``null`` too. The JSON is produced by ``to_json`` inside the scan
stage, and files are written by the executors; nothing passes the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.columns import finite_or_null, iso_day_text
from cellpulse.schema import KPI_COLUMNS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def index_document(day: str = "day") -> Column:
    """The document of an enriched row as a JSON string column."""
    fields = []
    for source, name, kind in KPI_COLUMNS:
        if name == "date_raw":
            value = iso_day_text(day)
        elif kind == "d":
            value = finite_or_null(name)
        else:
            value = F.col(name)
        fields.append(value.alias(source))
    location = F.struct(
        finite_or_null("latitude").alias("lat"), finite_or_null("longitude").alias("lon")
    ).alias("location")
    return F.to_json(F.struct(*fields, location), JSON_OPTIONS)


def to_ndjson(df: DataFrame, keep: list[str], day: str = "day") -> DataFrame:
    """``keep`` columns plus ``document`` for every enriched row."""
    return df.select(*keep, index_document(day).alias("document"))


def write_ndjson(
    docs: DataFrame, path: str, document: str = "document", mode: str = "errorifexists", compression: str = "gzip"
) -> str:
    """Write the documents as NDJSON text files (one object per line) under ``path``.

    Every line repeats all field names, so compressed files take about a tenth of the
    room. Spark reads them as they are; ``compression="none"`` writes plain text.
    """
    docs.select(document).write.mode(mode).text(path, compression=compression)
    return path
