"""Row-level enrichment of KPI records as DataFrame steps.

``enrich_readings`` is the whole transform (fill coordinates, attach a geo point,
parse the day, null out non-finite KPIs). Every step is a narrow projection, so
an enriched scan is one pipelined stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.columns import (
    coordinate_known,
    fill_missing_coordinate,
    finite_or_null,
    iso_day_text,
    parse_day_text,
)
from cellpulse.schema import KPI_METRIC_COLUMNS


def fill_coordinates(df: DataFrame, default: float = 0.0) -> DataFrame:
    """Replace NULL or NaN latitude and longitude with ``default``, each on its own."""
    return df.withColumns(
        {
            "latitude": fill_missing_coordinate("latitude", default),
            "longitude": fill_missing_coordinate("longitude", default),
        }
    )


def with_location(df: DataFrame, default: float = 0.0) -> DataFrame:
    """Add ``has_location`` (both coordinates known before filling), fill the
    coordinates and add ``location`` as a (lat, lon) struct of the filled values."""
    flagged = df.withColumn(
        "has_location", coordinate_known("latitude") & coordinate_known("longitude")
    )
    filled = fill_coordinates(flagged, default)
    return filled.withColumn(
        "location",
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
    )


def parse_day(df: DataFrame, source: str = "date_raw", target: str = "day") -> DataFrame:
    """Add the strict MM-dd-yyyy day as a DATE column (NULL when not a real date)."""
    return df.withColumn(target, parse_day_text(source))


def iso_date(df: DataFrame, day: str = "day", target: str = "date_iso") -> DataFrame:
    """Add the day as ISO-8601 midnight-UTC text, NULL for a NULL day."""
    return df.withColumn(target, iso_day_text(day))


def null_non_finite(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NaN and infinite KPI values become NULL (they would poison averages and
    produce invalid JSON)."""
    cols = [c for c in (columns or KPI_METRIC_COLUMNS) if c in df.columns]
    return df.withColumns({c: finite_or_null(c) for c in cols})


def enrich_readings(df: DataFrame) -> DataFrame:
    """The full transform applied to typed KPI rows.

    Adds ``day`` (DATE), ``has_location`` and ``location``; fills missing
    coordinates with 0.0; turns non-finite KPIs into NULL. All other columns,
    ``date_raw`` included, pass through unchanged.
    """
    return with_location(null_non_finite(parse_day(df)))
