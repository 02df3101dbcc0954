"""Shared inputs of the query plans: enriched readings and the saved dashboard view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.columns import first_included_day, last_included_day, parse_instant
from cellpulse.functions.enrich import enrich_readings
from cellpulse.sources.tables import cell_readings

# The dashboard's saved view: its time range starts at this instant and runs to "now".
SAVED_TIME_START = "2024-05-04T17:41:50.689Z"
# The saved map viewport in degrees: west, south, east, north.
SAVED_VIEWPORT = (8.4375, 35.46067, 12.65625, 38.82259)
# Zoom level of the saved map view.
SAVED_ZOOM = 8
# Cut points of the map's percentile bands.
BAND_PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.99)
# The forecast horizon and holdout length in days.
HORIZON_DAYS = 14


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cell_readings`` with the full enrichment applied (day, location, finite KPIs)."""
    return enrich_readings(cell_readings(spark, data_dir))


def time_range(df: DataFrame, start: dt.datetime | str, end: dt.datetime | str | None = None, day: str = "day") -> DataFrame:
    """Keep rows whose ``day`` at midnight UTC lies in ``[start, end]`` (inclusive).

    ``end=None`` means now. The instants are turned into the first and last
    qualifying dates on the driver, so the predicate is a plain date range:
    it prunes ``day`` partitions of a stored table and never passes a NULL day.
    """
    start_t = parse_instant(start) if isinstance(start, str) else start
    if end is None:
        end_t = dt.datetime.now(dt.timezone.utc)
    else:
        end_t = parse_instant(end) if isinstance(end, str) else end
    first, last = first_included_day(start_t), last_included_day(end_t)
    return df.where(F.col(day).between(F.lit(first), F.lit(last)))


def saved_time_range(df: DataFrame, day: str = "day") -> DataFrame:
    """The dashboard's saved time filter: from the saved start to now."""
    return time_range(df, SAVED_TIME_START, None, day)
