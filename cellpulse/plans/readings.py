"""Per-row views of the loaded KPI readings: the transform's steps one by one,
the dashboard filters and the map layers.

All of these are narrow projections and filters over one scan of
``cell_readings``; the scale and band statistics add one aggregate row that is
broadcast back, and the tile summary one grouped aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions import enrich as E
from cellpulse.functions.geo import tile_x, tile_y, within_bounds
from cellpulse.operators.mapping import geo_bounds as bounds_of
from cellpulse.operators.mapping import load_scale, percentile_bands
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.operators.ranking import latest_per_key
from cellpulse.plans.common import (
    BAND_PERCENTILES,
    SAVED_TIME_START,
    SAVED_VIEWPORT,
    SAVED_ZOOM,
    enriched_readings,
    saved_time_range,
    time_range,
)
from cellpulse.plans.sql import ENRICHED_READINGS_CTE
from cellpulse.sources.tables import cell_readings

TOOLTIP_FIELDS = ["day", "cell_name", "enodeb_name", "dl_user_thrput", "prb_load_dl", "prb_load_ul"]


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates with NULL or NaN replaced by 0.0, each on its own."""
    df = cell_readings(spark, data_dir).select("row_id", "latitude", "longitude")
    return E.fill_coordinates(df)


def with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo point of each row and whether its real position is known."""
    df = cell_readings(spark, data_dir).select("row_id", "latitude", "longitude")
    return E.with_location(df).select("row_id", "has_location", "location")


def parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict MM-dd-yyyy day of each row (NULL when not a real date)."""
    df = cell_readings(spark, data_dir).select("row_id", "date_raw")
    return E.parse_day(df)


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed day as the index's ISO-8601 midnight-UTC text."""
    df = E.parse_day(cell_readings(spark, data_dir).select("row_id", "date_raw"))
    return E.iso_date(df).select("row_id", "day", "date_iso")


def time_range_filter(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str = SAVED_TIME_START,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """Rows whose day at midnight UTC lies in ``[start, end]``; ``end`` defaults to now."""
    df = E.parse_day(cell_readings(spark, data_dir).select("row_id", "date_raw", "cell_name"))
    return time_range(df, start, end).select("row_id", "day", "cell_name")


def within_viewport(
    spark: SparkSession,
    data_dir: str,
    bounds: tuple[float, float, float, float] = SAVED_VIEWPORT,
) -> DataFrame:
    """Rows whose filled position lies in the viewport ``(west, south, east, north)``."""
    df = E.with_location(cell_readings(spark, data_dir).select("row_id", "latitude", "longitude"))
    return df.where(within_bounds("latitude", "longitude", *bounds)).select(
        "row_id", "latitude", "longitude", "has_location"
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point layer: one point per row with its tooltip fields."""
    df = enriched_readings(spark, data_dir)
    return df.select("row_id", "latitude", "longitude", "has_location", *TOOLTIP_FIELDS)


def tile_keys(spark: SparkSession, data_dir: str, zoom: int = SAVED_ZOOM) -> DataFrame:
    """The Web Mercator tile of each row's filled position at ``zoom``."""
    df = E.fill_coordinates(cell_readings(spark, data_dir).select("row_id", "latitude", "longitude"))
    return df.select(
        "row_id",
        F.lit(zoom).cast("int").alias("zoom"),
        tile_x("longitude", zoom).alias("tile_x"),
        tile_y("latitude", zoom).alias("tile_y"),
    )


def load_color_scale(spark: SparkSession, data_dir: str, sigma: float = 5.0) -> DataFrame:
    """Downlink load scaled onto the colour ramp [0, 1], range capped at mean ± sigma·s."""
    df = enriched_readings(spark, data_dir).select("row_id", "prb_load_dl")
    return load_scale(df, "prb_load_dl", sigma).select("row_id", "prb_load_dl", "score")


def load_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downlink load banded by the exact 50/75/90/95/99th percentiles of all loads."""
    df = enriched_readings(spark, data_dir).select("row_id", "prb_load_dl")
    return percentile_bands(df, "prb_load_dl", BAND_PERCENTILES).select("row_id", "prb_load_dl", "band")


def cell_load_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downlink load banded by the exact 50/75/90/95/99th percentiles of the row's own
    cell, which tells a cell's busy days from a cell that is always busy."""
    df = enriched_readings(spark, data_dir).where("cell_name IS NOT NULL").select("row_id", "cell_name", "prb_load_dl")
    banded = percentile_bands(df, "prb_load_dl", BAND_PERCENTILES, keys=["cell_name"])
    return banded.select("row_id", "cell_name", "prb_load_dl", "band")


def geo_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and count of all located points."""
    return bounds_of(enriched_readings(spark, data_dir))


def geo_bounds_by_governorate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and count of located points per governorate."""
    df = enriched_readings(spark, data_dir).where(F.col("governorate").isNotNull())
    return bounds_of(df, ["governorate"])


def latest_reading_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's newest reading (latest day, then greatest row_id)."""
    df = enriched_readings(spark, data_dir)
    order = [F.col("day").isNotNull(), F.col("day"), F.col("row_id")]
    return latest_per_key(df, "cell_name", order, ["row_id", "day", "prb_load_dl", "avg_users"]).select(
        "cell_name", "row_id", "day", "prb_load_dl", "avg_users"
    )


def dashboard_load_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved load map: points in the time range and viewport with their
    colour score (scaled over the whole time range, before the viewport) and
    zoom-8 tiles."""
    in_time = saved_time_range(enriched_readings(spark, data_dir)).select(
        "row_id", "latitude", "longitude", *TOOLTIP_FIELDS
    )
    scored = load_scale(in_time, "prb_load_dl")
    shown = scored.where(within_bounds("latitude", "longitude", *SAVED_VIEWPORT))
    return shown.select(
        "row_id", "day", "cell_name", "enodeb_name", "dl_user_thrput", "prb_load_dl", "prb_load_ul",
        "latitude", "longitude", "score",
        tile_x("longitude", SAVED_ZOOM).alias("tile_x"),
        tile_y("latitude", SAVED_ZOOM).alias("tile_y"),
    )


def viewport_tile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zoom-8 tile in the saved viewport: points, median and maximum load."""
    df = enriched_readings(spark, data_dir).where(within_bounds("latitude", "longitude", *SAVED_VIEWPORT))
    tiles = df.select(
        tile_x("longitude", SAVED_ZOOM).alias("tile_x"),
        tile_y("latitude", SAVED_ZOOM).alias("tile_y"),
        "prb_load_dl",
    )
    # The maximum is the percentile at 1.0, so one percentile pass gives both.
    q = exact_percentiles(tiles, ["tile_x", "tile_y"], "prb_load_dl", [0.5, 1.0])
    return q.groupBy("tile_x", "tile_y").agg(
        F.first("n_rows").alias("n_rows"),
        F.max(F.when(F.col("p") == 0.5, F.col("percentile"))).alias("median_prb_load_dl"),
        F.max(F.when(F.col("p") == 1.0, F.col("percentile"))).alias("max_prb_load_dl"),
    )


_WITH = "WITH " + ENRICHED_READINGS_CTE

FILL_COORDINATES_SQL = _WITH + "SELECT row_id, latitude, longitude FROM enriched"
WITH_LOCATION_SQL = _WITH + "SELECT row_id, has_location, {'lat': latitude, 'lon': longitude} AS location FROM enriched"
PARSE_DAY_SQL = _WITH + "SELECT row_id, date_raw, day FROM enriched"
ISO_DATE_SQL = _WITH + "SELECT row_id, day, strftime(day, '%Y-%m-%dT00:00:00.000Z') AS date_iso FROM enriched"
TIME_RANGE_FILTER_SQL = _WITH + "SELECT row_id, day, cell_name FROM enriched WHERE day >= DATE '2024-05-05'"
_IN_VIEW = "latitude BETWEEN 35.46067 AND 38.82259 AND longitude BETWEEN 8.4375 AND 12.65625"
WITHIN_VIEWPORT_SQL = _WITH + f"SELECT row_id, latitude, longitude, has_location FROM enriched WHERE {_IN_VIEW}"
MAP_POINTS_SQL = _WITH + (
    "SELECT row_id, latitude, longitude, has_location, day, cell_name, enodeb_name, "
    "dl_user_thrput, prb_load_dl, prb_load_ul FROM enriched"
)
_TILE_X = "CAST(least(greatest(floor((longitude + 180) / 360 * 256), 0), 255) AS INTEGER)"
_TILE_Y = (
    "CAST(least(greatest(floor((1 - asinh(tan(radians(least(greatest(latitude, -85.05112878), 85.05112878))))"
    " / pi()) / 2 * 256), 0), 255) AS INTEGER)"
)
TILE_KEYS_SQL = _WITH + f"SELECT row_id, 8 AS zoom, {_TILE_X} AS tile_x, {_TILE_Y} AS tile_y FROM enriched"
_SCALE = """
, s AS (SELECT greatest(min(prb_load_dl), avg(prb_load_dl) - 5 * stddev_pop(prb_load_dl)) AS lo,
               least(max(prb_load_dl), avg(prb_load_dl) + 5 * stddev_pop(prb_load_dl)) AS hi
        FROM {src})
"""
_SCORE = "CASE WHEN prb_load_dl IS NOT NULL AND hi > lo THEN (least(greatest(prb_load_dl, lo), hi) - lo) / (hi - lo) END"
LOAD_COLOR_SCALE_SQL = _WITH + _SCALE.format(src="enriched") + f"SELECT row_id, prb_load_dl, {_SCORE} AS score FROM enriched, s"
LOAD_PERCENTILE_BANDS_SQL = _WITH + """
, c AS (SELECT quantile_cont(prb_load_dl, 0.5) AS c1, quantile_cont(prb_load_dl, 0.75) AS c2,
               quantile_cont(prb_load_dl, 0.9) AS c3, quantile_cont(prb_load_dl, 0.95) AS c4,
               quantile_cont(prb_load_dl, 0.99) AS c5 FROM enriched)
SELECT row_id, prb_load_dl,
       CASE WHEN prb_load_dl IS NOT NULL THEN CAST((c1 <= prb_load_dl)::INT + (c2 <= prb_load_dl)::INT
            + (c3 <= prb_load_dl)::INT + (c4 <= prb_load_dl)::INT + (c5 <= prb_load_dl)::INT AS INTEGER) END AS band
FROM enriched, c
"""
CELL_LOAD_PERCENTILE_BANDS_SQL = _WITH + """
, c AS (SELECT cell_name, quantile_cont(prb_load_dl, [0.5, 0.75, 0.9, 0.95, 0.99]) AS cuts
        FROM enriched WHERE cell_name IS NOT NULL GROUP BY 1)
SELECT row_id, cell_name, prb_load_dl,
       CASE WHEN prb_load_dl IS NOT NULL THEN CAST(len(list_filter(cuts, lambda x: x <= prb_load_dl)) AS INTEGER) END AS band
FROM enriched JOIN c USING (cell_name)
"""
_BOUNDS = (
    "min(latitude) FILTER (WHERE has_location) AS min_lat, max(latitude) FILTER (WHERE has_location) AS max_lat, "
    "min(longitude) FILTER (WHERE has_location) AS min_lon, max(longitude) FILTER (WHERE has_location) AS max_lon, "
    "count(*) FILTER (WHERE has_location) AS n_points"
)
GEO_BOUNDS_SQL = _WITH + f"SELECT {_BOUNDS} FROM enriched"
GEO_BOUNDS_BY_GOVERNORATE_SQL = _WITH + f"SELECT governorate, {_BOUNDS} FROM enriched WHERE governorate IS NOT NULL GROUP BY governorate"
LATEST_READING_PER_CELL_SQL = _WITH + """
SELECT cell_name, row_id, day, prb_load_dl, avg_users FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_name ORDER BY day DESC NULLS LAST, row_id DESC) AS rn
  FROM enriched WHERE cell_name IS NOT NULL) WHERE rn = 1
"""
DASHBOARD_LOAD_MAP_SQL = _WITH + """
, t AS (SELECT * FROM enriched WHERE day >= DATE '2024-05-05')
""" + _SCALE.format(src="t") + f"""
SELECT row_id, day, cell_name, enodeb_name, dl_user_thrput, prb_load_dl, prb_load_ul, latitude, longitude,
       {_SCORE} AS score, {_TILE_X} AS tile_x, {_TILE_Y} AS tile_y
FROM t, s WHERE {_IN_VIEW}
"""
VIEWPORT_TILE_SUMMARY_SQL = _WITH + f"""
SELECT {_TILE_X} AS tile_x, {_TILE_Y} AS tile_y, count(*) AS n_rows,
       median(prb_load_dl) AS median_prb_load_dl, max(prb_load_dl) AS max_prb_load_dl
FROM enriched WHERE {_IN_VIEW} GROUP BY 1, 2
"""
