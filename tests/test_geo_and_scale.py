"""Map operators on hand-made points: tiles, viewport, colour scale, bands, bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.columns import first_included_day, last_included_day, parse_instant
from cellpulse.functions.geo import tile_x, tile_y, within_bounds
from cellpulse.operators.mapping import geo_bounds, load_scale, percentile_bands


def test_tiles_at_zoom_8(spark):
    df = spark.createDataFrame([(36.71881, 10.13781), (0.0, 0.0), (89.9, 180.0), (-89.9, -180.0)], "lat double, lon double")
    got = [(r.x, r.y) for r in df.select(tile_x("lon", 8).alias("x"), tile_y("lat", 8).alias("y")).collect()]
    assert got == [(135, 99), (128, 128), (255, 0), (0, 255)]


def test_viewport_and_antimeridian(spark):
    df = spark.createDataFrame([(36.7, 10.1), (0.0, 0.0), (10.0, 179.0), (10.0, -179.0), (10.0, 0.0)], "lat double, lon double")
    saved = df.where(within_bounds("lat", "lon", 8.4375, 35.46067, 12.65625, 38.82259)).count()
    assert saved == 1
    crossing = [r.lon for r in df.where(within_bounds("lat", "lon", 170.0, -20.0, -170.0, 20.0)).collect()]
    assert sorted(crossing) == [-179.0, 179.0]


def test_colour_scale_caps_range(spark):
    rows = [(i, 0.0) for i in range(99)] + [(99, 100.0), (100, None)]
    df = spark.createDataFrame(rows, "row_id long, prb_load_dl double")
    got = {r.row_id: r.score for r in load_scale(df, "prb_load_dl").collect()}
    assert got[0] == 0.0 and got[99] == 1.0 and got[100] is None


def test_colour_scale_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "row_id long, prb_load_dl double")
    assert [r.score for r in load_scale(df, "prb_load_dl").collect()] == [None, None]


def test_percentile_bands(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)] + [(None,)], "prb_load_dl double")
    got = sorted((r.prb_load_dl, r.band) for r in percentile_bands(df, "prb_load_dl", [0.5, 0.75, 0.9, 0.95, 0.99]).collect() if r.prb_load_dl)
    bands = dict(got)
    assert bands[1.0] == 0 and bands[51.0] == 1 and bands[100.0] == 5 and bands[99.0] == 4


def test_bounds_ignore_unlocated_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, True), (0.0, 0.0, False), (3.0, 4.0, True)], "latitude double, longitude double, has_location boolean")
    r = geo_bounds(df).collect()[0]
    assert (r.min_lat, r.max_lat, r.min_lon, r.max_lon, r.n_points) == (1.0, 3.0, 2.0, 4.0, 2)
    empty = geo_bounds(df.where(F.lit(False))).collect()[0]
    assert empty.n_points == 0 and empty.min_lat is None


def test_time_range_bounds():
    start = parse_instant("2024-05-04T17:41:50.689Z")
    assert first_included_day(start) == dt.date(2024, 5, 5)
    assert first_included_day(parse_instant("2024-05-04T00:00:00Z")) == dt.date(2024, 5, 4)
    assert last_included_day(parse_instant("2024-05-04T17:00:00+05:00")) == dt.date(2024, 5, 4)


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_iso_day_does_not_follow_session_time_zone(spark, tz):
    from cellpulse.functions.columns import iso_day_text, parse_day_text

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([("03-07-2024",), ("3-7-2024",), ("02-30-2024",), ("03-07-2024 10:00",), (" 03-07-2024",)], "d string")
        got = [r.iso for r in df.select(iso_day_text(parse_day_text("d")).alias("iso")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-07T00:00:00.000Z", None, None, None, None]


def test_trend_fill_and_top_hits(spark):
    from cellpulse.operators.ranking import top_hits
    from cellpulse.operators.trends import kpi_trend

    rows = [("g", dt.date(2024, 1, 1), 1.0), ("g", dt.date(2024, 1, 3), 3.0), ("g", dt.date(2024, 1, 3), 5.0), (None, dt.date(2024, 1, 2), 9.0)]
    df = spark.createDataFrame(rows, "governorate string, day date, v double")
    got = sorted(tuple(r) for r in kpi_trend(df, ["governorate"], "v", agg="max", fill=True).collect())
    assert got == [("g", dt.date(2024, 1, 1), 1.0, 1), ("g", dt.date(2024, 1, 2), None, 0), ("g", dt.date(2024, 1, 3), 5.0, 2)]
    top2 = top_hits(df, "governorate", [F.col("v")], n=2).collect()
    assert sorted(r.v for r in top2) == [3.0, 5.0]
    top1 = top_hits(df, "governorate", [F.col("v")], n=1).collect()
    assert [r.v for r in top1] == [5.0]


def test_time_range_with_explicit_instants(spark):
    from cellpulse.plans import readings
    from cellpulse.plans.sql import ENRICHED_READINGS_CTE
    from conftest import assert_same_rows, scale_dir

    d = scale_dir("odd")
    # start exactly at a UTC midnight (included); end at 01:00 on 1 April in UTC+02:00, i.e. 23:00 UTC on 31 March
    got = readings.time_range_filter(spark, d, start="2024-03-01T00:00:00Z", end="2024-04-01T01:00:00+02:00")
    sql = "WITH " + ENRICHED_READINGS_CTE + (
        "SELECT row_id, day, cell_name FROM enriched WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"
    )
    assert_same_rows(got, d, sql)
