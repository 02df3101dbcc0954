"""Geographic column expressions: viewport tests and Web Mercator tile keys."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator is defined up to this latitude; points beyond are clamped to it.
MAX_MERCATOR_LAT = 85.05112878


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def within_bounds(lat: Column | str, lon: Column | str, west: float, south: float, east: float, north: float) -> Column:
    """True when the point lies in the box, edges included.

    When ``west > east`` the box crosses the antimeridian, so the longitude must
    be at or east of ``west`` or at or west of ``east``.
    """
    lat, lon = _c(lat), _c(lon)
    in_lat = lat.between(F.lit(south), F.lit(north))
    if west <= east:
        in_lon = lon.between(F.lit(west), F.lit(east))
    else:
        in_lon = (lon >= F.lit(west)) | (lon <= F.lit(east))
    return in_lat & in_lon


def _clamp(c: Column, lo: Column, hi: Column) -> Column:
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def tile_x(lon: Column | str, zoom: int) -> Column:
    """Web Mercator tile column of a longitude at ``zoom``, clamped to the grid."""
    n = float(2**zoom)
    raw = F.floor((_c(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(n))
    return _clamp(raw, F.lit(0), F.lit(int(n) - 1)).cast("int")


def tile_y(lat: Column | str, zoom: int) -> Column:
    """Web Mercator tile row of a latitude at ``zoom`` (latitude clamped first)."""
    n = float(2**zoom)
    lat_c = _clamp(_c(lat), F.lit(-MAX_MERCATOR_LAT), F.lit(MAX_MERCATOR_LAT))
    merc = F.asinh(F.tan(F.radians(lat_c)))
    raw = F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * F.lit(n))
    return _clamp(raw, F.lit(0), F.lit(int(n) - 1)).cast("int")
