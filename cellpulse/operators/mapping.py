"""Map-layer operators: colour scaling, percentile bands and bounding boxes.

Each needs one statistic over the whole input (or per key) and then a per-row
expression. The statistic is a single aggregate row (or one row per key), so
attaching it is a broadcast of a size fixed by the number of keys, never by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.geo import tile_x, tile_y, within_bounds
from cellpulse.operators.joins import null_safe_join
from cellpulse.operators.quantiles import exact_percentiles


def scale_range(df: DataFrame, metric: str, sigma: float = 5.0, weight: str | None = None) -> DataFrame:
    """One row ``(_lo, _hi)``: the colour range of ``metric``, from
    ``max(min, mean - sigma*s)`` to ``min(max, mean + sigma*s)`` with ``s`` the
    population standard deviation of the non-null values. With ``weight``, each row
    stands for so many."""
    m = F.col(metric)
    if weight is None:
        mean, deviation = F.avg(m), F.stddev_pop(m)
    else:
        n = F.when(m.isNotNull(), F.col(weight))
        mean = F.sum(m * n) / F.sum(n)
        deviation = F.sqrt(F.greatest(F.sum(m * m * n) / F.sum(n) - mean * mean, F.lit(0.0)))
    stats = df.agg(F.min(m).alias("_min"), F.max(m).alias("_max"), mean.alias("_mean"), deviation.alias("_sd"))
    return stats.select(
        F.greatest(F.col("_min"), F.col("_mean") - F.lit(sigma) * F.col("_sd")).alias("_lo"),
        F.least(F.col("_max"), F.col("_mean") + F.lit(sigma) * F.col("_sd")).alias("_hi"),
    )


def with_score(df: DataFrame, limits: DataFrame, metric: str, alias: str = "score") -> DataFrame:
    """Add where ``metric`` lies in the range of :func:`scale_range`, from 0 to 1."""
    m, lo, hi = F.col(metric), F.col("_lo"), F.col("_hi")
    clamped = F.when(m < lo, lo).when(m > hi, hi).otherwise(m)
    score = F.when(m.isNotNull() & (hi > lo), (clamped - lo) / (hi - lo))
    return df.crossJoin(F.broadcast(limits)).withColumn(alias, score).drop("_lo", "_hi")


def load_scale(df: DataFrame, metric: str, sigma: float = 5.0, alias: str = "score") -> DataFrame:
    """Scale ``metric`` linearly onto [0, 1] for a colour ramp.

    Values outside the range of :func:`scale_range` are clamped into it. NULL
    values score NULL, and every row scores NULL when the range is empty.
    """
    return with_score(df, scale_range(df, metric, sigma), metric, alias)


def percentile_bands(
    df: DataFrame,
    metric: str,
    probs: Sequence[float],
    alias: str = "band",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Band each row by how many exact percentile cut points are at or below it.

    The cut points are interpolated percentiles of all non-null values of the
    row's group (without ``keys``, of the whole input), computed skew-safe; the
    band runs from 0 to ``len(probs)`` and is NULL for a NULL value.
    """
    cuts = exact_percentiles(df, keys, metric, probs).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("p", "percentile"))).alias("_cuts")
    ).select(*keys, F.transform("_cuts", lambda s: s["percentile"]).alias("_cuts"))
    joined = null_safe_join(df, cuts, keys)
    m = F.col(metric)
    band = F.when(m.isNotNull(), F.size(F.filter("_cuts", lambda c: c <= m)))
    return joined.withColumn(alias, band.cast("int")).drop("_cuts")


def geo_bounds(df: DataFrame, keys: Sequence[str] = (), lat: str = "latitude", lon: str = "longitude", flag: str = "has_location") -> DataFrame:
    """Bounding box of the rows whose position is known, overall or per key.

    Filled placeholder coordinates (``flag`` false) never widen the box; a group
    without located rows has NULL bounds and ``n_points`` 0.
    """
    known = F.col(flag)
    aggs = [
        F.min(F.when(known, F.col(lat))).alias("min_lat"),
        F.max(F.when(known, F.col(lat))).alias("max_lat"),
        F.min(F.when(known, F.col(lon))).alias("min_lon"),
        F.max(F.when(known, F.col(lon))).alias("max_lon"),
        F.count_if(known).alias("n_points"),
    ]
    return df.groupBy(*keys).agg(*aggs)


def with_tile(df: DataFrame, zoom: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``zoom``, ``tile_x`` and ``tile_y``: the Web Mercator tile of each point."""
    return df.withColumns(
        {"zoom": F.lit(zoom).cast("int"), "tile_x": tile_x(lon, zoom), "tile_y": tile_y(lat, zoom)}
    )


def within_viewport(
    df: DataFrame, west: float, south: float, east: float, north: float, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Keep points inside the box (edges included; ``west > east`` crosses the antimeridian)."""
    return df.where(within_bounds(lat, lon, west, south, east, north))


def map_points(
    df: DataFrame,
    fields: Sequence[str],
    where=None,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """A point layer: position plus ``fields`` for every row passing ``where``
    (a Column or SQL text; ``None`` keeps every row)."""
    if where is not None:
        df = df.where(where)
    return df.select(lat, lon, *fields)
