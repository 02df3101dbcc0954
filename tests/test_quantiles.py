"""Exact percentiles and top-N buckets against brute force on rows the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.operators.quantiles import SMALL_GROUP, approx_percentiles, exact_percentiles
from cellpulse.operators.ranking import latest_per_key, top_terms


def _brute(values, p):
    vals = np.sort(np.array([v for v in values if v is not None], dtype=float))
    if len(vals) == 0:
        return None
    pos = p * (len(vals) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


def test_exact_percentiles_with_a_hot_key(spark):
    rng = np.random.default_rng(7)
    rows = []
    # one key far above the bracket threshold, with heavy ties and a long tail
    hot = np.concatenate([rng.normal(50, 10, SMALL_GROUP * 2), np.full(5000, 42.0), rng.exponential(1e4, 200)])
    rows += [("hot", float(v)) for v in hot]
    rows += [("small", float(v)) for v in rng.integers(0, 5, 101)]
    rows += [("nulls", None), ("nulls", None)]
    rows += [("one", 3.5)]
    rows += [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {(r.k, r.p): (r.percentile, r.n_values, r.n_rows) for r in exact_percentiles(df, ["k"], "v", probs).collect()}
    for key in ["hot", "small", "nulls", "one", None]:
        values = [v for k, v in rows if k == key]
        for p in probs:
            want = _brute(values, p)
            val, n_values, n_rows = got[(key, p)]
            assert n_rows == len(values)
            assert n_values == sum(v is not None for v in values)
            if want is None:
                assert val is None
            else:
                assert val == pytest.approx(want, rel=1e-12, abs=1e-12), (key, p)


def test_whole_frame_is_one_group(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(0, 1, SMALL_GROUP + 5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r.p: r.percentile for r in exact_percentiles(df, [], "v", [0.5, 0.95]).collect()}
    assert got[0.5] == pytest.approx(_brute(list(vals), 0.5), rel=1e-12)
    assert got[0.95] == pytest.approx(_brute(list(vals), 0.95), rel=1e-12)


def test_approx_percentiles_rank_error(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_percentiles(df, [], "v", [0.5]).collect()[0]
    assert abs(r.percentile - 4999.5) <= 0.01 * len(vals)


def test_top_terms_other_is_median_of_raw_rows(spark):
    rows = [("A", 90.0), ("A", 80.0), ("B", 70.0), ("B", 70.0), ("B", 100.0), ("C", 70.0),
            ("D", 10.0), ("D", 20.0), ("D", 30.0), ("E", None), (None, 99.0)]
    df = spark.createDataFrame(rows, "cell_name string, prb_load_dl double")
    out = {(r.bucket, r.is_other): (r.m, r.n_rows) for r in top_terms(df, "cell_name", "prb_load_dl", 2, alias="m").collect()}
    assert out == {("A", False): (85.0, 2), ("B", False): (70.0, 3), ("Other", True): (25.0, 5)}


def test_top_terms_other_omitted_when_empty_and_named_other_kept_apart(spark):
    rows = [("Other", 5.0), ("x", 1.0)]
    df = spark.createDataFrame(rows, "cell_name string, prb_load_dl double")
    out = sorted((r.bucket, r.is_other) for r in top_terms(df, "cell_name", "prb_load_dl", 5).collect())
    assert out == [("Other", False), ("x", False)]


def test_latest_per_key_prefers_dated_rows_then_row_id(spark):
    import datetime as dt

    rows = [("c", 1, dt.date(2024, 1, 2)), ("c", 2, None), ("c", 3, dt.date(2024, 1, 2)), ("d", 4, None), ("d", 5, None)]
    df = spark.createDataFrame(rows, "cell_name string, row_id long, day date")
    order = [F.col("day").isNotNull(), F.col("day"), F.col("row_id")]
    got = {r.cell_name: r.row_id for r in latest_per_key(df, "cell_name", order, ["row_id"]).collect()}
    assert got == {"c": 3, "d": 5}


def test_shuffled_bracket_join_gives_the_same_percentiles(spark):
    import cellpulse.operators.quantiles as q

    rng = np.random.default_rng(12)
    rows = [("hot", float(v)) for v in rng.normal(0, 1, SMALL_GROUP + 3000)]
    rows += [(f"k{i % 40}", float(v)) for i, v in enumerate(rng.integers(0, 50, 2000))]
    rows += [(None, 1.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    broadcast = sorted((tuple(r) for r in q.exact_percentiles(df, ["k"], "v", [0.5, 0.9]).collect()), key=repr)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted((tuple(r) for r in q.exact_percentiles(df, ["k"], "v", [0.5, 0.9]).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)
    assert shuffled == broadcast


def test_large_groups_send_only_the_values_near_the_wanted_ranks(spark):
    import cellpulse.operators.quantiles as q

    n = 20 * SMALL_GROUP
    df = spark.range(n).select(F.lit("hot").alias("k"), F.xxhash64("id").cast("double").alias("_v"))
    edges = F.percentile_approx("_v", [0.5 - q._MARGIN, 0.5 + q._MARGIN], q.DEFAULT_ACCURACY)
    groups = df.groupBy("k").agg(F.count("_v").alias("n_values"), edges.alias("_edges"))
    near = q.values_near_ranks(df, groups, ["k"], 1)
    assert near.count() < 0.001 * n
    assert near.where("_kind = 1").count() == 1
