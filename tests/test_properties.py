"""Properties that must hold whatever the data: counts add up, results do not
depend on partitioning, enrichment keeps every row."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellpulse.functions.enrich import enrich_readings
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.operators.ranking import top_terms
from cellpulse.sources.tables import cell_readings
from conftest import scale_dir


def test_top_terms_counts_add_up_to_keyed_rows(spark):
    df = enrich_readings(cell_readings(spark, scale_dir("odd")))
    out = top_terms(df, "cell_name", "prb_load_dl", 5).collect()
    assert sum(r.n_rows for r in out) == df.where(F.col("cell_name").isNotNull()).count()
    assert sum(r.is_other for r in out) == 1 and len(out) == 6


def test_results_do_not_depend_on_partitioning(spark):
    df = enrich_readings(cell_readings(spark, scale_dir("odd"))).select("cell_name", "prb_load_dl")
    a = sorted(tuple(r) for r in top_terms(df.repartition(1), "cell_name", "prb_load_dl", 5).collect())
    b = sorted(tuple(r) for r in top_terms(df.repartition(13, "prb_load_dl"), "cell_name", "prb_load_dl", 5).collect())
    assert a == b


def test_enrichment_keeps_every_row(spark):
    raw = cell_readings(spark, scale_dir("odd"))
    assert enrich_readings(raw).count() == raw.count()


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]),
)
def test_exact_percentile_matches_numpy(spark, rows, p):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.percentile for r in exact_percentiles(df, ["k"], "v", [p]).collect()}
    for key in {k for k, _ in rows}:
        vals = [v for k, v in rows if k == key and v is not None]
        if not vals:
            assert got[key] is None
        else:
            want = float(np.quantile(np.array(vals), p, method="linear"))
            assert abs(got[key] - want) <= 1e-9 * max(1.0, abs(want))
