"""Panels that follow a file feed equal the same panels over all files at once."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cellpulse.functions.enrich import enrich_readings
from cellpulse.functions.geo import within_bounds
from cellpulse.operators.mapping import load_scale
from cellpulse.operators.ranking import top_terms
from cellpulse.operators.value_counts import median_of_counts, merge_counts, value_counts
from cellpulse.plans.common import SAVED_VIEWPORT, saved_time_range
from cellpulse.sources.payloads import parse_payloads
from cellpulse.streaming import dashboard
from conftest import normalise, scale_dir


def test_panels_follow_files_in_any_order_and_over_a_restart(spark, monkeypatch):
    monkeypatch.setattr(dashboard, "MERGE_EVERY", 3)
    root = tempfile.mkdtemp(prefix="cellpulse-dashboard-test-")
    store, checkpoint, feed = (os.path.join(root, n) for n in ("store", "checkpoint", "feed"))
    os.makedirs(feed)
    source = f"{scale_dir('odd')}/kpi_files.parquet"
    table = pq.read_table(source)
    order = random.Random(4).sample(range(len(table)), len(table))
    parts = np.array_split(order, 8)
    schema = spark.read.parquet(source).schema

    def follow(arriving) -> None:
        for k in arriving:
            pq.write_table(table.take(parts[k]), os.path.join(feed, f"{k}.parquet"))
        files = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        dashboard.follow_files(files, store, checkpoint).awaitTermination()

    follow([5, 1, 0, 7, 2])
    follow([])
    follow([3, 6, 4])

    rows = enrich_readings(parse_payloads(spark.read.parquet(source)))
    assert spark.read.parquet(f"{store}/readings").count() == rows.count()
    recent = saved_time_range(rows)
    for panel, n in (("chart", 5), ("table", 50)):
        want = top_terms(recent, "cell_name", "prb_load_dl", n)
        assert normalise(dashboard.current_panel(spark, store, panel).collect()) == normalise(want.collect())
    scored = load_scale(recent, "prb_load_dl").where(within_bounds("latitude", "longitude", *SAVED_VIEWPORT))
    keys = ["file_id", "line_no", "score"]
    assert normalise(dashboard.current_load_map(spark, store).select(keys).collect()) == normalise(scored.select(keys).collect())


@settings(deadline=None, max_examples=4)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.5, 1.5001])), min_size=1))
def test_medians_of_merged_counts(spark, rows):
    frame = spark.createDataFrame(rows, "key string, value double")
    half = value_counts(frame, ["key"], "value")
    counts = merge_counts(half.union(half))
    for keys in (["key"], []):
        got = {tuple(r)[: len(keys)]: tuple(r)[len(keys) :] for r in median_of_counts(counts, keys, "value").collect()}
        for key, (median, n_values, n_rows) in got.items():
            own = [v for k, v in rows if not keys or k == key[0]]
            known = [v for v in own if v is not None]
            assert (n_values, n_rows) == (2 * len(known), 2 * len(own))
            assert median is None if not known else np.isclose(median, np.median(known + known), rtol=1e-12, atol=1e-12)
        assert len(got) == (len({k for k, _ in rows}) if keys else 1)
