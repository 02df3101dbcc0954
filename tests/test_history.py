"""The current history against a plain replay of all files, whatever their order."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq

from cellpulse.streaming.history import _batches_before, current_history, follow_corrections
from conftest import normalise, scale_dir
from payload_model import data_lines, day_of, typed_row


def replayed(files: list[dict]) -> list[tuple]:
    newest, n_lines = {}, {}
    for f in files:
        for line_no, line in data_lines(f["payload"]):
            row = typed_row(line)
            key = (row["cell_name"], day_of(row["date_raw"]))
            if None in key:
                continue
            kpis = [row[k] for k in ("prb_load_dl", "avg_users", "total_traffic_gb")]
            kpis = [k if k is not None and np.isfinite(k) else None for k in kpis]
            n_lines[key] = n_lines.get(key, 0) + 1
            mine = ((f["arrived_at"], f["file_id"], line_no), kpis)
            if key not in newest or mine[0] > newest[key][0]:
                newest[key] = mine
    return [(*key, order[1], order[2], *kpis, n_lines[key]) for key, (order, kpis) in newest.items()]


def test_history_follows_files_in_any_order_and_over_a_restart(spark):
    root = tempfile.mkdtemp(prefix="cellpulse-history-test-")
    store, checkpoint, feed = (os.path.join(root, n) for n in ("store", "checkpoint", "feed"))
    os.makedirs(feed)
    source = f"{scale_dir('odd')}/kpi_files.parquet"
    table = pq.read_table(source)
    parts = np.array_split(random.Random(3).sample(range(len(table)), len(table)), 7)
    schema = spark.read.parquet(source).schema

    def follow(arriving) -> None:
        for k in arriving:
            pq.write_table(table.take(parts[k]), os.path.join(feed, f"{k}.parquet"))
        files = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        follow_corrections(files, store, checkpoint).awaitTermination()

    follow([4, 1, 0])
    follow([])
    follow([6, 2, 5, 3])
    got = normalise([tuple(r) for r in current_history(spark, store).collect()])
    assert got == normalise(replayed(table.to_pylist()))


def test_few_batches_hold_the_history():
    # What each stored batch covers, by the batches it took in when it was written.
    covers = []
    for batch_id in range(200):
        number = batch_id + 1
        earlier = _batches_before(batch_id, number - (number & -number))
        covers.append(sorted([batch_id, *(b for e in earlier for b in covers[e])]))
        held = _batches_before(number)
        assert sorted(b for h in held for b in covers[h]) == list(range(number)) and len(held) <= 8
