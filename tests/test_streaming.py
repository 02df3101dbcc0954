"""File feed: the streaming ingest equals batch loading, and a restart adds nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellpulse.functions.enrich import enrich_readings
from cellpulse.sinks.table import read_kpi_table, write_kpi_table
from cellpulse.sources import payloads
from cellpulse.sources.csv_files import read_kpi_csv
from cellpulse.streaming.ingest import ingest_stream, read_ingested
from conftest import scale_dir


def _drop_files(folder: str) -> list[tuple[str, str]]:
    files = pq.read_table(f"{scale_dir('odd')}/kpi_files.parquet").to_pylist()
    written = []
    for f in files:
        path = os.path.join(folder, f"{f['file_id']}_{f['file_name']}")
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f["payload"])
        written.append((path, f["payload"]))
    return written


def _key_rows(df):
    return sorted(
        (os.path.basename(r.file_path), r.line_no, r.cell_name, r.prb_load_dl, str(r.day))
        for r in df.select("file_path", "line_no", "cell_name", "prb_load_dl", "day").collect()
    )


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="cellpulse-stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    written = _drop_files(landing)
    table, rejects, ckpt = (os.path.join(root, n) for n in ("table", "rejects", "checkpoint"))

    q = ingest_stream(spark, landing, table, rejects, ckpt, max_files_per_trigger=10)
    q.awaitTermination(300)
    stored = read_ingested(spark, table)
    files = spark.createDataFrame(written, "file_path string, payload string")
    good, bad = payloads.split_rejects(files, id_col="file_path")
    assert _key_rows(stored) == _key_rows(enrich_readings(good))
    assert spark.read.parquet(rejects).count() == bad.count()
    assert stored.select("batch_id").distinct().count() >= 2

    before = stored.count()
    q = ingest_stream(spark, landing, table, rejects, ckpt)
    q.awaitTermination(300)
    assert read_ingested(spark, table).count() == before


def test_small_files_share_a_batch_up_to_its_size(spark):
    root = tempfile.mkdtemp(prefix="cellpulse-stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for k in range(120):
        with open(os.path.join(landing, f"{k}.csv"), "w", encoding="utf-8") as out:
            out.write("header\n05-01-2024,site\n")
    for size, enough in ((1_000_000, lambda n: n == 1), (1_000, lambda n: 2 <= n <= 5)):
        table, rejects, ckpt = (os.path.join(root, f"{n}_{size}") for n in ("table", "rejects", "checkpoint"))
        ingest_stream(spark, landing, table, rejects, ckpt, max_bytes_per_trigger=size).awaitTermination(300)
        lines = spark.read.parquet(f"{rejects}/*")
        assert lines.count() == lines.select("file_path").distinct().count() == 120
        assert enough(len([n for n in os.listdir(rejects) if n.startswith("batch_id=")]))


def test_csv_reader_and_table_round_trip(spark):
    root = tempfile.mkdtemp(prefix="cellpulse-table-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    written = _drop_files(landing)
    parsed = read_kpi_csv(spark, landing)
    expected = payloads.parse_payloads(spark.createDataFrame(written, "file_path string, payload string"), id_col="file_path")
    assert parsed.count() == expected.count()
    rows = enrich_readings(parsed)
    path = os.path.join(root, "kpi")
    write_kpi_table(rows, path)
    write_kpi_table(rows.limit(1), path, mode="ignore")
    back = read_kpi_table(spark, path)
    assert back.count() == rows.count()
    assert back.where(F.col("day") >= F.lit("2024-05-05")).count() == rows.where(F.col("day") >= F.lit("2024-05-05")).count()
