"""Loading a folder of files: many parts of a file give the rows of the whole."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from cellpulse.functions.enrich import enrich_readings
from cellpulse.plans.ingest import load_folder
from cellpulse.sinks.table import read_kpi_table
from cellpulse.sources.payloads import parse_payloads
from conftest import scale_dir

FIELDS = ["file_path", "cell_name", "day", "prb_load_dl", "governorate", "ul_user_thrput_no_last_tti"]


def test_large_files_in_parts_and_refused_files(spark):
    root = tempfile.mkdtemp(prefix="cellpulse-folder-test-")
    folder, store = os.path.join(root, "in"), os.path.join(root, "store")
    os.makedirs(folder)
    source = spark.read.parquet(f"{scale_dir('odd')}/kpi_files.parquet").select("payload").collect()
    payloads = {f"{k:03}.csv": row.payload for k, row in enumerate(source)}
    for name, text in payloads.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode())
    # Made-up broken file: its last line holds a byte that UTF-8 doesn't have.
    broken = b"header\r\n1,2\r\n\xff3\n"
    with open(os.path.join(folder, "broken.csv"), "wb") as f:
        f.write(broken)

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = {os.path.basename(r.file_path): r for r in load_folder(spark, folder, store).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert any(len(text) > 40_000 for text in payloads.values())

    files = spark.createDataFrame(list(payloads.items()), "file_path string, payload string")
    want = Counter(map(tuple, enrich_readings(parse_payloads(files, "file_path")).select(*FIELDS).collect()))
    stored = read_kpi_table(spark, f"{store}/readings").select(*FIELDS).collect()
    assert Counter((os.path.basename(r.file_path), *tuple(r)[1:]) for r in stored) == want
    rows = Counter(row[0] for row in want.elements())
    assert found.pop("broken.csv").status == "refused"
    for name, row in found.items():
        assert row.status == "loaded" and row.n_rows == rows[name]
    assert set(found) == {name for name, text in payloads.items() if text}
    refused = sorted(spark.read.parquet(f"{store}/refused").collect(), key=lambda r: r.place)
    assert b"\n".join(bytes(r.line) for r in refused) + b"\n" == broken
