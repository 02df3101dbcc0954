"""Payload ingest against a plain-Python statement of the rules, on the stored
files and on hand-made edge cases."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import payload_model as pm
from cellpulse.plans import ingest
from cellpulse.schema import COLUMN_NAMES, KPI_COLUMNS, SOURCE_NAMES
from cellpulse.sources import payloads
from conftest import scale_dir

HEADER = ",".join(f'"{n}"' for n in SOURCE_NAMES)


def _line(**overrides) -> str:
    """One made-up, valid 68-field data line, with optional field overrides."""
    values = []
    for _, name, kind in KPI_COLUMNS:
        if name in overrides:
            values.append(overrides[name])
        elif name == "date_raw":
            values.append("03-07-2024")
        elif name == "cell_name":
            values.append("L0000001_01")
        elif name == "governorate":
            values.append("Arvena")
        elif kind == "d":
            values.append("1.5")
        else:
            values.append("x")
    return ",".join(values)


EDGE_FILES = [
    (1, ""),
    (2, "\n  \n\t\n"),
    (3, HEADER + "\n"),
    (4, HEADER + "\r\n" + _line() + "\r\n\r\n" + _line(prb_load_dl="NIL") + "\r\n"),
    (5, _line() + "\n" + _line(cell_name="no header here")),
    (6, HEADER + "\n" + _line() + "\n" + HEADER + "\n" + _line(avg_users="5%")),
    (7, HEADER + "\n" + _line(enodeb_name='"ENB, quoted"') + "\n" + _line() + ",extra\n" + _line().rsplit(",", 1)[0]),
    (8, HEADER + "\n" + _line(latitude="", longitude="10.2") + "\n" + _line(latitude="NaN", prb_load_dl="Inf") + "\r"),
    (9, HEADER + "\n" + _line(prb_load_dl='"1,5"') + "\n" + _line(prb_load_dl="#DIV/0!") + "\n" + _line(prb_load_dl="-")),
]


@pytest.fixture(scope="module")
def edge_files(spark):
    return spark.createDataFrame(EDGE_FILES, "file_id long, payload string")


def _files(scale):
    return pq.read_table(f"{scale_dir(scale)}/kpi_files.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_files_match_python_rules(spark, scale):
    d = scale_dir(scale)
    files = _files(scale)
    got = sorted(tuple(r) for r in ingest.clean_lines(spark, d).collect())
    assert got == sorted((f["file_id"], n, ln) for f in files for n, ln in pm.data_lines(f["payload"]))
    got = sorted(tuple(r) for r in ingest.batch_stats(spark, d).collect())
    assert got == sorted((f["file_id"],) + pm.stats(f["payload"]) for f in files)
    got = sorted(tuple(r) for r in ingest.split_rejects(spark, d).collect())
    want = [(f["file_id"], n, ln, pm.reject_reason(ln)) for f in files for n, ln in pm.data_lines(f["payload"])]
    assert got == sorted(w for w in want if w[3])


def test_edge_cases(spark, edge_files):
    stats = {r.file_id: (r.n_lines, r.n_blank, r.n_header, r.n_data, r.status) for r in payloads.batch_stats(edge_files).collect()}
    for fid, payload in EDGE_FILES:
        assert stats[fid] == pm.stats(payload), fid
    assert stats[1][4] == "empty" and stats[2][4] == "empty" and stats[3][4] == "header_only"
    lines = sorted(tuple(r) for r in payloads.clean_lines(edge_files).collect())
    assert lines == sorted((fid, n, ln) for fid, p in EDGE_FILES for n, ln in pm.data_lines(p))
    good, rejects = payloads.split_rejects(edge_files)
    reasons = {(r.file_id, r.line_no): r.reason for r in rejects.collect()}
    assert reasons == {(fid, n): pm.reject_reason(ln) for fid, p in EDGE_FILES for n, ln in pm.data_lines(p) if pm.reject_reason(ln)}
    assert good.count() + rejects.count() == len(lines)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-12)
    return a == b


def test_documents_round_trip(spark, edge_files):
    docs = {(r.file_id, r.line_no): json.loads(r.document) for r in ingest.payload_documents(edge_files).collect()}
    for fid, payload in EDGE_FILES:
        for n, ln in pm.data_lines(payload):
            doc = docs[(fid, n)]
            assert list(doc) == SOURCE_NAMES + ["location"]
            typed = pm.typed_row(ln)
            for (src, name, kind) in KPI_COLUMNS:
                value = typed[name]
                if name == "date_raw":
                    continue
                if name in ("latitude", "longitude"):
                    value = 0.0 if value is None or math.isnan(value) else value
                if isinstance(value, float) and not math.isfinite(value):
                    value = None
                assert _same(doc[src], value), (fid, n, src, doc[src], value)
            assert doc["location"] == {"lat": doc["Latitude"], "lon": doc["Longitude"]}
    assert docs[(4, 2)]["Date"] == "2024-03-07T00:00:00.000Z"
    assert docs[(8, 2)]["Latitude"] == 0.0 and docs[(8, 2)]["Longitude"] == 10.2
    assert docs[(8, 3)]["FT_PHYSICAL RESOURCE BLOCKS LOAD DL(%)"] is None


def test_export_documents_keep_every_row_and_null(spark):
    d = scale_dir("odd")
    out = ingest.export_index_documents(spark, d)
    rows = out.collect()
    assert len(rows) == pq.read_metadata(f"{d}/cell_readings.parquet").num_rows
    doc = json.loads(rows[0].document)
    assert len(doc) == 69 and " Frequency band" in doc and "FT_UL.Interference" in doc
    assert all("NaN" not in r.document and "Infinity" not in r.document for r in rows)


def test_quality_report_adds_up(spark):
    d = scale_dir("odd")
    files = {f["file_id"]: f for f in _files("odd")}
    for r in ingest.ingest_quality_report(spark, d).collect():
        payload = files[r.file_id]["payload"]
        data = pm.data_lines(payload)
        reasons = [pm.reject_reason(ln) for _, ln in data]
        assert r.n_data == len(data) and r.status == pm.stats(payload)[4]
        assert r.n_field_count == reasons.count("field_count")
        assert r.n_bad_number == reasons.count("bad_number")
        assert r.n_accepted == len(data) - r.n_field_count - r.n_bad_number
        typed = [pm.typed_row(ln) for _, ln in data if not pm.reject_reason(ln)]
        assert r.n_null_day == sum(pm.day_of(t["date_raw"]) is None for t in typed)
        assert r.n_no_location == sum(not pm.located(t) for t in typed)


def test_column_names_are_unique():
    assert len(set(COLUMN_NAMES)) == len(COLUMN_NAMES) == 68


def test_store_load_counts_every_accepted_line(spark):
    d = scale_dir("odd")
    files = _files("odd")
    accepted = sum(1 for f in files for _, ln in pm.data_lines(f["payload"]) if not pm.reject_reason(ln))
    per_day = ingest.kpi_store_load(spark, d).collect()
    assert sum(r.n_rows for r in per_day) == accepted
    assert len({r.day for r in per_day}) == len(per_day)


# Building blocks for generated payloads; every line is made up for the test.
_PIECES = [
    HEADER,
    _line(),
    _line(cell_name="L0000002_07", prb_load_dl="55.25"),
    _line(prb_load_dl="NaN", avg_users="Inf"),
    _line(prb_load_dl="5%"),
    _line(enodeb_name='"ENB, with comma"'),
    _line() + ",extra",
    _line().rsplit(",", 1)[0],
    "",
    "   ",
    "\t",
    "\x0b",
    " " + HEADER,
]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(range(len(_PIECES))), max_size=8), min_size=1, max_size=6),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_generated_payloads_follow_the_rules(spark, files, eol, final_eol):
    rows = []
    for i, picks in enumerate(files):
        text = eol.join(_PIECES[j] for j in picks)
        if picks and final_eol:
            text += eol
        rows.append((i, text))
    df = spark.createDataFrame(rows, "file_id long, payload string")
    stats = sorted(tuple(r) for r in payloads.batch_stats(df).collect())
    assert stats == sorted((fid,) + pm.stats(p) for fid, p in rows)
    lines = sorted(tuple(r) for r in payloads.clean_lines(df).collect())
    assert lines == sorted((fid, n, ln) for fid, p in rows for n, ln in pm.data_lines(p))
    _, rejects = payloads.split_rejects(df)
    got = sorted((r.file_id, r.line_no, r.reason) for r in rejects.collect())
    want = sorted((fid, n, pm.reject_reason(ln)) for fid, p in rows for n, ln in pm.data_lines(p) if pm.reject_reason(ln))
    assert got == want
