"""Plain-Python statement of the payload rules, used to check the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re

from cellpulse.schema import COLUMN_NAMES, DOUBLE_COLUMNS, N_FIELDS

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def physical_lines(payload: str | None) -> list[str]:
    if not payload:
        return []
    body = payload[:-1] if payload.endswith("\n") else payload
    return [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]


def is_blank(line: str) -> bool:
    return re.search(r"[^ \t\n\x0b\f\r]", line) is None


def header_of(lines: list[str]) -> str | None:
    return next((ln for ln in lines if not is_blank(ln)), None)


def data_lines(payload):
    lines = physical_lines(payload)
    header = header_of(lines)
    return [(i + 1, ln) for i, ln in enumerate(lines) if not is_blank(ln) and ln != header]


def stats(payload):
    lines = physical_lines(payload)
    header = header_of(lines)
    n_blank = sum(is_blank(ln) for ln in lines)
    n_header = sum(ln == header for ln in lines) if header is not None else 0
    n_data = len(lines) - n_blank - n_header
    status = "empty" if header is None else ("header_only" if n_data == 0 else "rows")
    return len(lines), n_blank, n_header, n_data, status


def fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True))


def to_double(text):
    if text is None or text == "":
        return None
    if _DECIMAL.fullmatch(text):
        return float(text)
    return {"NaN": math.nan, "Inf": math.inf, "-Inf": -math.inf}.get(text)


def reject_reason(line: str):
    fs = fields(line)
    if len(fs) != N_FIELDS:
        return "field_count"
    for name, text in zip(COLUMN_NAMES, fs):
        if name in DOUBLE_COLUMNS and text != "" and to_double(text) is None:
            return "bad_number"
    return None


def typed_row(line: str) -> dict:
    fs = fields(line)
    fs = (fs + [None] * N_FIELDS)[:N_FIELDS]
    out = {}
    for name, text in zip(COLUMN_NAMES, fs):
        if text == "" :
            text = None
        out[name] = to_double(text) if name in DOUBLE_COLUMNS else text
    return out


def day_of(text):
    """The strict MM-dd-yyyy date, or None."""
    import datetime as dt

    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%m-%d-%Y").date()
    except ValueError:
        return None


def located(row: dict) -> bool:
    lat, lon = row["latitude"], row["longitude"]
    return lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
