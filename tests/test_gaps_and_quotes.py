"""Missing days in seasonal forecasts, and unusual quotes in payload lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from cellpulse.schema import N_FIELDS
from cellpulse.sources.payloads import parse_lines


def weekly(n: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    return 100 + 20 * np.sin(2 * np.pi * np.arange(n) / 7) + rng.normal(0, 0.3, n)


def test_fields_are_counted_as_the_parser_splits_them(spark):
    rest = "," * (N_FIELDS - 1)
    cases = {
        f"{'a'}{rest}": None,
        f'"{"x" * 1_000_000}"{rest}': None,
        f'a"b{rest}': None,
        f'"a,b"{rest}': None,
        f"a{rest},": "field_count",
        "a,b": "field_count",
        f'"open{rest}': "field_count",
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    assert {r.line: r._reject for r in parse_lines(lines).select("line", "_reject").collect()} == cases
