"""Small text tables that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ta", "ri", "mo", "ke", "su", "la", "no", "vi") for b in ("ba", "do", "fe", "gu", "hi", "jo")]


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("the" if k % 5 == 0 else rng.choice(WORDS) + rng.choice(WORDS) for k in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """``doc_id, text, source``: copies, near copies, a shared passage, nulls,
    empty and very long texts."""
    base, passage = prose(1, 300), prose(2, 90)
    edited = base.split()
    edited[150] = "edited"
    return [
        (1, base, "a"),
        (2, base, "a"),
        (3, " ".join(edited), "b"),
        (4, f"{prose(3, 120)} {passage} {prose(4, 60)}", "b"),
        (5, f"{prose(5, 80)} {passage} {prose(6, 150)}", None),
        (6, None, "a"),
        (7, "", None),
        (8, " \n\t ", "c"),
        (9, "one", "c"),
        (10, prose(7, 20_000), "a"),
        (11, "éß漢字 \U0001f600   x　y   end \n\n", "c"),
        (12, "same line\n" * 40, "c"),
        (13, prose(8, 200), "a"),
    ]


@pytest.fixture
def odd_docs(spark, odd_texts):
    return spark.createDataFrame(odd_texts, "doc_id bigint, text string, source string")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")
