"""Column expressions shared by every job. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's date text: two-digit month, day, four-digit year.
DAY_TEXT_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DAY_FORMAT = "MM-dd-yyyy"
# Index documents carry each day as a UTC midnight instant with milliseconds.
ISO_DAY_FORMAT = "yyyy-MM-dd'T'00:00:00.000'Z'"
# A decimal number as a KPI field may hold it, plus the three non-finite spellings.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NON_FINITE_TEXT = {"NaN": float("nan"), "Inf": float("inf"), "-Inf": float("-inf")}

_INF = float("inf")


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL: NaN and infinities become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(c) < F.lit(_INF), c)


def fill_missing_coordinate(c: Column | str, default: float = 0.0) -> Column:
    """A NULL or NaN coordinate becomes ``default``; infinities are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c), F.lit(default)).otherwise(c)


def coordinate_known(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def parse_day_text(c: Column | str) -> Column:
    """Strict MM-dd-yyyy to a date; anything else, or an impossible date, is NULL.

    The shape check runs first so that lenient forms (single digits, a time part,
    surrounding spaces) never reach the parser. The result is a DATE, so it does
    not depend on the session time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DAY_TEXT_PATTERN), F.try_to_date(c, DAY_FORMAT))


def iso_day_text(day: Column | str) -> Column:
    """A date as the index's ISO-8601 text, always midnight with the suffix Z."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, ISO_DAY_FORMAT)


def text_to_double(c: Column | str) -> Column:
    """Strict text to double: decimals, NaN, Inf and -Inf; anything else is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))
    for text, value in NON_FINITE_TEXT.items():
        expr = expr.when(c == F.lit(text), F.lit(value))
    return expr


def is_bad_number_text(c: Column | str) -> Column:
    """True for a non-empty field that is neither a decimal nor NaN/Inf/-Inf."""
    c = F.col(c) if isinstance(c, str) else c
    ok = c.rlike(DECIMAL_PATTERN) | c.isin(list(NON_FINITE_TEXT))
    return F.coalesce((c != F.lit("")) & ~ok, F.lit(False))


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day`` (pure date arithmetic, no time zone)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def first_included_day(start: dt.datetime) -> dt.date:
    """The first date whose UTC midnight is at or after the instant ``start``."""
    start = _as_utc(start)
    day = start.date()
    if start != dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc):
        day += dt.timedelta(days=1)
    return day


def last_included_day(end: dt.datetime) -> dt.date:
    """The last date whose UTC midnight is at or before the instant ``end``."""
    return _as_utc(end).date()


def _as_utc(t: dt.datetime) -> dt.datetime:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def parse_instant(text: str) -> dt.datetime:
    """ISO-8601 instant text such as 2024-05-04T17:41:50.689Z."""
    return _as_utc(dt.datetime.fromisoformat(text.replace("Z", "+00:00")))
