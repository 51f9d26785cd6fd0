"""Strict parsing of form and file timestamps and of search dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second, four-digit year, one or two digits elsewhere.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _part(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).cast("int")


def parse_timestamp(text: Column) -> Column:
    """The timestamp written in ``text``, or null when malformed or not a real time."""
    p = TIMESTAMP_PATTERN
    sec = _part(text, p, 6)
    made = F.try_make_timestamp_ntz(
        _part(text, p, 1), _part(text, p, 2), _part(text, p, 3),
        _part(text, p, 4), _part(text, p, 5), sec,
    )
    return F.when(text.rlike(p) & (sec < 60), made)


def parse_date_start(text: Column) -> Column:
    """``yyyy-M-d`` as that day at 00:00:00, or null when not a real date."""
    p = DATE_PATTERN
    made = F.try_make_timestamp_ntz(
        _part(text, p, 1), _part(text, p, 2), _part(text, p, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(text.rlike(p), made)


def parse_date_end(text: Column) -> Column:
    """``yyyy-M-d`` as that day at 23:59:59, or null when not a real date."""
    start = parse_date_start(text)
    return start + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
