"""Calendar expressions on ``timestamp_ntz`` columns.

Every expression here is free of the session time zone: periods come from
``to_date``/``trunc`` and field extractors, never from ``date_format`` on a
timestamp, so a daylight-saving gap cannot move a row to another period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import MEAL_SLOTS

def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ts)


def day(ts: Column) -> Column:
    return F.to_date(ts)


def day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of the calendar day."""
    return F.to_date(ts).cast("string")


def week_start(ts: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def week_label(week_monday: Column) -> Column:
    """Label of a week: calendar year of its Sunday, ``-W``, ISO week of that Sunday.

    The week ending 2023-01-01 is ``2023-W52``, so two weeks can share a label.
    """
    sunday = F.date_add(week_monday, 6)
    return F.format_string("%d-W%02d", F.year(sunday), F.weekofyear(sunday))


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of the calendar month."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(F.to_date(ts)) >= 5


def meal_slot(hour: Column) -> Column:
    """Meal slot of an hour of day: breakfast, lunch, dinner or other."""
    expr = None
    for name, lo, hi in MEAL_SLOTS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))
