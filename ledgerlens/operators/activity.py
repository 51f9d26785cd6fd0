"""Hourly activity: a small aggregate of the ledger from which reports sum most of their figures.

One row holds what happened in one hour, for example at one place.  ``ts`` is the start of the hour and ``amount`` the exact
sum, so the period totals of :mod:`ledgerlens.operators.periods` work on it as on the ledger.  Its size grows with hours and
places, not with the rows of the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import LARGE_THRESHOLD, MEAL_SLOTS
from ledgerlens.functions.dates import hour_of_day, is_weekend, meal_slot
from ledgerlens.functions.money import mean_double, money_lit, money_sum, money_sum_or_zero


def hourly_activity(ledger: DataFrame, keys: Sequence[str], threshold: Decimal = LARGE_THRESHOLD) -> DataFrame:
    """``ledger`` summed per hour and ``keys``, such as a cohort, transaction type or location."""
    ts = F.col("ts")
    hour = F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=hour_of_day(ts))
    return ledger.groupBy(*keys, hour.alias("ts")).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum(F.col("amount")).alias("amount"),
        F.max("amount").alias("largest"),
        F.count_if(F.col("amount") > money_lit(threshold)).alias("large"))


def _rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))


def _mean_where(condition: Column) -> Column:
    return F.coalesce(mean_double(F.sum(F.when(condition, F.col("amount"))), _rows_where(condition)), F.lit(0.0))


def overall_columns() -> list[Column]:
    """Count, total, mean and largest amount, and the number of large amounts; zeros when empty."""
    return [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("count"),
        money_sum_or_zero(F.col("amount")).alias("total"),
        F.coalesce(mean_double(F.sum("amount"), F.sum("rows")), F.lit(0.0)).alias("avg"),
        F.coalesce(F.max("largest"), money_lit("0")).alias("max"),
        F.coalesce(F.sum("large"), F.lit(0)).alias("large_count"),
    ]


def habit_columns() -> list[Column]:
    """Weekend and weekday means and the counts per meal slot; for the activity of purchases."""
    weekend = is_weekend(F.col("ts"))
    slot = meal_slot(hour_of_day(F.col("ts")))
    return [_mean_where(weekend).alias("weekend_avg"), _mean_where(~weekend).alias("weekday_avg"),
            *[_rows_where(slot == name).alias(name) for name in [*(name for name, _, _ in MEAL_SLOTS), "other"]]]


def counts_per(activity: DataFrame, by: Sequence[str], *keys: Column | str) -> DataFrame:
    """Ledger rows per ``by`` group and ``keys``."""
    return activity.groupBy(*by, *keys).agg(F.sum("rows").alias("count"))
