"""Totals per calendar day, Monday-to-Sunday week and month.

Every transaction type counts with its unsigned amount, and only periods whose
exact sum is above zero are kept, so empty or net-negative periods are absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day, month_text, week_label, week_start
from ledgerlens.functions.money import money_sum


def daily_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (df.groupBy(*by, day(F.col("ts")).alias("day"))
              .agg(money_sum(F.col("amount")).alias("total"))
              .where(F.col("total") > 0))


def weekly_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positive weekly totals keyed by the week's Monday, with the week label."""
    return (df.groupBy(*by, week_start(F.col("ts")).alias("week_start"))
              .agg(money_sum(F.col("amount")).alias("total"))
              .where(F.col("total") > 0)
              .select(*by, "week_start", week_label(F.col("week_start")).alias("week_label"), "total"))


def monthly_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (df.groupBy(*by, month_text(F.col("ts")).alias("month"))
              .agg(money_sum(F.col("amount")).alias("total"))
              .where(F.col("total") > 0))


DAILY_TOTALS_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM card_txn GROUP BY 1 HAVING SUM(amount) > 0
"""

WEEKLY_TOTALS_SQL = """
SELECT week_start,
       printf('%d-W%02d', year(week_start + 6), weekofyear(week_start + 6)) AS week_label,
       total
FROM (SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start,
             CAST(SUM(amount) AS DECIMAL(18,2)) AS total
      FROM card_txn GROUP BY 1 HAVING SUM(amount) > 0)
"""

MONTHLY_TOTALS_SQL = """
SELECT strftime(ts, '%Y-%m') AS month, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM card_txn GROUP BY 1 HAVING SUM(amount) > 0
"""
