"""Overall figures, merchant breakdown and anomaly counts over all transaction types."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import BURST_MIN_COUNT, BURST_WINDOW_MINUTES, LARGE_THRESHOLD
from ledgerlens.functions.money import mean_double, money_lit, money_sum, money_sum_or_zero
from ledgerlens.operators.bursts import trailing_count
from ledgerlens.operators.periods import daily_totals, weekly_totals


def overall_stats(df: DataFrame) -> DataFrame:
    """One row: count, exact total, mean as a double and maximum; zeros when empty."""
    return df.agg(
        F.count(F.lit(1)).alias("count"),
        money_sum_or_zero(F.col("amount")).alias("total"),
        F.coalesce(mean_double(F.sum("amount"), F.count(F.lit(1))), F.lit(0.0)).alias("avg"),
        F.coalesce(F.max("amount"), money_lit("0")).alias("max"),
    )


def merchant_breakdown(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, "merchant_type").agg(
        money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("count"))


def merchant_share(df: DataFrame) -> DataFrame:
    """Each merchant type's percentage of the grand total (null when that total is 0)."""
    groups = merchant_breakdown(df)
    grand = groups.select(F.sum("total")).scalar()
    return groups.select(
        "merchant_type",
        (F.lit(100.0) * F.try_divide(F.col("total").cast("double"), grand.cast("double"))).alias("pct"))


def large_count(df: DataFrame, threshold: Decimal = LARGE_THRESHOLD) -> DataFrame:
    return df.agg(F.count_if(F.col("amount") > money_lit(threshold)).alias("large_count"))


def burst_count(
    df: DataFrame,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows whose trailing count reaches ``min_count`` (rows, not episodes)."""
    counted = trailing_count(df.select(*by, "id", "student_id", "ts"), window_minutes, keys=[*by, "student_id"])
    flagged = F.count_if(F.col("n") >= min_count).alias("burst_count")
    return counted.groupBy(*by).agg(flagged) if by else counted.agg(flagged)


def coverage_counts(df: DataFrame) -> DataFrame:
    """Rows analysed, and the numbers of days and weeks with a positive total."""
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    days = daily_totals(df).agg(F.count(F.lit(1)).alias("days"))
    weeks = weekly_totals(df).agg(F.count(F.lit(1)).alias("weeks"))
    return one_row(rows, days, weeks)


def one_row(*frames: DataFrame) -> DataFrame:
    """Join single-row frames side by side (each must hold exactly one row)."""
    out = frames[0].withColumn("_one", F.lit(0))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(0)), "_one")
    return out.drop("_one")


OVERALL_STATS_SQL = """
SELECT COUNT(*) AS count, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total,
       COALESCE(CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS avg,
       COALESCE(MAX(amount), 0) AS max
FROM card_txn
"""

MERCHANT_BREAKDOWN_SQL = """
SELECT merchant_type, CAST(SUM(amount) AS DECIMAL(18,2)) AS total, COUNT(*) AS count
FROM card_txn GROUP BY merchant_type
"""

MERCHANT_SHARE_SQL = """
SELECT merchant_type,
       100.0 * CAST(SUM(amount) AS DOUBLE) / NULLIF(CAST((SELECT SUM(amount) FROM card_txn) AS DOUBLE), 0) AS pct
FROM card_txn GROUP BY merchant_type
"""

LARGE_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE amount > 200.00) AS large_count FROM card_txn"

COVERAGE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM card_txn) AS rows,
       (SELECT COUNT(*) FROM (SELECT CAST(ts AS DATE) FROM card_txn GROUP BY 1 HAVING SUM(amount) > 0)) AS days,
       (SELECT COUNT(*) FROM (SELECT date_trunc('week', ts) FROM card_txn GROUP BY 1 HAVING SUM(amount) > 0)) AS weeks
"""


def _burst_count_sql() -> str:
    from ledgerlens.operators.bursts import trailing_count_sql
    return f"SELECT COUNT(*) FILTER (WHERE n >= 3) AS burst_count FROM ({trailing_count_sql('card_txn')})"


BURST_COUNT_SQL = _burst_count_sql()
