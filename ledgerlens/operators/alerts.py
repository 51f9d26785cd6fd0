"""Anomaly screening: large purchases and rapid runs of purchases, as alerts.

Only purchases are screened.  A large alert is a purchase strictly above the
threshold.  A burst alert is a purchase whose trailing count of the card's
purchases reaches ``min_count``; its fields come from the card's first
purchase (lowest id) at the same second, which may not be the trigger.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    BURST_ALERT, BURST_DESC_PREFIX, BURST_DESC_SUFFIX, BURST_MIN_COUNT, BURST_WINDOW_MINUTES,
    LARGE_ALERT, LARGE_DESC_TEMPLATE, LARGE_THRESHOLD,
)
from ledgerlens.functions.money import money_lit
from ledgerlens.operators.bursts import trailing_count, trailing_count_sql
from ledgerlens.operators.filters import purchases_only
from ledgerlens.operators.ranking import global_rank

ALERT_FIELDS = ["student_id", "name", "major", "ts", "amount", "tx_type", "location"]
ALERT_COLUMNS = ["type", "trigger_id", "id", *ALERT_FIELDS, "desc"]


def large_desc(threshold: Decimal) -> str:
    """The large-alert text, with the threshold printed as a float (``200.0``)."""
    return LARGE_DESC_TEMPLATE.format(threshold=float(threshold))


def large_purchases(ledger: DataFrame, threshold: Decimal = LARGE_THRESHOLD) -> DataFrame:
    p = purchases_only(ledger)
    return (p.where(F.col("amount") > money_lit(threshold))
             .select("id", F.lit(LARGE_ALERT).alias("type"), *ALERT_FIELDS,
                     F.lit(large_desc(threshold)).alias("desc")))


def burst_alerts(
    ledger: DataFrame,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
) -> DataFrame:
    p = purchases_only(ledger).select("id", *ALERT_FIELDS)
    counted = trailing_count(p, window_minutes, first_at_same_ts=["id", *ALERT_FIELDS])
    desc = F.concat(F.lit(f"{window_minutes}{BURST_DESC_PREFIX}"), F.col("n").cast("string"),
                    F.lit(BURST_DESC_SUFFIX))
    return (counted.where(F.col("n") >= min_count)
                   .select(F.lit(BURST_ALERT).alias("type"), F.col("id").alias("trigger_id"),
                           *[F.col("_first")[c].alias(c) for c in ["id", *ALERT_FIELDS]],
                           desc.alias("desc")))


def union_alerts(
    ledger: DataFrame,
    threshold: Decimal = LARGE_THRESHOLD,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
) -> DataFrame:
    """Bag union: a purchase that is large and completes a run gives two alerts."""
    large = large_purchases(ledger, threshold).withColumn("trigger_id", F.col("id")).select(*ALERT_COLUMNS)
    return large.unionByName(burst_alerts(ledger, window_minutes, min_count).select(*ALERT_COLUMNS))


def alert_order():
    """Newest first; large before burst at one time; then student id and trigger."""
    kind = F.when(F.col("type") == F.lit(LARGE_ALERT), F.lit(0)).otherwise(F.lit(1))
    return [F.col("ts").desc(), kind.asc(), F.col("student_id").asc(), F.col("trigger_id").asc()]


def sort_alerts(alerts: DataFrame) -> DataFrame:
    """Add ``rank``, the alert's 1-based position in alert order."""
    return global_rank(alerts, alert_order(), "rank")


def suspicious_records(
    ledger: DataFrame,
    threshold: Decimal = LARGE_THRESHOLD,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
) -> DataFrame:
    return sort_alerts(union_alerts(ledger, threshold, window_minutes, min_count)).select(*ALERT_COLUMNS, "rank")


_P = "(SELECT * FROM card_txn WHERE tx_type = '消费')"

LARGE_PURCHASES_SQL = f"""
SELECT id, '大额消费' AS type, student_id, name, major, ts, amount, tx_type, location, '单笔 > 200.0' AS "desc"
FROM {_P} WHERE amount > 200.00
"""

BURST_ALERTS_SQL = f"""
WITH p AS {_P},
t AS ({trailing_count_sql('p')}),
f AS (SELECT student_id, ts, arg_min(id, id) AS fid FROM p GROUP BY student_id, ts)
SELECT '高频消费' AS type, t.id AS trigger_id, q.id, q.student_id, q.name, q.major, q.ts, q.amount,
       q.tx_type, q.location, '10分内 ' || CAST(t.n AS VARCHAR) || ' 次' AS "desc"
FROM t JOIN f USING (student_id, ts) JOIN p q ON q.id = f.fid
WHERE t.n >= 3
"""

UNION_ALERTS_SQL = f"""
SELECT type, id AS trigger_id, id, student_id, name, major, ts, amount, tx_type, location, "desc"
FROM ({LARGE_PURCHASES_SQL})
UNION ALL
SELECT * FROM ({BURST_ALERTS_SQL})
"""

SUSPICIOUS_RECORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY ts DESC, CASE WHEN type = '大额消费' THEN 0 ELSE 1 END,
                                   student_id, trigger_id) AS rank
FROM ({UNION_ALERTS_SQL})
"""

SORT_ALERTS_SQL = f"SELECT type, trigger_id, rank FROM ({SUSPICIOUS_RECORDS_SQL})"
