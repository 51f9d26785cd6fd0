"""Low-spend screening: weekly purchase spend per student and its average.

Weekly sums group by the student's id, name, major and grade together, so a
student whose major changes gets one row per attribute set; totals, purchase
counts and active weeks group by the id alone and are shared by those rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import LOW_SPEND_THRESHOLD, MONEY
from ledgerlens.functions.dates import week_start
from ledgerlens.functions.money import mean_double, money_lit
from ledgerlens.operators.balances import latest_balance
from ledgerlens.operators.filters import purchases_only

HOLDER = ["student_id", "name", "major", "grade"]


def _weekly(p: DataFrame) -> DataFrame:
    return (p.groupBy(*HOLDER, week_start(F.col("ts")).alias("week_start"))
             .agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n")))


def student_weekly_spend(p: DataFrame) -> DataFrame:
    return _weekly(p).select(*HOLDER, "week_start", F.col("_sum").cast(MONEY).alias("amount"))


def _weekly_avg(weekly: DataFrame) -> DataFrame:
    return (weekly.groupBy(*HOLDER)
                  .agg(F.sum("_sum").alias("_group_sum"), F.count(F.lit(1)).alias("_group_weeks"))
                  .withColumn("weekly_avg", mean_double(F.col("_group_sum"), F.col("_group_weeks"))))


def student_weekly_avg(p: DataFrame) -> DataFrame:
    return _weekly_avg(_weekly(p)).select(*HOLDER, "weekly_avg")


def _totals(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("student_id").agg(
        F.sum("_sum").cast(MONEY).alias("total_amount"),
        F.sum("_n").cast("bigint").alias("tx_count"),
        F.count_distinct("week_start").alias("weeks_count"))


def term_spend_change(before: DataFrame, now: DataFrame) -> DataFrame:
    """Each student's average weekly purchases in two terms and their ratio; null in a term without purchases."""
    weekly = (before.select("student_id", "ts", "amount", F.lit(False).alias("now"))
              .union(now.select("student_id", "ts", "amount", F.lit(True)))
              .groupBy("student_id", "now", week_start(F.col("ts")).alias("week")).agg(F.sum("amount").alias("total")))

    def average(term: str) -> Column:
        return mean_double(F.sum(F.expr(f"if({term}, total, null)")), F.count_if(F.expr(term)))

    averages = weekly.groupBy("student_id").agg(
        average("not now").alias("last_term_avg"), average("now").alias("this_term_avg"))
    return averages.withColumn("ratio", F.try_divide("this_term_avg", "last_term_avg"))


def student_totals(p: DataFrame) -> DataFrame:
    return p.groupBy("student_id").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("tx_count"))


def student_active_weeks(p: DataFrame) -> DataFrame:
    return p.groupBy("student_id").agg(F.count_distinct(week_start(F.col("ts"))).alias("weeks_count"))


def _profile(p: DataFrame) -> DataFrame:
    weekly = _weekly(p)
    return _weekly_avg(weekly).join(_totals(weekly), "student_id", "inner")


PROFILE_COLUMNS = [*HOLDER, "weekly_avg", "total_amount", "tx_count", "weeks_count"]


def student_spend_profile(p: DataFrame) -> DataFrame:
    return _profile(p).select(*PROFILE_COLUMNS)


def _with_balance(profile: DataFrame, ledger: DataFrame) -> DataFrame:
    latest = latest_balance(ledger)
    return (profile.join(latest, "student_id", "left")
                   .withColumn("current_balance", F.coalesce(F.col("current_balance"), money_lit("0"))))


def profile_with_balance(ledger: DataFrame) -> DataFrame:
    """Spend profile of purchases plus the stored balance on the newest row of any type."""
    return _with_balance(_profile(purchases_only(ledger)), ledger).select(*PROFILE_COLUMNS, "current_balance")


def low_spend_students(ledger: DataFrame, threshold: Decimal = LOW_SPEND_THRESHOLD) -> DataFrame:
    """Profiles whose weekly average is strictly below ``threshold``.

    Compared exactly in decimals as group sum < threshold * group weeks, so a
    group averaging exactly the threshold is not flagged.
    """
    profile = _profile(purchases_only(ledger))
    low = profile.where(F.col("_group_sum") < money_lit(threshold) * F.col("_group_weeks"))
    return _with_balance(low, ledger).select(*PROFILE_COLUMNS, "current_balance")


_P = "(SELECT *, CAST(date_trunc('week', ts) AS DATE) AS wk FROM card_txn WHERE tx_type = '消费')"

STUDENT_WEEKLY_SPEND_SQL = f"""
SELECT student_id, name, major, grade, wk AS week_start, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM {_P} GROUP BY ALL
"""

STUDENT_WEEKLY_AVG_SQL = f"""
SELECT student_id, name, major, grade, CAST(SUM(s) AS DOUBLE) / COUNT(*) AS weekly_avg
FROM (SELECT student_id, name, major, grade, wk, SUM(amount) AS s FROM {_P} GROUP BY ALL)
GROUP BY ALL
"""

STUDENT_TOTALS_SQL = f"""
SELECT student_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount, COUNT(*) AS tx_count
FROM {_P} GROUP BY student_id
"""

STUDENT_ACTIVE_WEEKS_SQL = f"SELECT student_id, COUNT(DISTINCT wk) AS weeks_count FROM {_P} GROUP BY student_id"

STUDENT_SPEND_PROFILE_SQL = f"""
SELECT a.student_id, a.name, a.major, a.grade, a.weekly_avg, t.total_amount, t.tx_count, w.weeks_count
FROM ({STUDENT_WEEKLY_AVG_SQL}) a
JOIN ({STUDENT_TOTALS_SQL}) t USING (student_id)
JOIN ({STUDENT_ACTIVE_WEEKS_SQL}) w USING (student_id)
"""

PROFILE_WITH_BALANCE_SQL = f"""
SELECT p.*, COALESCE(b.current_balance, 0) AS current_balance
FROM ({STUDENT_SPEND_PROFILE_SQL}) p
LEFT JOIN (SELECT student_id, balance AS current_balance FROM card_txn
           QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY ts DESC, id DESC) = 1) b
     USING (student_id)
"""


def low_spend_students_sql(threshold: str = "140.00") -> str:
    return f"""
SELECT p.* FROM ({PROFILE_WITH_BALANCE_SQL}) p
JOIN (SELECT student_id, name, major, grade, SUM(s) AS gs, COUNT(*) AS gw
      FROM (SELECT student_id, name, major, grade, wk, SUM(amount) AS s FROM {_P} GROUP BY ALL)
      GROUP BY ALL) g USING (student_id, name, major, grade)
WHERE g.gs < CAST({threshold} AS DECIMAL(18,2)) * g.gw
"""


LOW_SPEND_STUDENTS_SQL = low_spend_students_sql()

TERM_SPEND_CHANGE_SQL = """
WITH t AS (SELECT student_id, ts, amount, false AS now FROM legacy_txn WHERE tx_type = '消费' UNION ALL
           SELECT student_id, ts, amount, true FROM card_txn WHERE tx_type = '消费'),
a AS (SELECT student_id,
             CAST(SUM(amount) FILTER (NOT now) AS DOUBLE) / COUNT(DISTINCT date_trunc('week', ts)) FILTER (NOT now) AS l,
             CAST(SUM(amount) FILTER (now) AS DOUBLE) / COUNT(DISTINCT date_trunc('week', ts)) FILTER (now) AS n
      FROM t GROUP BY student_id)
SELECT student_id, l AS last_term_avg, n AS this_term_avg, n / NULLIF(l, 0) AS ratio FROM a
"""
