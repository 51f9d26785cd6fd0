"""Analytics jobs over a folder of ledger tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``card_txn.parquet`` and friends) and returns the result
DataFrame.  Jobs whose result is meant to be kept also write it as a table
under the shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (
    alerts, audits, balances, bursts, filters, groups, habits, periods, register, screening, stats,
)
from ledgerlens.plans import reports
from ledgerlens.session import job_path, run_id
from ledgerlens.sources.ledger import conform_schema, read_ledger, read_legacy
from ledgerlens.sources.tables import table_path


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, table_path(folder, "card_txn"))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return filters.purchases_only(ledger(spark, folder))


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the work folder and read it back."""
    spark = df.sparkSession
    path = job_path(spark, name, run_id())
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- scans ---------------------------------------------------------------

def ledger_scan(spark, folder):
    return ledger(spark, folder)


def conform_schema_job(spark, folder):
    return conform_schema(read_legacy(spark, table_path(folder, "legacy_txn")), ledger(spark, folder))


def purchases_only(spark, folder):
    return purchases(spark, folder)


# --- balances ------------------------------------------------------------

def running_balance(spark, folder):
    return balances.running_balance(ledger(spark, folder)).select("id", "student_id", "ts", "balance")


def latest_balance(spark, folder):
    return balances.latest_balance(ledger(spark, folder))


# --- period totals and overall figures -----------------------------------

def daily_totals(spark, folder):
    return periods.daily_totals(ledger(spark, folder))


def weekly_totals(spark, folder):
    return periods.weekly_totals(ledger(spark, folder))


def monthly_totals(spark, folder):
    return periods.monthly_totals(ledger(spark, folder))


def overall_stats(spark, folder):
    return stats.overall_stats(ledger(spark, folder))


def merchant_breakdown(spark, folder):
    return stats.merchant_breakdown(ledger(spark, folder))


def merchant_share(spark, folder):
    return stats.merchant_share(ledger(spark, folder))


def large_count(spark, folder):
    return stats.large_count(ledger(spark, folder))


def burst_count(spark, folder):
    return stats.burst_count(ledger(spark, folder))


def trailing_count(spark, folder):
    return bursts.trailing_count(ledger(spark, folder).select("id", "student_id", "ts")).select("id", "n")


def coverage_counts(spark, folder):
    return stats.coverage_counts(ledger(spark, folder))


def spending_report(spark, folder):
    return reports.spending_report(ledger(spark, folder))


# --- habits --------------------------------------------------------------

def hourly_counts(spark, folder):
    return habits.hourly_counts(purchases(spark, folder))


def meal_counts(spark, folder):
    return habits.meal_counts(purchases(spark, folder))


def weekend_weekday_avg(spark, folder):
    return habits.weekend_weekday_avg(purchases(spark, folder))


def purchase_stats(spark, folder):
    return habits.purchase_stats(purchases(spark, folder))


def peak_hours(spark, folder):
    return habits.peak_hours(purchases(spark, folder))


def top_locations(spark, folder):
    return habits.top_locations(purchases(spark, folder))


def habit_insights(spark, folder):
    return habits.habit_insights(purchases(spark, folder))


def distinct_students(spark, folder):
    return habits.distinct_students(purchases(spark, folder))


def approx_distinct_students(spark, folder):
    return habits.approx_distinct_students(purchases(spark, folder))


def approx_weekly_active_students(spark, folder):
    return habits.approx_weekly_active_students(purchases(spark, folder))


# --- screening -----------------------------------------------------------

def student_weekly_spend(spark, folder):
    return screening.student_weekly_spend(purchases(spark, folder))


def student_weekly_avg(spark, folder):
    return screening.student_weekly_avg(purchases(spark, folder))


def student_totals(spark, folder):
    return screening.student_totals(purchases(spark, folder))


def student_active_weeks(spark, folder):
    return screening.student_active_weeks(purchases(spark, folder))


def student_spend_profile(spark, folder):
    return screening.student_spend_profile(purchases(spark, folder))


def profile_with_balance(spark, folder):
    return screening.profile_with_balance(ledger(spark, folder))


def low_spend_students(spark, folder, threshold=None):
    args = {} if threshold is None else {"threshold": threshold}
    return write_table(screening.low_spend_students(ledger(spark, folder), **args), "low_spend_students")


# --- alerts --------------------------------------------------------------

def large_purchases(spark, folder):
    return alerts.large_purchases(ledger(spark, folder))


def burst_alerts(spark, folder):
    return alerts.burst_alerts(ledger(spark, folder))


def union_alerts(spark, folder):
    return alerts.union_alerts(ledger(spark, folder))


def sort_alerts(spark, folder):
    return alerts.sort_alerts(alerts.union_alerts(ledger(spark, folder))).select("type", "trigger_id", "rank")


def suspicious_records(spark, folder):
    return write_table(alerts.suspicious_records(ledger(spark, folder)), "suspicious_records")


# --- reports -------------------------------------------------------------

def report_summary(spark, folder):
    return write_table(reports.report_summary(ledger(spark, folder)), "report_summary")


def cohort_report(spark, folder, field="major"):
    return reports.cohort_report(ledger(spark, folder), field)


# --- searches ------------------------------------------------------------

def _requests(spark, folder):
    from ledgerlens.sources.tables import read_search_requests
    return read_search_requests(spark, table_path(folder, "search_requests"))


def _report_invalid(spark, folder) -> None:
    """Write the requests refused for an unparseable date to the work folder."""
    from ledgerlens.operators.search import invalid_requests
    write_table(invalid_requests(_requests(spark, folder)), "invalid_requests")


def search_attributes(spark, folder):
    from ledgerlens.operators import search
    return search.search_attributes(ledger(spark, folder), _requests(spark, folder))


def filter_time_range(spark, folder):
    from ledgerlens.operators import search
    _report_invalid(spark, folder)
    return search.filter_time_range(ledger(spark, folder), _requests(spark, folder))


def search_records(spark, folder):
    from ledgerlens.operators import search
    _report_invalid(spark, folder)
    return search.search_records(ledger(spark, folder), _requests(spark, folder))


def sort_records(spark, folder, time_asc=False):
    from ledgerlens.operators import search
    return search.sort_records(ledger(spark, folder), time_asc)


def cohort_slice(spark, folder, field="major", value="工程"):
    from ledgerlens.operators import search
    return search.cohort_slice(ledger(spark, folder), field, value)


def report_per_search(spark, folder):
    _report_invalid(spark, folder)
    return reports.report_per_search(ledger(spark, folder), _requests(spark, folder))


# --- audits --------------------------------------------------------------

def duplicate_imports(spark, folder):
    return write_table(audits.duplicate_imports(ledger(spark, folder)), "duplicate_imports")


def stale_balances(spark, folder):
    return audits.stale_balances(ledger(spark, folder))


def burst_runs(spark, folder):
    return audits.burst_runs(purchases(spark, folder))


def overdrafts(spark, folder):
    return audits.overdrafts(ledger(spark, folder))


def student_register(spark, folder):
    both = read_legacy(spark, table_path(folder, "legacy_txn")).unionByName(
        ledger(spark, folder), allowMissingColumns=True)
    return write_table(register.student_register(both), "student_register")


def habit_groups(spark, folder):
    return groups.habit_groups(purchases(spark, folder))


def term_spend_change(spark, folder):
    before = filters.purchases_only(read_legacy(spark, table_path(folder, "legacy_txn")))
    return screening.term_spend_change(before, purchases(spark, folder))


def ledger_cohort_trends(spark, folder):
    return audits.cohort_trends(purchases(spark, folder))
