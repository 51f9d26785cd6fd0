"""Semantic rules of the ledger operators on small hand-made inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import alerts, balances, bursts, periods, screening, search, stats
from ledgerlens.operators.ranking import global_rank
from ledgerlens.plans import reports
from tests.ledgers import PURCHASE, REFUND, TOP_UP, ledger, row


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_trailing_window_is_open_on_the_left_and_ends_at_the_row(spark):
    times = ["10:00:00", "10:05:00", "10:10:00", "10:10:00", "10:10:00", "10:20:00"]
    L = ledger(spark, [row(i + 1, f"2025-12-10 {t}", i + 1) for i, t in enumerate(times)])
    assert by_id(bursts.trailing_count(L), "n") == [1, 2, 2, 3, 4, 1]
    assert stats.burst_count(L).first()["burst_count"] == 2


def test_burst_alert_takes_the_first_purchase_at_that_second(spark):
    times = ["10:00:00", "10:05:00", "10:10:00", "10:10:00", "10:10:00", "10:20:00"]
    L = ledger(spark, [row(i + 1, f"2025-12-10 {t}", i + 1) for i, t in enumerate(times)])
    got = alerts.burst_alerts(L).orderBy("trigger_id").collect()
    assert [(r["trigger_id"], r["id"], r["amount"], r["desc"]) for r in got] == [
        (4, 3, Decimal("3.00"), "10分内 3 次"), (5, 3, Decimal("3.00"), "10分内 4 次")]


def test_large_alert_precedes_burst_alert_at_the_same_time(spark):
    L = ledger(spark, [row(1, "2025-12-10 10:00:00", 5), row(2, "2025-12-10 10:01:00", 5),
                       row(3, "2025-12-10 10:02:00", 300)])
    got = alerts.suspicious_records(L).orderBy("rank").collect()
    assert [(r["type"], r["trigger_id"], r["rank"]) for r in got] == [("大额消费", 3, 1), ("高频消费", 3, 2)]
    assert got[0]["desc"] == "单笔 > 200.0"


def test_top_ups_count_in_the_report_but_never_alert(spark):
    L = ledger(spark, [row(1, "2025-12-10 10:00:00", 300, TOP_UP)])
    s = reports.report_summary(L).first()
    assert (s["total"], s["large_count"], s["students"]) == (Decimal("300.00"), 1, 0)
    assert alerts.suspicious_records(L).count() == 0


def test_days_with_no_positive_total_are_dropped(spark):
    L = ledger(spark, [row(1, "2025-12-10 10:00:00", 10), row(2, "2025-12-10 11:00:00", -10),
                       row(3, "2025-12-11 11:00:00", 5)])
    assert [str(r["day"]) for r in periods.daily_totals(L).collect()] == ["2025-12-11"]


def test_week_labels_use_the_calendar_year_of_the_sunday(spark):
    L = ledger(spark, [row(1, "2022-12-28 10:00:00", 1), row(2, "2023-12-27 10:00:00", 1),
                       row(3, "2025-12-14 10:00:00", 1), row(4, "2025-12-15 10:00:00", 1)])
    got = {str(r["week_start"]): r["week_label"] for r in periods.weekly_totals(L).collect()}
    assert got == {"2022-12-26": "2023-W52", "2023-12-25": "2023-W52",
                   "2025-12-08": "2025-W50", "2025-12-15": "2025-W51"}
    weekly = reports.spending_report(L).first()["weekly"]
    assert weekly["2023-W52"] == Decimal("1.00") and len(weekly) == 3


def test_running_balance_signs_by_type(spark):
    L = ledger(spark, [row(1, "2025-12-10 10:00:00", 20, PURCHASE), row(2, "2025-12-10 11:00:00", 100, TOP_UP),
                       row(3, "2025-12-10 12:00:00", 5, REFUND), row(4, "2025-12-10 13:00:00", 600, "补助")])
    got = by_id(balances.running_balance(L), "balance")
    assert got == [Decimal("480.00"), Decimal("580.00"), Decimal("585.00"), Decimal("-15.00")]


def test_running_balance_is_the_same_with_every_card_split(spark):
    rows = [row(i, f"2025-12-{10 + i % 5} {i % 24:02d}:{i % 60:02d}:00", i % 17 + 1,
                [PURCHASE, TOP_UP, REFUND][i % 3], student_id=str(i % 3)) for i in range(1, 400)]
    L = ledger(spark, rows)
    whole = by_id(balances.running_balance(L, chunk_seconds=10 ** 9), "balance")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        split = by_id(balances.running_balance(L, chunk_seconds=60), "balance")
        counts = by_id(bursts.trailing_count(L, 30), "n")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert whole == split
    assert counts == by_id(bursts.trailing_count(L, 30), "n")


def test_current_balance_is_the_stored_value_of_the_newest_row(spark):
    L = ledger(spark, [row(1, "2025-12-10 10:00:00", 20, balance=480),
                       row(2, "2025-12-11 10:00:00", 300, TOP_UP, balance=777),
                       row(3, "2025-12-11 10:00:00", 1, student_id="x", balance=None)])
    got = {r["student_id"]: r["current_balance"] for r in balances.latest_balance(L).collect()}
    assert got == {"2025001": Decimal("777.00"), "x": None}


def test_weekly_average_ignores_empty_weeks_and_is_strict(spark):
    L = ledger(spark, [row(1, "2025-12-01 10:00:00", 100), row(2, "2025-12-15 10:00:00", 100),
                       row(3, "2025-12-01 10:00:00", 140, student_id="b")])
    low = screening.low_spend_students(L).collect()
    assert [(r["student_id"], r["weekly_avg"], r["weeks_count"]) for r in low] == [("2025001", 100.0, 2)]


def test_a_change_of_major_gives_two_profiles_with_shared_totals(spark):
    L = ledger(spark, [row(1, "2025-12-01 10:00:00", 50, major="a"), row(2, "2025-12-02 10:00:00", 60, major="b")])
    got = sorted((r["major"], r["weekly_avg"], r["total_amount"]) for r in screening.student_spend_profile(L).collect())
    assert got == [("a", 50.0, Decimal("110.00")), ("b", 60.0, Decimal("110.00"))]


@pytest.mark.parametrize("term,expected", [("a_C", {1}), ("äb", set()), ("a\\b", {3}), ("%", {1, 2, 3}),
                                           ("ÄB", {2})])
def test_search_terms_fold_ascii_only_and_have_no_escape(spark, term, expected):
    L = ledger(spark, [row(1, "2025-12-01 10:00:00", 1, name="Abc"), row(2, "2025-12-01 10:00:00", 1, name="ÄB"),
                       row(3, "2025-12-01 10:00:00", 1, name="a\\b")])
    req = spark.createDataFrame([(1, None, f" {term} ", None, None, None, None, False)],
                                "request_id bigint, student_id string, name string, major string, grade string, "
                                "start_date string, end_date string, time_asc boolean")
    assert {r["id"] for r in search.search_attributes(L, req).collect()} == expected


def test_date_bounds_are_inclusive_and_bad_dates_invalidate(spark):
    L = ledger(spark, [row(1, "2025-12-01 23:59:59", 1), row(2, "2025-12-02 00:00:00", 1)])
    req = spark.createDataFrame([(1, "2025-12-1", "2025-12-01"), (2, "junk", None), (3, "2025-12-02", "2025-12-01")],
                                "request_id bigint, start_date string, end_date string")
    for c in ("student_id", "name", "major", "grade"):
        req = req.withColumn(c, F.lit(None).cast("string"))
    req = req.withColumn("time_asc", F.lit(True))
    got = {(r["request_id"], r["id"]) for r in search.filter_time_range(L, req).collect()}
    assert got == {(1, 1)}
    assert [r["request_id"] for r in search.invalid_requests(req).collect()] == [2]


def test_names_sort_by_code_point(spark):
    L = ledger(spark, [row(1, "2025-12-01 10:00:00", 1, name="阿"), row(2, "2025-12-01 10:00:00", 1, name="张")])
    assert by_id(search.sort_records(L), "rank") == [2, 1]


def test_money_is_exact(spark):
    L = ledger(spark, [row(1, "2025-12-10 12:00:00", "200.00"), row(2, "2025-12-10 12:00:00", "200.01")])
    assert [r["id"] for r in alerts.large_purchases(L).collect()] == [2]


def test_global_rank_is_dense_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(F.col("id"), (F.col("id") % 13).alias("g"))
    ranked = global_rank(df, [F.col("id").desc()], "rank", group_cols=["g"]).collect()
    for r in ranked:
        expected = len([x for x in range(r["id"], 5000) if x % 13 == r["g"]])
        assert r["rank"] == expected
