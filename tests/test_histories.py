"""Reports, overdrafts, the student register and the change log on small made-up ledgers with hand-worked values."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.operators import audits, groups, register
from ledgerlens.operators.batches import CONTENT, apply_changes, change_log
from ledgerlens.operators.ids import next_id
from ledgerlens.plans import analytics, reports
from ledgerlens.sources.tables import read_ledger_changes, table_path
from tests.helpers import sf_dir
from tests.ledgers import TOP_UP, ledger, row


def at(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def week(spark):
    """Friday 2025-12-12 to Sunday 2025-12-14, two students, one top-up."""
    return ledger(spark, [
        row(1, "2025-12-12 08:15:00", 6), row(2, "2025-12-12 12:05:00", 14),
        row(3, "2025-12-12 12:10:00", 10, student_id="2025002", location="二食堂"),
        row(4, "2025-12-13 18:30:00", "250.00", merchant_type="超市", location="二食堂"),
        row(5, "2025-12-14 22:00:00", 50, location="二食堂"), row(6, "2025-12-14 09:00:00", 100, TOP_UP)])


def test_spending_report_by_hand(week):
    r = reports.spending_report(week).first()
    assert r["daily"] == {"2025-12-12": 30, "2025-12-13": 250, "2025-12-14": 150}
    assert (r["weekly"], r["monthly"]) == ({"2025-W50": 430}, {"2025-12": 430})
    assert (r["count"], r["total"], r["max"]) == (6, 430, 250) and r["avg"] == pytest.approx(430 / 6)
    assert {k: tuple(v) for k, v in r["merchants"].items()} == {"餐饮": (180, 5), "超市": (250, 1)}
    assert (r["large_count"], r["burst_count"]) == (1, 0)


def test_report_per_search_by_hand(spark, week):
    columns = spark.read.parquet(table_path(sf_dir("sf0.001"), "search_requests")).schema
    asked = [{"request_id": 1, "student_id": "2025002"}, {"request_id": 2, "student_id": "nobody"}]
    requests = spark.createDataFrame(
        [tuple({"time_asc": True, **request}.get(f.name) for f in columns) for request in asked], columns)
    found = {r["request_id"]: r for r in reports.report_per_search(week, requests).collect()}
    one, none = found[1], found[2]
    assert (one["days"], one["weeks"], one["students"], one["count"], one["total"]) == (1, 1, 1, 1, 10)
    assert (one["peak_hour"], one["lunch"], one["weekday_avg"], one["weekend_avg"]) == (12, 1, 10.0, 0.0)
    assert (none["count"], none["total"], none["peak_hour"], none["top_locations"]) == (0, 0, 0, [])


def test_overdrafts_run_over_midnight_and_end_at_zero(spark):
    rows = [row(1, "2025-12-10 10:00:00", 400), row(2, "2025-12-10 23:00:00", 150), row(3, "2025-12-11 01:00:00", 50),
            row(4, "2025-12-12 09:00:00", 100, TOP_UP), row(5, "2025-12-12 10:00:00", 1)]
    got = [tuple(r) for r in audits.overdrafts(ledger(spark, rows)).orderBy("first_id").collect()]
    assert got == [
        ("2025001", 2, at("2025-12-10 23:00:00"), at("2025-12-12 09:00:00"), Decimal("-100.00"), 2),
        ("2025001", 5, at("2025-12-12 10:00:00"), None, Decimal("-1.00"), 1)]
    assert audits.overdrafts(ledger(spark, [])).count() == 0


def test_register_keeps_versions_and_the_usual_spelling(spark):
    rows = [row(1, "2025-12-10 10:00:00", 1, name="Li Na"), row(2, "2025-12-11 10:00:00", 1, name="Li　Na"),
            row(3, "2025-12-12 10:00:00", 1, name="Li　Na"), row(4, "2025-12-13 10:00:00", 1, name="Li Na", major="法学"),
            row(5, "2025-12-14 10:00:00", 1, name="LiNa")]
    got = register.student_register(ledger(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["name"], r["major"], r["rows"]) for r in got] == [
        (1, "Li　Na", "计算机", 3), (2, "Li Na", "法学", 1), (3, "LiNa", "计算机", 1)]
    assert [r["valid_to"] for r in got] == [at("2025-12-13 10:00:00"), at("2025-12-14 10:00:00"), None]


def test_change_log_replays_both_ways(spark):
    folder = sf_dir("sf0.001")
    base = analytics.ledger(spark, folder)
    changes = read_ledger_changes(spark, table_path(folder, "ledger_changes"))
    log = change_log(base, changes, next_id(base) - 1).orderBy("batch_id", "change_id").collect()
    assert len(log) == changes.count() and {"rejected", "inserted", "updated", "deleted"} <= {r["outcome"] for r in log}

    def rows(df):
        return {r["id"]: tuple(r[c] for c in CONTENT) for r in df.collect()}

    stored = rows(base)
    state = dict(stored)
    done = [r for r in log if r["outcome"] not in ("rejected", "ignored")]
    for r in done:
        assert state.pop(r["id"], None) == (tuple(r["before"]) if r["before"] else None)
        if r["after"]:
            state[r["id"]] = tuple(r["after"])
    assert state == rows(apply_changes(base, changes, next_id(base) - 1)[0])
    for r in reversed(done):
        state.pop(r["id"], None)
        if r["before"]:
            state[r["id"]] = tuple(r["before"])
    assert state == stored


def test_habit_groups_are_near_the_best_division(spark):
    found = groups.habit_groups(analytics.purchases(spark, sf_dir("sf0.01"))).toPandas()
    points = np.log1p(found[groups.FIGURES].to_numpy(float).clip(0))
    points = (points - points.mean(0)) / np.where(points.std(0), points.std(0), 1)

    def centres_of(labels):
        return np.array([points[labels == k].mean(0) for k in np.unique(labels)])

    def distances(centres):
        return np.linalg.norm(points[:, None] - centres, axis=2)

    pick, best = np.random.default_rng(5), np.inf
    for _ in range(60):
        centres = points[pick.choice(len(points), 4, replace=False)]
        for _ in range(60):
            centres = centres_of(distances(centres).argmin(1))
        best = min(best, (distances(centres).min(1) ** 2).sum())
    labels = found["habit_group"].to_numpy()
    away = distances(centres_of(labels))
    own = away[np.arange(len(away)), labels - 1]
    assert set(labels) == {1, 2, 3, 4} and (own ** 2).sum() <= 1.05 * best
    assert (own <= 1.01 * away.min(1) + 1e-9).all()
    assert found.groupby("habit_group")["avg_amount"].mean().is_monotonic_increasing


def test_habit_groups_of_few_students(spark, week):
    bought = week.where("tx_type = '消费'")
    got = {r["student_id"]: tuple(r)[1:] for r in groups.habit_groups(bought).collect()}
    assert got == {"2025001": (1, 1, 1, 80.0, 2), "2025002": (0, 1, 0, 10.0, 1)}
    assert groups.habit_groups(bought.limit(0)).count() == 0
