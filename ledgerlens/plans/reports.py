"""The application's reports: the spending report and the flat summary row.

:func:`summary_figures` computes the summary for the whole input or for every
group of ``by`` columns at once (a cohort, a saved search).  The ledger is
summed once into hourly activity, which is written and gives every figure but
the distinct students and the rapid runs; the figures are joined on ``by``.
The per-card trailing window is partitioned by ``by`` and the card, so each
group's runs see only its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    BURST_MIN_COUNT, BURST_WINDOW_MINUTES, LARGE_THRESHOLD, TOP_LOCATIONS_K,
)
from ledgerlens.functions.dates import hour_of_day
from ledgerlens.functions.money import money_lit, money_sum
from ledgerlens.operators.activity import counts_per, habit_columns, hourly_activity, overall_columns
from ledgerlens.operators.filters import purchases_only
from ledgerlens.operators.habits import top_k
from ledgerlens.operators.periods import daily_totals, monthly_totals, weekly_totals
from ledgerlens.operators.search import TERM_FIELDS, parse_requests, search_matches
from ledgerlens.operators.stats import burst_count, one_row
from ledgerlens.session import written

SUMMARY_COLUMNS = [
    "days", "weeks", "students", "count", "total", "avg", "max", "peak_hour", "weekend_avg",
    "weekday_avg", "weekend_higher", "breakfast", "lunch", "dinner", "other", "top_locations",
    "large_count", "burst_count",
]

_ZERO_TYPES = {
    "days": "bigint", "weeks": "bigint", "students": "bigint", "count": "bigint", "avg": "double",
    "peak_hour": "int", "weekend_avg": "double", "weekday_avg": "double", "breakfast": "bigint",
    "lunch": "bigint", "dinner": "bigint", "other": "bigint", "large_count": "bigint", "burst_count": "bigint",
}


def _grouped(df: DataFrame, by: Sequence[str], *cols: Column) -> DataFrame:
    return df.groupBy(*by).agg(*cols) if by else df.agg(*cols)


def _pairs_array(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("rank", "location", "count")))
    pairs = F.transform(ordered, lambda s: F.struct(s["location"].alias("location"), s["count"].alias("count")))
    return _grouped(ranked, by, pairs.alias("top_locations"))


def summary_figures(
    ledger: DataFrame,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    threshold: Decimal = LARGE_THRESHOLD,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
) -> DataFrame:
    """The summary report figures, overall or per ``by`` group.

    ``groups`` lists every group that must appear (with zeros when it has no
    rows); by default the groups present in ``ledger``.
    """
    by = list(by)
    activity = written(hourly_activity(ledger, [*by, "tx_type", "location"], threshold), "activity")
    bought = purchases_only(activity)
    overall = _grouped(activity, by, *overall_columns())
    habits = _grouped(bought, by, *habit_columns())
    students = _grouped(purchases_only(ledger), by, F.count_distinct("student_id").alias("students"))
    days = _grouped(daily_totals(activity, by), by, F.count(F.lit(1)).alias("days"))
    weeks = _grouped(weekly_totals(activity, by), by, F.count(F.lit(1)).alias("weeks"))
    per_hour = counts_per(bought, by, hour_of_day(F.col("ts")).alias("hour"))
    peak = top_k(per_hour, [F.desc("count"), F.asc("hour")], 1, by).select(*by, F.col("hour").alias("peak_hour"))
    per_place = counts_per(bought, by, "location")
    places = _pairs_array(top_k(per_place, [F.desc("count"), F.asc("location")], TOP_LOCATIONS_K, by), by)
    bursts = burst_count(ledger, window_minutes, min_count, by)

    parts = [overall, habits, students, days, weeks, peak, places, bursts]
    if not by:
        # Global aggregates always hold one row; peak and places may be empty.
        peak = peak.agg(F.first("peak_hour").alias("peak_hour"))
        out = one_row(overall, habits, students, days, weeks, peak, places, bursts)
    else:
        out = groups.select(*by).distinct() if groups is not None else overall.select(*by)
        for part in parts:
            out = out.join(part, by, "left")
    fill = {c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in _ZERO_TYPES.items()}
    fill["total"] = F.coalesce(F.col("total"), money_lit("0"))
    fill["max"] = F.coalesce(F.col("max"), money_lit("0"))
    fill["top_locations"] = F.coalesce(
        F.col("top_locations"),
        F.array().cast("array<struct<location:string,count:bigint>>"))
    out = out.select(*by, *[fill.get(c, F.col(c)).alias(c) if c in fill else F.col(c) for c in SUMMARY_COLUMNS
                            if c != "weekend_higher"])
    out = out.withColumn("weekend_higher", F.col("weekend_avg") > F.col("weekday_avg"))
    return out.select(*by, *[F.col(c) for c in SUMMARY_COLUMNS]).withColumn(
        "peak_hour", F.col("peak_hour").cast("int"))


def spending_report(
    ledger: DataFrame,
    threshold: Decimal = LARGE_THRESHOLD,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
) -> DataFrame:
    """One row: period maps, overall figures, merchant map and anomaly counts.

    Two weeks can share a label; the later week's total wins in the map.
    """
    activity = written(hourly_activity(ledger, ["merchant_type"], threshold), "activity")
    daily = daily_totals(activity).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("day").cast("string"), F.col("total")))).alias("daily"))
    weekly = (weekly_totals(activity)
              .groupBy("week_label").agg(F.max_by("total", "week_start").alias("total"))
              .agg(F.map_from_entries(F.collect_list(F.struct("week_label", "total"))).alias("weekly")))
    monthly = monthly_totals(activity).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("monthly"))
    per_type = activity.groupBy("merchant_type").agg(
        money_sum(F.col("amount")).alias("total"), F.sum("rows").alias("count"))
    merchants = per_type.agg(F.map_from_entries(F.collect_list(
        F.struct("merchant_type", F.struct("total", "count")))).alias("merchants"))
    overall = activity.agg(*overall_columns())
    bursts = burst_count(ledger, window_minutes, min_count)
    out = one_row(daily, weekly, monthly, overall, merchants, bursts)
    return out.select("daily", "weekly", "monthly", "count", "total", "avg", "max", "merchants",
                      "large_count", "burst_count")


def report_summary(ledger: DataFrame, **params) -> DataFrame:
    """The figures of the text report as one flat row."""
    return summary_figures(ledger, **params)


def cohort_report(ledger: DataFrame, field: str = "major", **params) -> DataFrame:
    """The summary report for every exact value of ``field``, each on its own rows."""
    if field not in ("major", "grade", "student_id"):
        raise ValueError(f"cohort field must be major, grade or student_id, not {field!r}")
    tagged = ledger.withColumn("cohort", F.col(field))
    return summary_figures(tagged, by=["cohort"], **params)


def _report_sql(src: str, by: str = "") -> str:
    """Reference SQL for the summary figures over the rows of ``src`` (optionally per ``by``)."""
    g = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    on = f"USING ({by})" if by else "ON TRUE"
    base = f"SELECT {g}COUNT(*) AS c FROM {src} {grp}"
    from ledgerlens.operators.bursts import trailing_count_sql
    part = f"{by}, student_id" if by else "student_id"
    tc = trailing_count_sql(src).replace("PARTITION BY student_id", f"PARTITION BY {part}")
    if by:
        tc = tc.replace("SELECT id, student_id, ts,", f"SELECT {by}, id, student_id, ts,")
    return f"""
WITH src AS (SELECT * FROM {src}),
p AS (SELECT * FROM src WHERE tx_type = '消费'),
o AS (SELECT {g}COUNT(*) AS count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total,
             CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg, MAX(amount) AS max,
             COUNT(*) FILTER (WHERE amount > 200.00) AS large_count FROM src {grp}),
h AS (SELECT {g}COUNT(DISTINCT student_id) AS students,
             COALESCE(CAST(SUM(amount) FILTER (WHERE isodow(ts) >= 6) AS DOUBLE)
                      / NULLIF(COUNT(*) FILTER (WHERE isodow(ts) >= 6), 0), 0.0) AS weekend_avg,
             COALESCE(CAST(SUM(amount) FILTER (WHERE isodow(ts) < 6) AS DOUBLE)
                      / NULLIF(COUNT(*) FILTER (WHERE isodow(ts) < 6), 0), 0.0) AS weekday_avg,
             COUNT(*) FILTER (WHERE hour(ts) BETWEEN 6 AND 9) AS breakfast,
             COUNT(*) FILTER (WHERE hour(ts) BETWEEN 11 AND 13) AS lunch,
             COUNT(*) FILTER (WHERE hour(ts) BETWEEN 17 AND 19) AS dinner,
             COUNT(*) FILTER (WHERE NOT (hour(ts) BETWEEN 6 AND 9 OR hour(ts) BETWEEN 11 AND 13
                                         OR hour(ts) BETWEEN 17 AND 19)) AS other
      FROM p {grp}),
d AS (SELECT {g}COUNT(*) AS days FROM (SELECT {g}CAST(ts AS DATE) FROM src GROUP BY {g}CAST(ts AS DATE)
                                      HAVING SUM(amount) > 0) {grp}),
w AS (SELECT {g}COUNT(*) AS weeks FROM (SELECT {g}date_trunc('week', ts) FROM src
                                       GROUP BY {g}date_trunc('week', ts) HAVING SUM(amount) > 0) {grp}),
hr AS (SELECT {g}hour(ts) AS hour, COUNT(*) AS n FROM p GROUP BY {g}hour(ts)),
pk AS (SELECT {g}arg_max(hour, (n, -hour)) AS peak_hour FROM hr {grp}),
lc AS (SELECT {g}location, COUNT(*) AS n FROM p GROUP BY {g}location),
lr AS (SELECT *, row_number() OVER ({'PARTITION BY ' + by if by else ''} ORDER BY n DESC, location) AS r FROM lc),
tl AS (SELECT {g}list({{'location': location, 'count': n}} ORDER BY r) AS top_locations FROM lr WHERE r <= 5 {grp}),
b AS (SELECT {g}COUNT(*) FILTER (WHERE n >= 3) AS burst_count FROM ({tc}) {grp})
SELECT {g}COALESCE(d.days, 0) AS days, COALESCE(w.weeks, 0) AS weeks, COALESCE(h.students, 0) AS students,
       COALESCE(o.count, 0) AS count, COALESCE(o.total, 0) AS total, COALESCE(o.avg, 0.0) AS avg,
       COALESCE(o.max, 0) AS max, COALESCE(pk.peak_hour, 0) AS peak_hour,
       COALESCE(h.weekend_avg, 0.0) AS weekend_avg, COALESCE(h.weekday_avg, 0.0) AS weekday_avg,
       COALESCE(h.weekend_avg, 0.0) > COALESCE(h.weekday_avg, 0.0) AS weekend_higher,
       COALESCE(h.breakfast, 0) AS breakfast, COALESCE(h.lunch, 0) AS lunch, COALESCE(h.dinner, 0) AS dinner,
       COALESCE(h.other, 0) AS other, COALESCE(tl.top_locations, []) AS top_locations,
       COALESCE(o.large_count, 0) AS large_count, COALESCE(b.burst_count, 0) AS burst_count
FROM o LEFT JOIN h {on} LEFT JOIN d {on} LEFT JOIN w {on} LEFT JOIN pk {on} LEFT JOIN tl {on} LEFT JOIN b {on}
"""


REPORT_SUMMARY_SQL = _report_sql("card_txn")
COHORT_REPORT_SQL = _report_sql("(SELECT *, major AS cohort FROM card_txn)", by="cohort")


def report_per_search(ledger: DataFrame, requests: DataFrame, **params) -> DataFrame:
    """The summary report on the rows of every valid saved search (searching first).

    A request matching nothing gives zeros; requests with an unparseable date
    give no row (see :func:`ledgerlens.operators.search.invalid_requests`).
    """
    used = ledger.select("id", *TERM_FIELDS, "ts", "amount", "location", "tx_type")
    # Every figure reads the matches; they are found once.
    rows = written(search_matches(used, requests).drop("q_time_asc"), "matches")
    valid = parse_requests(requests).where(F.col("valid")).select("request_id")
    return summary_figures(rows, by=["request_id"], groups=valid, **params)
