"""Reviews of the stored ledger: repeated rows, wrong balances, rapid runs and cohort spending over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import BURST_MIN_COUNT, BURST_WINDOW_MINUTES, LEDGER_COLUMNS, MONEY
from ledgerlens.functions.dates import epoch_seconds, week_start
from ledgerlens.functions.money import money_lit
from ledgerlens.operators.balances import running_balance
from ledgerlens.operators.bursts import trailing_count
from ledgerlens.operators.skew import HOT, mark_hot
from ledgerlens.session import written

CONTENT = [c for c in LEDGER_COLUMNS if c not in ("id", "balance")]
DAY_SECONDS = 86_400


def duplicate_imports(ledger: DataFrame) -> DataFrame:
    """Each row that repeats another's content, with the lowest id that has it; balances may differ."""
    # Rows whose content has a hash of its own repeat nothing; few rows are left to compare in full.
    hashed = ledger.withColumn("_hash", F.xxhash64(*CONTENT))
    shared = hashed.groupBy("_hash").count().where("count > 1")
    ledger = written(hashed.join(shared, "_hash", "left_semi").select(*LEDGER_COLUMNS), "alike_rows")
    first = (ledger.groupBy(*CONTENT).agg(F.min("id").alias("original_id"), F.max("id").alias("_last"))
             .where("original_id <> _last").drop("_last"))
    # The balance of the original is looked up by id, so that no group of copies is gathered.
    balances = ledger.select(F.col("id").alias("original_id"), F.col("balance").alias("original_balance"))
    originals = first.join(balances, "original_id").select(
        "original_id", "original_balance", *[F.col(c).alias(f"_{c}") for c in CONTENT])
    same = F.lit(True)
    for c in CONTENT:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (ledger.join(originals, same).where("id <> original_id")
            .select(F.col("id").alias("copy_id"), "original_id", *CONTENT, "original_balance",
                    F.col("balance").alias("copy_balance")))


def stale_balances(ledger: DataFrame) -> DataFrame:
    """Rows whose stored balance is null or not the recomputed one; ``starts`` marks where a card's error changes."""
    rows = ledger.select("id", "student_id", "ts", "amount", "tx_type", F.col("balance").alias("stored"))
    compared = (running_balance(rows, out="recomputed").drop("amount", "tx_type")
                .withColumn("difference", (F.col("stored") - F.col("recomputed")).cast(MONEY)))
    # Cards with very many rows are read day by day; each day takes over the error the day before ended with.
    days = mark_hot(compared, ["student_id"]).withColumn(
        "_day", F.when(F.col(HOT), F.floor(epoch_seconds(F.col("ts")) / DAY_SECONDS)).otherwise(0)).drop(HOT)
    before_day = Window.partitionBy("student_id").orderBy("_day")
    ends = (days.groupBy("student_id", "_day")
            .agg(F.max_by(F.struct("difference"), F.struct("ts", "id")).alias("_end"))
            .select("student_id", "_day", F.lag("_end").over(before_day).alias("_carried")))
    before = F.lag(F.struct("difference")).over(Window.partitionBy("student_id", "_day").orderBy("ts", "id"))
    known = (days.withColumn("_before", before).join(ends, ["student_id", "_day"])
             .withColumn("_before", F.coalesce("_before", "_carried", F.struct(money_lit("0").alias("difference")))))
    return (known.withColumn("starts", ~F.col("difference").eqNullSafe(F.col("_before.difference")))
            .where("stored is null or stored <> recomputed")
            .select("id", "student_id", "ts", "stored", "recomputed", "difference", "starts"))


def burst_runs(purchases: DataFrame, window_minutes: int = BURST_WINDOW_MINUTES,
               min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Runs of purchases, each less than the window after the one before, that hold a rapid-purchase alert."""
    counted = trailing_count(purchases.select("id", "student_id", "ts", "amount"), window_minutes)
    # Cards with very many rows are read day by day.  Runs that go on past midnight are joined afterwards: a card has no
    # more runs than windows fit its time, however many its rows.
    days = mark_hot(counted, ["student_id"]).withColumn(
        "_day", F.when(F.col(HOT), F.floor(epoch_seconds(F.col("ts")) / DAY_SECONDS)).otherwise(0))

    def numbered(df: DataFrame, parts: list[str], first: str, last: str) -> DataFrame:
        in_time = Window.partitionBy(*parts).orderBy(first, last)
        gap = epoch_seconds(F.col(first)) - epoch_seconds(F.lag(last).over(in_time))
        return (df.withColumn("_begins", F.coalesce((gap >= 60 * window_minutes).cast("int"), F.lit(1)))
                .withColumn("_run", F.sum("_begins").over(in_time)))

    pieces = numbered(days, ["student_id", "_day"], "ts", "ts").groupBy("student_id", "_day", "_run").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("purchases"),
        F.sum("amount").alias("total"), F.count_if(F.col("n") >= min_count).alias("alerts")).drop("_run")
    runs = numbered(pieces, ["student_id"], "first_ts", "last_ts").groupBy("student_id", "_run").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("purchases").alias("purchases"),
        F.sum("total").cast(MONEY).alias("total"), F.sum("alerts").alias("alerts"))
    return runs.where("alerts > 0").drop("_run")


def overdrafts(ledger: DataFrame) -> DataFrame:
    """Each longest run of a card's rows with a recomputed balance below zero, and when the card was back at zero or above.

    ``ended`` is null while the card's last row is still below zero.
    """
    rows = running_balance(ledger.select("id", "student_id", "ts", "amount", "tx_type")).withColumn(
        "below", F.coalesce(F.col("balance") < 0, F.lit(False)))
    # Cards with very many rows are read day by day, and the pieces of a stretch are joined afterwards.
    days = mark_hot(rows, ["student_id"]).select(
        "student_id", F.when(F.col(HOT), F.floor(epoch_seconds(F.col("ts")) / DAY_SECONDS)).otherwise(0).alias("_day"),
        F.struct("ts", "id").alias("first"), "below", F.col("balance").alias("lowest"), F.lit(1).alias("rows"))

    def stretches(df: DataFrame, *parts: str) -> DataFrame:
        in_time = Window.partitionBy(*parts).orderBy("first")
        turns = (~F.col("below").eqNullSafe(F.lag("below").over(in_time))).cast("int")
        return (df.withColumn("_turns", turns).withColumn("_stretch", F.sum("_turns").over(in_time))
                .groupBy(*parts, "_stretch", "below")
                .agg(F.min("first").alias("first"), F.min("lowest").alias("lowest"), F.sum("rows").alias("rows")))

    whole = stretches(stretches(days, "student_id", "_day"), "student_id")
    after = F.lead("first.ts").over(Window.partitionBy("student_id").orderBy("first"))
    return whole.withColumn("ended", after).where("below").select(
        "student_id", F.col("first.id").alias("first_id"), F.col("first.ts").alias("began"), "ended", "lowest", "rows")


def upload_overlap(files: DataFrame, parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per uploaded file: its accepted records, and how many are in the ledger, in an earlier record, or in neither.

    ``parsed`` holds the records of ``files``.  Records are the same when all fields but the balance are.
    """
    held = (parsed.where("usable and reason is null").groupBy("file_name", "uploaded_at", *CONTENT)
            .agg(F.count("*").alias("n")))
    nowhere = F.lit(None).cast("struct<uploaded_at:timestamp_ntz,file_name:string>")
    known = (held.select(*CONTENT, F.struct("uploaded_at", "file_name").alias("at"), F.lit(False).alias("stored"))
             .union(ledger.select(*CONTENT, nowhere, F.lit(True)))
             .groupBy(*CONTENT).agg(F.min("at").alias("_first"), F.max("stored").alias("_stored"))
             .where("_first is not null").select("_first", "_stored", *[F.col(c).alias(f"_{c}") for c in CONTENT]))
    same = F.lit(True)
    for c in CONTENT:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    new = F.expr("_first.file_name = file_name")
    counts = held.join(known, same).groupBy("file_name").agg(
        F.sum("n").alias("accepted"), F.sum(F.when(F.col("_stored"), F.col("n"))).alias("in_ledger"),
        F.sum(F.col("n") - new.cast("int")).alias("repeated"), F.count_if(new & ~F.col("_stored")).alias("fresh"))
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "in_ledger", "repeated", "fresh")]
    return files.select("file_name").join(counts, "file_name", "left").select("file_name", *figures)


def cohort_trends(purchases: DataFrame) -> DataFrame:
    """Purchase totals per major, grade and week; rank 1 spent least per student that week."""
    weeks = purchases.groupBy("major", "grade", week_start(F.col("ts")).alias("week_start")).agg(
        F.sum("amount").cast(MONEY).alias("total"), F.count_distinct("student_id").alias("students"))
    # Decimal division keeps enough places to tell any two means apart.
    least_first = Window.partitionBy("week_start").orderBy(F.col("total") / F.col("students").cast("decimal(18,0)"))
    return weeks.select("major", "grade", "week_start", "total", "students",
                        (F.col("total").cast("double") / F.col("students")).alias("per_student"),
                        F.rank().over(least_first).alias("rank"))


_SHARED = ", ".join(CONTENT)

DUPLICATE_IMPORTS_SQL = f"""
SELECT id AS copy_id, first AS original_id, {_SHARED}, first_balance AS original_balance, balance AS copy_balance
FROM (SELECT *, MIN(id) OVER w AS first, FIRST_VALUE(balance) OVER (w ORDER BY id) AS first_balance
      FROM card_txn WINDOW w AS (PARTITION BY {_SHARED}))
WHERE id <> first
"""

STALE_BALANCES_SQL = """
WITH r AS (
  SELECT id, student_id, ts, balance AS stored,
         CAST(500.00 + SUM(CASE WHEN tx_type IN ('充值', '退款') THEN amount ELSE -amount END)
              OVER (PARTITION BY student_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS recomputed
  FROM card_txn),
d AS (SELECT *, stored - recomputed AS difference, row_number() OVER w AS n,
             LAG(stored - recomputed) OVER w AS before
      FROM r WINDOW w AS (PARTITION BY student_id ORDER BY ts, id))
SELECT id, student_id, ts, stored, recomputed, difference,
       difference IS DISTINCT FROM CASE WHEN n = 1 THEN 0 ELSE before END AS starts
FROM d WHERE stored IS NULL OR stored <> recomputed
"""

BURST_RUNS_SQL = """
WITH p AS (SELECT *, epoch(ts) AS s FROM card_txn WHERE tx_type = '消费'),
g AS (SELECT *, CASE WHEN s - LAG(s) OVER (PARTITION BY student_id ORDER BY ts, id) < 600 THEN 0 ELSE 1 END AS new,
             (SELECT COUNT(*) FROM p q WHERE q.student_id = p.student_id AND q.s > p.s - 600
                                         AND (q.ts, q.id) <= (p.ts, p.id)) AS n FROM p),
r AS (SELECT *, SUM(new) OVER (PARTITION BY student_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT student_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS purchases, SUM(amount) AS total,
       COUNT(*) FILTER (WHERE n >= 3) AS alerts
FROM r GROUP BY student_id, run HAVING alerts > 0
"""

OVERDRAFTS_SQL = """
WITH b AS (
  SELECT id, student_id, ts,
         CAST(500.00 + SUM(CASE WHEN tx_type IN ('充值', '退款') THEN amount ELSE -amount END)
              OVER (PARTITION BY student_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
  FROM card_txn),
n AS (SELECT *, LEAD(ts) OVER w AS next_ts, COUNT(*) FILTER (WHERE balance >= 0) OVER (w ROWS UNBOUNDED PRECEDING) AS run
      FROM b WINDOW w AS (PARTITION BY student_id ORDER BY ts, id))
SELECT student_id, arg_min(id, (ts, id)) AS first_id, MIN(ts) AS began, MAX({'at': (ts, id), 'next': next_ts}).next AS ended,
       MIN(balance) AS lowest, COUNT(*) AS rows
FROM n WHERE balance < 0 GROUP BY student_id, run
"""

COHORT_TRENDS_SQL = """
SELECT *, CAST(total AS DOUBLE) / students AS per_student,
       CAST(RANK() OVER (PARTITION BY week_start ORDER BY CAST(total * 100 AS BIGINT) / students) AS INTEGER) AS rank
FROM (SELECT major, grade, CAST(date_trunc('week', ts) AS DATE) AS week_start, SUM(amount) AS total,
             COUNT(DISTINCT student_id) AS students
      FROM card_txn WHERE tx_type = '消费' GROUP BY ALL)
"""
