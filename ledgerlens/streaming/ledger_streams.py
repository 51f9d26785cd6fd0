"""Streaming versions of the daily totals, running balances, alerts and imports.

Every job reads its input with ``spark.readStream`` and processes each
micro-batch with batch DataFrame operators inside ``foreachBatch``; results
go to an :class:`~ledgerlens.streaming.epochs.EpochLog` so restarts neither
lose nor repeat work.  Rows may arrive late (a row's time can be weeks older
than rows already seen): each micro-batch recomputes exactly what its rows
can change and re-emits those results, and readers keep the latest emission.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (
    BURST_MIN_COUNT, BURST_WINDOW_MINUTES, LARGE_THRESHOLD, MONEY, OPENING_BALANCE,
)
from ledgerlens.functions.dates import day
from ledgerlens.functions.money import signed_amount
from ledgerlens.operators import ids
from ledgerlens.operators.alerts import ALERT_COLUMNS, ALERT_FIELDS, burst_alerts, large_purchases
from ledgerlens.operators.balances import running_balance
from ledgerlens.operators.filters import purchases_only
from ledgerlens.session import written
from ledgerlens.sources import csv_import
from ledgerlens.sources.ledger import conform_ledger
from ledgerlens.streaming.epochs import EpochLog

ROW_DDL = "id bigint, student_id string, ts timestamp_ntz, amount decimal(18,2), tx_type string"
BALANCE_DDL = "id bigint, student_id string, ts timestamp_ntz, balance decimal(18,2)"
ALERT_DDL = ("type string, trigger_id bigint, id bigint, student_id string, name string, major string, "
             "ts timestamp_ntz, amount decimal(18,2), tx_type string, location string, desc string")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append") -> None:
    """Run ``handler`` on every micro-batch until the source is drained, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# --- daily totals -------------------------------------------------------

def stream_daily_totals(rows: DataFrame, root: str) -> None:
    """Keep exact per-day sums in Spark's state store; each batch emits the days it changed."""
    log = EpochLog(rows.sparkSession, root)
    sums = rows.groupBy(day(F.col("ts")).alias("day")).agg(F.sum("amount").cast(MONEY).alias("total"))

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = log.begin()
        log.write(batch, "days", epoch, attempt)
        log.mark(epoch, attempt)

    _run(sums, handle, f"{root}/_checkpoint", "update")


def daily_totals_result(spark: SparkSession, root: str) -> DataFrame:
    days = EpochLog(spark, root).read("days", "day date, total decimal(18,2)")
    latest = days.groupBy("day").agg(F.max_by("total", "epoch").alias("total"))
    return latest.where(F.col("total") > 0)


# --- running balances ----------------------------------------------------

def _order_key():
    return F.struct(F.col("ts"), F.col("id"))


def stream_running_balance(rows: DataFrame, root: str, opening: Decimal = OPENING_BALANCE) -> None:
    """Per micro-batch, recompute each touched card from its earliest new row onwards.

    The card's balance just before that row is the opening balance plus the
    signed sum of its earlier rows (an aggregate, no sort); only the tail from
    the earliest new row is re-sorted and re-emitted.
    """
    spark = rows.sparkSession
    log = EpochLog(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = log.begin()
        new = batch.select("id", "student_id", "ts", "amount", "tx_type")
        log.write(new, "seen", epoch, attempt)
        starts = new.groupBy("student_id").agg(F.min(_order_key()).alias("_start"))
        prior = log.read("seen", ROW_DDL, before=epoch).drop("epoch").join(starts, "student_id", "inner")
        before = prior.where(_order_key() < F.col("_start"))
        opening_sum = before.groupBy("student_id").agg(
            F.sum(signed_amount(F.col("tx_type"), F.col("amount"))).alias("brought"))
        tail = prior.where(_order_key() >= F.col("_start")).drop("_start").unionByName(new)
        # The balances read the rows several times; earlier rows are searched for them once.
        out = running_balance(written(tail, "tail"), opening, brought=opening_sum).select("id", "student_id", "ts", "balance")
        log.write(out, "balances", epoch, attempt)
        log.mark(epoch, attempt)

    _run(rows, handle, f"{root}/_checkpoint")


def running_balance_result(spark: SparkSession, root: str) -> DataFrame:
    emitted = EpochLog(spark, root).read("balances", BALANCE_DDL)
    latest = emitted.groupBy("id").agg(F.max_by(F.struct("student_id", "ts", "balance"), "epoch").alias("_l"))
    return latest.select("id", "_l.student_id", "_l.ts", "_l.balance")


# --- suspicious records ----------------------------------------------------

def stream_suspicious_records(
    rows: DataFrame,
    root: str,
    threshold: Decimal = LARGE_THRESHOLD,
    window_minutes: int = BURST_WINDOW_MINUTES,
    min_count: int = BURST_MIN_COUNT,
) -> None:
    """Per micro-batch, re-screen each touched card from one window before its earliest new row.

    A new row can raise the trailing count of the card's rows at or after its
    own time, and change which row is first at its second; those alerts are
    re-emitted in their final form.  Counts never fall, so alerts are never
    withdrawn.
    """
    spark = rows.sparkSession
    log = EpochLog(spark, root)
    row_ddl = f"id bigint, {', '.join(f'{c} ' + ('timestamp_ntz' if c == 'ts' else 'decimal(18,2)' if c == 'amount' else 'string') for c in ALERT_FIELDS)}"

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = log.begin()
        new = batch.select("id", *ALERT_FIELDS)
        log.write(new, "seen", epoch, attempt)
        starts = new.groupBy("student_id").agg(F.min("ts").alias("_start"))
        prior = log.read("seen", row_ddl, before=epoch).drop("epoch").join(starts, "student_id", "inner")
        window_start = F.col("_start") - F.expr(f"INTERVAL {window_minutes} MINUTES")
        slice_rows = (prior.where(F.col("ts") > window_start)
                      .unionByName(new.join(starts, "student_id")))
        # The screening reads the rows several times; earlier rows are searched for them once.
        screened = written(purchases_only(slice_rows.drop("_start")), "screened")
        bursts = (burst_alerts(screened, window_minutes, min_count)
                  .join(starts, "student_id")
                  .where(F.col("ts") >= F.col("_start"))
                  .select(*ALERT_COLUMNS))
        large = (large_purchases(new, threshold)
                 .withColumn("trigger_id", F.col("id")).select(*ALERT_COLUMNS))
        log.write(large.unionByName(bursts), "alerts", epoch, attempt)
        log.mark(epoch, attempt)

    _run(rows, handle, f"{root}/_checkpoint")


def suspicious_records_result(spark: SparkSession, root: str) -> DataFrame:
    emitted = EpochLog(spark, root).read("alerts", ALERT_DDL)
    fields = [c for c in ALERT_COLUMNS if c not in ("type", "trigger_id")]
    latest = emitted.groupBy("type", "trigger_id").agg(
        F.max_by(F.struct(*fields), "epoch").alias("_l"))
    return latest.select("type", "trigger_id", *[F.col("_l")[c].alias(c) for c in fields])


# --- imports ---------------------------------------------------------------

IMPORTED_DDL = ("file_name string, record_no int, id bigint, student_id string, name string, major string, "
                "grade string, balance decimal(18,2), ts timestamp_ntz, amount decimal(18,2), "
                "merchant_type string, location string, tx_type string")
LEDGER_DDL = IMPORTED_DDL.split("record_no int, ")[1]


STORED = -1  # the epoch of the ledger as it was before the first upload


def stream_import_uploads(uploads: DataFrame, root: str, ledger: DataFrame) -> None:
    """Import each micro-batch of uploads: parse, quarantine, number after every id issued, append to the ledger.

    The first run starts the ledger table under ``root`` with the rows of
    ``ledger``; ids continue after its greatest, in upload order.
    """
    spark = uploads.sparkSession
    log = EpochLog(spark, root)
    if not log.holds(STORED):
        attempt = log.begin()
        log.write(conform_ledger(ledger), "ledger", STORED, attempt)
        log.mark(STORED, attempt)
    first_id = ids.next_id(log.read("ledger", LEDGER_DDL).where(F.col("epoch") == STORED))

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = log.begin()
        earlier = log.read("rows", IMPORTED_DDL, before=epoch).agg(F.max("id")).first()[0]
        start = max(first_id, (earlier or 0) + 1)
        staging = f"{root}/staging/epoch={epoch}/attempt={attempt}"
        csv_import.parse_uploads(batch).write.parquet(staging)
        parsed = spark.read.parquet(staging)
        log.write(csv_import.rejected_records(parsed), "quarantine", epoch, attempt)
        accepted = parsed.where(F.col("usable") & F.col("reason").isNull())
        numbered = ids.assign_ids(accepted, ids.upload_order(), start)
        cols = [c.split()[0] for c in IMPORTED_DDL.split(", ")]
        log.write(numbered.select(*cols), "rows", epoch, attempt)
        log.write(conform_ledger(numbered), "ledger", epoch, attempt)
        log.mark(epoch, attempt)

    _run(uploads, handle, f"{root}/_checkpoint")


def imported_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with all rows imported so far."""
    return EpochLog(spark, root).read("ledger", LEDGER_DDL).drop("epoch")


def imported_rows_result(spark: SparkSession, root: str) -> DataFrame:
    return EpochLog(spark, root).read("rows", IMPORTED_DDL).drop("epoch")

