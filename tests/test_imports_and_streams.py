"""Imports survive any upload, edits reach imported rows, and streams resume (all rows are made up for the tests)."""

import contextlib
import datetime as dt
import io
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audits, changes
from ledgerlens.plans import ledger_jobs
from ledgerlens.session import job_path
from ledgerlens.sources import csv_import
from ledgerlens.sources.ledger import LEDGER_SCHEMA
from ledgerlens.sources.store import LedgerStore
from ledgerlens.streaming import ledger_streams
from ledgerlens.streaming.epochs import EpochLog
from tests.ledgers import ledger, row

HEADER = "student_id,name,major,grade,balance,timestamp,amount,merchant_type,location,tx_type"
GOOD = "7,Li,工程,2025,10,2025-10-01 12:00:00,5,餐饮,一食堂,消费"
EDIT = """change_id long, batch_id long, action string, id long, student_id string, name string, major string,
          grade string, balance string, timestamp string, amount string, merchant_type string, location string,
          tx_type string"""


def uploads(spark, **bodies):
    at = dt.datetime(2025, 10, 2)
    return spark.createDataFrame([(name, at, body) for name, body in bodies.items()],
                                 "file_name string, uploaded_at timestamp_ntz, body string")


def edit(change_id, batch_id, id=None, amount="1", student="7", action="save"):
    return (change_id, batch_id, action, id, student, "Li", "工程", "2025", "", "2025-10-03 08:00:00", amount, "餐饮",
            "一食堂", "消费")


def test_an_unclosed_quote_spoils_only_its_own_file(spark):
    files = uploads(spark, good=f"{HEADER}\n{GOOD}\n", open=f'{HEADER}\n7,"{"x" * 200_000}\n{GOOD}\n')
    counts = {r.file_name: (r.accepted, r.rejected)
              for r in csv_import.import_counts(files, csv_import.parse_uploads(files)).collect()}
    assert counts == {"good": (1, 0), "open": (0, 1)}


def test_a_timestamp_that_ends_in_a_line_break_is_refused(spark):
    body = f"{HEADER}\n" + GOOD.replace("2025-10-01 12:00:00", '"2025-10-01 12:00:00\n"')
    assert [r.reason for r in csv_import.csv_rejects(uploads(spark, a=body)).collect()] == ["bad_timestamp"]


def test_imported_rows_can_be_edited_and_no_file_is_imported_twice(spark):
    base = ledger(spark, [row(5, "2025-10-01 08:00:00", "3.00")])
    store = LedgerStore(spark, job_path(spark, "test", uuid.uuid4().hex))
    files = uploads(spark, a=f"{HEADER}\n{GOOD}\n", empty=HEADER)
    ledger_jobs.import_into_store(store, base, files)
    assert {r.file_name for r in store.imported_files().collect()} == {"a", "empty"}
    again = ledger_jobs.import_into_store(store, base, files)
    assert sorted(r.id for r in again.collect()) == [5, 6]
    edits = spark.createDataFrame([edit(1, 1, id=6, amount="9.50"), edit(2, 1, amount="x")], EDIT)
    final = {r.id: r for r in ledger_jobs.apply_batches(store, base, edits).collect()}
    assert (str(final[6].amount), str(final[6].balance)) == ("9.50", "490.50")
    report = ledger_jobs.batch_report(store).collect()
    assert [(r.batch_id, r.applied, r.skipped) for r in report] == [(1, 1, 1)]


def test_new_ids_follow_the_order_of_entry_whatever_the_batch(spark):
    base = ledger(spark, [row(5, "2025-10-01 08:00:00", "3.00")])
    edits = spark.createDataFrame([edit(1, 2, amount="1"), edit(2, 1, amount="2")], EDIT)
    for job in (changes.append_records, changes.save_records):
        assert {r.id: int(r.amount) for r in job(base, edits).where("id > 5").collect()} == {6: 1, 7: 2}


def test_an_update_moves_a_row_and_rebalances_both_cards(spark):
    base = ledger(spark, [row(1, "2025-10-01 08:00:00", "3.00", student_id="7"),
                          row(2, "2025-10-04 08:00:00", "4.00", student_id="7"),
                          row(3, "2025-10-04 08:00:00", "5.00", student_id="8")])
    moved = changes.update_records(base, spark.createDataFrame([edit(1, 1, id=1, amount="10", student="8")], EDIT))
    assert {r.id: (r.student_id, str(r.balance)) for r in moved.collect()} == {
        1: ("8", "490.00"), 2: ("7", "496.00"), 3: ("8", "485.00")}


@pytest.mark.parametrize("name", ["001234567890", "12e345678901"])
def test_attempts_named_like_numbers_are_read_back(spark, name):
    log = EpochLog(spark, job_path(spark, "test", uuid.uuid4().hex))
    log.write(spark.range(5), "rows", 0, name)
    log.mark(0, name)
    assert log.read("rows", "id long").count() == 5


def test_a_stream_stopped_before_its_commit_resumes_exactly(spark, monkeypatch):
    root = job_path(spark, "test", uuid.uuid4().hex)
    rows = [row(i, f"2025-10-0{1 + i % 3} 08:00:0{i}", "1.00") for i in range(6)]
    for part in range(3):
        ledger(spark, rows[2 * part:2 * part + 2]).coalesce(1).write.parquet(f"{root}/in/{part}")

    def run():
        stream = (spark.readStream.schema(ledger(spark, rows).schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(f"{root}/in"))
        ledger_streams.stream_running_balance(stream, f"{root}/out")

    mark = EpochLog.mark

    def stop_at_second(log, epoch, attempt):
        if epoch == 1:
            raise RuntimeError("stopped")
        mark(log, epoch, attempt)

    monkeypatch.setattr(EpochLog, "mark", stop_at_second)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(EpochLog, "mark", mark)
    run()
    got = ledger_streams.running_balance_result(spark, f"{root}/out")
    ordered = [r.balance for r in got.orderBy("ts", "id").collect()]
    assert [int(b) for b in ordered] == [499, 498, 497, 496, 495, 494]
    assert got.where(F.col("balance").isNull()).count() == 0


def test_streamed_uploads_reach_the_ledger_once_despite_a_stop(spark, monkeypatch):
    root = job_path(spark, "test", uuid.uuid4().hex)
    for part in range(3):
        uploads(spark, **{f"f{part}": f"{HEADER}\n{GOOD}\n{GOOD}\nbad\n"}).coalesce(1).write.parquet(f"{root}/in/{part}")

    def run():
        stream = (spark.readStream.schema("file_name string, uploaded_at timestamp_ntz, body string")
                  .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{root}/in"))
        ledger_streams.stream_import_uploads(stream, f"{root}/out", ledger(spark, [row(7, "2025-10-01 08:00:00", 1)]))

    mark = EpochLog.mark

    def stop_at_second(log, epoch, attempt):
        if epoch == 1:
            raise RuntimeError("stopped")
        mark(log, epoch, attempt)

    monkeypatch.setattr(EpochLog, "mark", stop_at_second)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(EpochLog, "mark", mark)
    run()
    stored = [r.id for r in ledger_streams.imported_ledger(spark, f"{root}/out").collect()]
    imported = [r.id for r in ledger_streams.imported_rows_result(spark, f"{root}/out").collect()]
    assert len(set(imported)) == 6 and min(imported) > 7 and sorted(stored) == [7, *sorted(imported)]
    assert EpochLog(spark, f"{root}/out").read("quarantine", "file_name string, reason string").count() == 3


def test_overlap_of_uploads_with_the_ledger_and_each_other(spark):
    other = GOOD.replace(",5,", ",6,")
    files = uploads(spark, a=f"{HEADER}\n{GOOD}\n{other}\n{other}\n", b=f"{HEADER}\n{other}\n{GOOD.replace(',10,', ',99,')}\n",
                    c="no,header\n1,2\n")
    stored = ledger(spark, [row(1, "2025-10-01 12:00:00", 5, student_id="7", name="Li", major="工程")] * 2)
    got = audits.upload_overlap(files, csv_import.parse_uploads(files), stored)
    assert sorted(map(tuple, got.collect())) == [("a", 3, 1, 1, 1), ("b", 2, 1, 2, 0), ("c", 0, 0, 0, 0)]


def test_a_purchase_ten_minutes_later_begins_a_new_run(spark):
    """A card whose rows are read day by day has a run that goes on past midnight."""
    times = ["10:00:00", "10:01:00", "10:02:00", "10:12:00", "23:52:00", "23:57:00", "23:59:59"]
    rows = [row(i, f"2025-10-01 {at}", 1) for i, at in enumerate(times)] + [row(9, "2025-10-02 00:01:00", 1)]
    got = audits.burst_runs(ledger(spark, rows)).orderBy("first_ts").collect()
    assert [(str(r.first_ts)[5:], str(r.last_ts)[5:], r.purchases, int(r.total), r.alerts) for r in got] == [
        ("10-01 10:00:00", "10-01 10:02:00", 3, 3, 1), ("10-01 23:52:00", "10-02 00:01:00", 4, 4, 2)]


@pytest.mark.parametrize("job, step", [("stream_running_balance", "running_balance"), ("stream_suspicious_records", "burst_alerts")])
def test_streams_look_for_earlier_rows_once(spark, tmp_path, monkeypatch, job, step):
    """What reads its rows several times gets them from a table, not from a join that would run each time."""
    plans, work = [], getattr(ledger_streams, step)

    def watched(rows, *args, **kwargs):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            rows.explain()
        plans.append(plan.getvalue())
        return work(rows, *args, **kwargs)

    monkeypatch.setattr(ledger_streams, step, watched)
    landing = str(tmp_path / "landing")
    for i in (1, 2):
        ledger(spark, [row(i, f"2025-12-0{i} 08:00:00", 1)]).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    getattr(ledger_streams, job)(stream, str(tmp_path / "out"))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
