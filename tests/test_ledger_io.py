"""Imports, exports and ledger changes, checked by round trips and brute-force replays."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_COLUMNS
from ledgerlens.operators import batches, changes
from ledgerlens.operators.ids import next_id
from ledgerlens.plans import analytics as A
from ledgerlens.plans import ledger_jobs as J
from ledgerlens.sources import csv_export, csv_import
from ledgerlens.sources.store import LedgerStore
from ledgerlens.sources.tables import read_ledger_changes, table_path
from tests.helpers import sf_dir

HEADER = "student_id,name,major,grade,balance,timestamp,amount,merchant_type,location,tx_type"


def uploads(spark, files):
    rows = [(name, dt.datetime(2025, 12, 1, 0, 0, i), body) for i, (name, body) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, uploaded_at timestamp_ntz, body string")


def test_import_rules_and_reasons(spark):
    # Made-up upload files covering the accepted and rejected cases.
    good = ("﻿ amount , student_id,name,major,grade,timestamp,merchant_type,location,tx_type\r\n"
            "1.005, 001,,数学,2025,2025-9-1 4:24:46,餐饮,\"食堂,一楼\",消费\r\n"
            "\r\n"
            "5e2,002,李,数学,2025,2025-09-01 04:24:46,餐饮,\"说\"\"明\",消费\r\n")
    bad = (HEADER + "\n"
           "003,王,数学,2025,,2025-09-01 10:00:00,1,餐饮,a,消费\n"
           "003,王,数学,2025,1,2025-09-01 10:00:00,x,餐饮,a,消费\n"
           "003,王,数学,2025,1,2025-02-30 10:00:00,1,餐饮,a,消费\n"
           "003,王,数学,2025,1,2025-09-01 10:00:00,1,餐饮\n"
           "003,王,数学,2025,1,2025-09-01 10:00:00,1,餐饮,a,消费,extra\n"
           "003,王,数学,2025,NaN,2025-09-01 10:00:00,1,餐饮,a,消费\n")
    unusable = "student_id,name\n1,2\n"
    files = uploads(spark, [("good.csv", good), ("bad.csv", bad), ("unusable.csv", unusable)])
    parsed = csv_import.parse_uploads(files).cache()
    ok = {r["record_no"]: r for r in csv_import.accepted_records(parsed).collect()}
    assert set(ok) == {1, 2}
    assert (ok[1]["student_id"], ok[1]["name"], ok[1]["amount"], ok[1]["balance"], ok[1]["location"]) == (
        " 001", "", Decimal("1.01"), Decimal("0.00"), "食堂,一楼")
    assert ok[1]["ts"] == dt.datetime(2025, 9, 1, 4, 24, 46)
    assert (ok[2]["amount"], ok[2]["location"]) == (Decimal("500.00"), '说"明')
    rejects = {(r["file_name"], r["record_no"]): r["reason"] for r in csv_import.rejected_records(parsed).collect()}
    assert rejects == {("bad.csv", 1): "bad_balance", ("bad.csv", 2): "bad_amount", ("bad.csv", 3): "bad_timestamp",
                       ("bad.csv", 4): "field_count", ("bad.csv", 5): "field_count", ("bad.csv", 6): "bad_balance",
                       ("unusable.csv", 0): "missing_column"}
    counts = {r["file_name"]: (r["usable"], r["accepted"], r["rejected"])
              for r in csv_import.import_counts(files, parsed).collect()}
    assert counts == {"good.csv": (True, 2, 0), "bad.csv": (True, 0, 6), "unusable.csv": (False, 0, 0)}


def test_long_uploads_are_split_some_records_at_a_time(spark, monkeypatch):
    # Made-up upload files, longer than a task holds at once.
    line = "001,王,数学,2025,1,2025-09-01 10:00:00,{},餐饮,a,消费\n"
    files = uploads(spark, [("a.csv", HEADER + "\n" + "".join(map(line.format, range(10)))), ("b.csv", None),
                            ("c.csv", HEADER), ("d.csv", "name\n" + "x\n" * 9), ("e.csv", HEADER + "\n" + line.format(7))])
    parts = list(csv_import._make_csv_records(3)(files.toArrow().to_batches()))
    held = [sum(len(recs) for recs in part.column("_recs")) for part in parts]
    assert sum(held) == 20 and max(held) <= 5
    monkeypatch.setattr(csv_import, "HELD", 3)
    found = csv_import.parse_uploads(files).select("file_name", "record_no", F.col("amount").cast("int")).collect()
    assert sorted(found, key=lambda r: r[:2]) == [
        *(("a.csv", i + 1, i) for i in range(10)), ("b.csv", 0, None), ("d.csv", 0, None), ("e.csv", 1, 7)]


def test_export_then_import_restores_rows(spark):
    ledger = A.ledger(spark, sf_dir("sf0.001"))
    ranked = csv_export.ranked_export(ledger)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    csv_export.write_csv_export(ranked, out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    body = "".join(open(p, encoding="utf-8", newline="").read() for p in parts)
    assert body.startswith("﻿" + HEADER + "\r\n")
    back = csv_import.csv_import(uploads(spark, [("export.csv", body)]))
    cols = ["student_id", "name", "major", "grade", "balance", "ts", "amount", "merchant_type", "location", "tx_type"]
    ranks = {r["rank"]: r["id"] for r in ranked.select("rank", "id").collect()}
    originals = {r["id"]: tuple(r[c] for c in cols) for r in ledger.collect()}
    restored = {ranks[r["record_no"]]: tuple(r[c] for c in cols) for r in back.collect()}
    expected = {i: v for i, v in originals.items() if v[4] is not None}
    assert restored == expected


def test_import_twice_adds_nothing(spark):
    folder = sf_dir("sf0.001")
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    base = A.ledger(spark, folder)
    files = J._uploads(spark, folder)
    first = J.import_into_store(store, base, files)
    accepted = csv_import.csv_import(files).count()
    assert first.count() == base.count() + accepted
    ids = [r["id"] for r in first.join(base, "id", "left_anti").orderBy("id").collect()]
    assert ids == list(range(next_id(base), next_id(base) + accepted))
    second = J.import_into_store(store, base, files)
    assert second.count() == first.count()


def _replay(ledger_rows, edits, valid, high):
    """Apply edits one at a time in (batch_id, change_id) order, as the form does."""
    rows = {r["id"]: r.asDict() for r in ledger_rows}
    touched = set()
    for e in sorted(edits, key=lambda e: (e["batch_id"], e["change_id"])):
        if e["action"].strip() == "delete":
            if e["id"] in rows:
                touched.add(rows.pop(e["id"])["student_id"])
            continue
        parsed = valid.get(e["change_id"])
        if parsed is None:
            continue
        fields = {c: parsed[c] for c in LEDGER_COLUMNS if c != "id"}
        if e["id"] is None:
            high += 1
            rows[high] = {"id": high, **fields}
            touched.add(fields["student_id"])
        elif e["id"] in rows:
            touched.add(rows[e["id"]]["student_id"])
            rows[e["id"]] = {"id": e["id"], **fields}
            touched.add(fields["student_id"])
    by_card = {}
    for r in rows.values():
        by_card.setdefault(r["student_id"], []).append(r)
    for card in touched:
        bal = Decimal("500.00")
        for r in sorted(by_card.get(card, []), key=lambda r: (r["ts"], r["id"])):
            bal += r["amount"] if r["tx_type"] in ("充值", "退款") else -r["amount"]
            r["balance"] = bal
    return {i: tuple(r[c] for c in LEDGER_COLUMNS) for i, r in rows.items()}


def _as_dict(df):
    return {r["id"]: tuple(r[c] for c in LEDGER_COLUMNS) for r in df.collect()}


def test_edit_batches_match_a_one_at_a_time_replay_and_resume(spark):
    folder = sf_dir("sf0.001")
    base = A.ledger(spark, folder)
    # The sample holds one batch; spread its changes over four so batches interleave.
    edits = read_ledger_changes(spark, table_path(folder, "ledger_changes")).withColumn(
        "batch_id", (F.col("change_id") * 7 % 4 + 1).cast("bigint")).cache()
    valid = {r["change_id"]: r for r in changes.validate_records(edits).where("valid").collect()}
    want = _replay(base.collect(), edits.collect(), valid, next_id(base) - 1)

    new, outcome, _ = batches.apply_changes(base, edits, next_id(base) - 1)
    assert _as_dict(new) == want

    store = LedgerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    J.apply_batches(store, base, edits, batches_per_commit=1, max_commits=2)
    assert len(store.history()) == 2
    resumed = J.apply_batches(store, base, edits, batches_per_commit=1)
    assert _as_dict(resumed) == want
    applied = [b for v in store.history() for b in v.batches]
    assert len(applied) == len(set(applied))
    report = J.batch_report(store).agg(F.sum("applied"), F.sum("skipped"), F.sum("ignored")).first()
    assert sum(report) == edits.count()


def test_single_pass_changes_match_replays(spark):
    folder = sf_dir("sf0.001")
    base = A.ledger(spark, folder)
    edits = read_ledger_changes(spark, table_path(folder, "ledger_changes"))
    valid = {r["change_id"]: r for r in changes.validate_records(edits).where("valid").collect()}
    inserts = [e for e in edits.collect() if e["action"].strip() == "save" and e["id"] is None]
    assert _as_dict(changes.append_records(base, edits)) == _replay(
        base.collect(), inserts, valid, next_id(base) - 1)
    deletes = [e for e in edits.collect() if e["action"].strip() == "delete"]
    assert _as_dict(changes.delete_records(base, edits)) == _replay(base.collect(), deletes, valid, 0)
