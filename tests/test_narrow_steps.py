"""Steps over whole tables handle no more columns, rows or text at a time than they need."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.operators import audits
from ledgerlens.operators.ranking import global_rank
from ledgerlens.sources import csv_export, csv_import
from tests.ledgers import ledger, row


def test_upload_lines_may_come_in_several_batches():
    # Made-up upload files: the second has a line break inside quotes, split between two batches.
    def batch(*lines):
        names, numbers, texts = zip(*lines)
        return pa.RecordBatch.from_pydict({
            "file_name": pa.array(names), "uploaded_at": pa.array([dt.datetime(2025, 9, 1)] * len(names)),
            "_number": pa.array(numbers), "body": pa.array(texts)})

    batches = [batch(("a", 0, "\ufeffx,y\r\n"), ("a", 1, "1,2\r\n"), ("b", 0, "x\n"), ("b", 1, '"one\n')),
               batch(("b", 2, 'two"\n'), ("b", 3, "3"))]
    found = [r for part in csv_import._make_csv_records(2)(batches) for r in part.to_pylist()]
    assert [(r["file_name"], r["_head"], r["_recs"]) for r in found] == [
        ("a", ["x", "y"], [["1", "2"]]), ("b", ["x"], [["one\ntwo"], ["3"]])]


def test_only_wanted_columns_are_ranked(spark):
    rows = spark.range(6).select("id", (F.col("id") % 2).alias("g"), F.lit("long").alias("text"))
    ranked = global_rank(rows, [F.desc("id")], group_cols=["g"], keep=["g", "id"])
    assert sorted(ranked.select("g", "rank", "id").collect()) == [(0, 1, 4), (0, 2, 2), (0, 3, 0), (1, 1, 5), (1, 2, 3), (1, 3, 1)]
    assert "text" not in ranked.columns


def test_export_sorts_typed_rows(spark, monkeypatch):
    sorted_types = []
    monkeypatch.setattr(csv_export, "global_rank", lambda df, *a: sorted_types.append(dict(df.dtypes)) or global_rank(df, *a))
    found = csv_export.ranked_export(ledger(spark, [row(1, "2025-12-01 08:00:00", 5), row(2, "2025-12-01 09:00:00", 6)]))
    assert [(r["rank"], r["id"], r["amount"]) for r in found.orderBy("rank").collect()] == [(1, 2, "6.00"), (2, 1, "5.00")]
    assert "timestamp" not in sorted_types[0] and sorted_types[0]["amount"] == "decimal(18,2)"


def test_rows_without_a_copy_are_not_compared_in_full(spark, monkeypatch):
    compared, written = [], audits.written
    monkeypatch.setattr(audits, "written", lambda df, name: compared.append(df.count()) or written(df, name))
    rows = [row(i, f"2025-12-01 08:00:{i:02d}", 5) for i in range(1, 41)] + [row(50, "2025-12-01 08:00:07", 5, balance=3)]
    found = audits.duplicate_imports(ledger(spark, rows)).collect()
    assert [(r["copy_id"], r["original_id"]) for r in found] == [(50, 7)] and compared == [2]
