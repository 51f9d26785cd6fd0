"""Parsing uploaded CSV files (one file per row of an uploads table).

Each upload row holds a whole file.  A small helper turns its lines into
records, a bounded number at a time, with Python's ``csv`` module
(double-quote quoting, quoted commas, quotes and line breaks, CRLF or LF);
everything else - header matching, field counts, money, timestamps, the
reject reasons - is a Spark expression over the exploded records.

Rules: headers match after trimming, in any order, and unknown columns are
ignored.  A file lacking a required column is unusable.  Blank records are
skipped and the rest numbered from 1.  A record is accepted when its field
count equals the header's, amount (and balance when that column exists) are
finite decimals after trimming, rounded half up to cents, and the timestamp
is ``yyyy-M-d H:m:s`` and a real time.  A file without a balance column gives
0.00.  Text fields stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.config import MONEY
from ledgerlens.functions.money import money_lit, parse_money
from ledgerlens.functions.text import trim_unicode
from ledgerlens.functions.timeparse import parse_timestamp

REQUIRED = ("student_id", "name", "major", "grade", "timestamp", "amount", "merchant_type", "location", "tx_type")
TEXT_FIELDS = ("student_id", "name", "major", "grade", "merchant_type", "location", "tx_type")
REASONS = ("missing_column", "field_count", "bad_balance", "bad_amount", "bad_timestamp")


# Records a task holds at a time.
HELD = 2000


def _make_csv_records(held: int):
    """Build the record splitter; defined locally so Spark ships it by value to workers."""
    import csv
    import io
    import sys
    from itertools import batched, groupby

    import pyarrow as pa

    def lines_of(batches):
        """Each piece of a file with the file; a piece numbered 0 begins one, and unnumbered bodies are whole files."""
        count, file = 0, None
        for batch in batches:
            numbers = batch.column("_number").to_pylist() if "_number" in batch.schema.names else [0] * batch.num_rows
            for at, (number, line) in enumerate(zip(numbers, batch.column("body").to_pylist())):
                line = line or ""
                if number == 0:
                    count += 1
                    file = (count, batch.column("file_name")[at].as_py(), batch.column("uploaded_at")[at].as_py())
                    line = line.removeprefix("\ufeff")
                yield file, line

    def split(lines):
        # An unclosed quote makes one field of the rest of the file, however long.
        csv.field_size_limit(sys.maxsize)
        return (rec for rec in csv.reader(part for _, line in lines for part in io.StringIO(line, newline="")) if rec)

    def csv_records(batches):
        """Each file as its header and its non-blank records (lists of fields), some records at a time."""
        texts = pa.list_(pa.string())

        def rows(parts):
            names, times, heads, begun, recs = zip(*parts)
            return pa.RecordBatch.from_pydict({
                "file_name": pa.array(names, pa.string()), "uploaded_at": pa.array(times, pa.timestamp("us")),
                "_head": pa.array(heads, texts), "_begun": pa.array(begun, pa.int32()),
                "_recs": pa.array(recs, pa.list_(texts))})

        parts, size = [], 0
        for (_, name, time), lines in groupby(lines_of(batches), lambda pair: pair[0]):
            recs = split(lines)
            head, begun = next(recs, []), 0
            for part in batched(recs, held):
                parts.append((name, time, head, begun, part))
                begun, size = begun + len(part), size + len(part)
                if size >= held:
                    yield rows(parts)
                    parts, size = [], 0
            if not begun:
                parts.append((name, time, head, 0, ()))
        if parts:
            yield rows(parts)

    return csv_records


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def parse_uploads(files: DataFrame) -> DataFrame:
    """One row per non-blank data record of every file, plus one per unusable file.

    Columns: file_name, uploaded_at, usable, record_no (0 for an unusable
    file), fields, reason (null when accepted) and the parsed ledger fields.
    """
    # Python gets the files line by line: Spark hands over some thousand rows at a time, which would be as many whole files.
    lines = F.posexplode(F.split(F.coalesce("body", F.lit("")), "(?<=\n)")).alias("_number", "body")
    bodies = files.select("file_name", "uploaded_at", lines)
    schema = StructType([*bodies.schema.fields[:2], *StructType.fromDDL(
        "_head array<string>, _begun int, _recs array<array<string>>")])
    recs = bodies.mapInArrow(_make_csv_records(HELD), schema)
    recs = recs.withColumn("_header", F.transform("_head", trim_unicode))
    usable = F.lit(True)
    for c in REQUIRED:
        usable = usable & F.array_contains(F.col("_header"), F.lit(c))
    recs = recs.withColumn("usable", usable).withColumn("_has_balance", F.array_contains(F.col("_header"), "balance"))

    # An unusable file stands as one record without fields.
    records = F.when(F.col("usable"), F.col("_recs")).otherwise(F.array(F.array().cast("array<string>")))
    data = recs.where(F.col("usable") | (F.col("_begun") == 0)).select(
        "file_name", "uploaded_at", "usable", "_header", "_has_balance", "_begun",
        F.posexplode(records).alias("_pos", "fields"))
    bal_text = trim_unicode(_field("balance"))
    balance = F.when(F.col("_has_balance"), parse_money(bal_text)).otherwise(money_lit("0"))
    amount = parse_money(trim_unicode(_field("amount")))
    ts = parse_timestamp(_field("timestamp"))
    reason = (F.when(~F.col("usable"), F.lit("missing_column"))
               .when(F.size("fields") != F.size("_header"), F.lit("field_count"))
               .when(balance.isNull(), F.lit("bad_balance"))
               .when(amount.isNull(), F.lit("bad_amount"))
               .when(ts.isNull(), F.lit("bad_timestamp")))
    return data.select(
        "file_name", "uploaded_at", "usable",
        F.when(F.col("usable"), F.col("_begun") + F.col("_pos") + 1).otherwise(0).cast("int").alias("record_no"),
        "fields",
        reason.alias("reason"),
        *[_field(c).alias(c) for c in TEXT_FIELDS],
        balance.cast(MONEY).alias("balance"), ts.alias("ts"), amount.cast(MONEY).alias("amount"))


IMPORT_COLUMNS = ["file_name", "record_no", "student_id", "name", "major", "grade", "balance", "ts",
                  "amount", "merchant_type", "location", "tx_type"]


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("usable") & F.col("reason").isNull()).select(*IMPORT_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "record_no", "reason", "fields")


def import_counts(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per uploaded file: usable, accepted and rejected record counts."""
    per_file = parsed.groupBy("file_name").agg(
        F.bool_and("usable").alias("usable"),
        F.count_if(F.col("usable") & F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("usable") & F.col("reason").isNotNull()).alias("rejected"))
    return (files.select("file_name").join(per_file, "file_name", "left")
                 .select("file_name", F.coalesce("usable", F.lit(True)).alias("usable"),
                         F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                         F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))


def csv_import(files: DataFrame) -> DataFrame:
    return accepted_records(parse_uploads(files))


def csv_rejects(files: DataFrame) -> DataFrame:
    return rejected_records(parse_uploads(files))
