"""Rendering ledger rows as text and writing the application's CSV export.

The export holds U+FEFF, a header, then one record per row; a field is quoted
only when it holds a comma, double quote or line break, with quotes doubled,
and records end in CRLF.  Spark writes a directory of part files: the header
goes into the first part and the ranked rows follow in part order, so the
parts concatenated in name order form the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import EXPORT_COLUMNS
from ledgerlens.functions.money import money_text
from ledgerlens.operators.ranking import global_rank
from ledgerlens.operators.search import record_order

BOM = "﻿"


def format_records(ledger: DataFrame, keep=()) -> DataFrame:
    """id and the ten texts shown and exported: money with two decimals, time to the second.

    Columns named in ``keep`` are carried along unchanged (for ordering).
    """
    return ledger.select(
        *keep, "id", "student_id", "name", "major", "grade",
        F.coalesce(money_text(F.col("balance")), F.lit("")).alias("balance"),
        F.col("ts").cast("string").alias("timestamp"),
        money_text(F.col("amount")).alias("amount"),
        "merchant_type", "location", "tx_type")


def csv_field(c: Column) -> Column:
    """Quote a field only when it holds a comma, double quote or line break."""
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def csv_line(cols=EXPORT_COLUMNS) -> Column:
    return F.concat_ws(",", *[csv_field(F.coalesce(F.col(c), F.lit(""))) for c in cols])


def ranked_export(ledger: DataFrame) -> DataFrame:
    """(rank, id, ten texts) in name-then-newest-first order."""
    # Typed rows are sorted and written, not their longer texts.
    return format_records(global_rank(ledger, record_order(False), "rank"), keep=["rank"])


def write_csv_export(ranked: DataFrame, path: str) -> None:
    """Write ranked texts (column ``rank``) as the CSV export directory at ``path``."""
    spark = ranked.sparkSession
    header = spark.range(1).select(F.lit(0).cast("bigint").alias("rank"),
                                   F.lit(BOM + ",".join(EXPORT_COLUMNS)).alias("value"))
    lines = ranked.select("rank", csv_line().alias("value"))
    (header.unionByName(lines).orderBy("rank").select("value")
           .write.mode("errorifexists").option("lineSep", "\r\n").text(path))


def write_picked_exports(ranked: DataFrame, picks: DataFrame, path: str) -> None:
    """Write one export per list of ``picks`` under ``path``/pick_list=N; a list without rows has the header alone."""
    spark = ranked.sparkSession
    lists = picks.select("pick_list").distinct()
    header = lists.select("pick_list", F.lit(0).cast("bigint").alias("rank"),
                          F.lit(BOM + ",".join(EXPORT_COLUMNS)).alias("value"))
    lines = ranked.select("pick_list", "rank", csv_line().alias("value"))
    (header.unionByName(lines).orderBy("pick_list", "rank").select("pick_list", "value")
           .write.mode("errorifexists").option("lineSep", "\r\n").partitionBy("pick_list").text(path))


def select_records(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """Ledger rows named by each pick list: one row per distinct (pick_list, id) in the ledger."""
    wanted = picks.select("pick_list", "id").distinct()
    return wanted.join(ledger, "id", "inner").select("pick_list", *ledger.columns)


def picked_export(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """(pick_list, rank, id, ten texts); rank restarts at 1 in every list."""
    texts = format_records(select_records(ledger, picks), keep=["pick_list", "ts"])
    ranked = global_rank(texts, record_order(False), "rank", group_cols=["pick_list"])
    return ranked.select("pick_list", "rank", "id", *EXPORT_COLUMNS)


FORMAT_RECORDS_SQL = """
SELECT id, student_id, name, major, grade, COALESCE(CAST(balance AS VARCHAR), '') AS balance,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamp, CAST(amount AS VARCHAR) AS amount,
       merchant_type, location, tx_type
FROM card_txn
"""

CSV_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY c.name, c.ts DESC, c.id) AS rank, f.*
FROM card_txn c JOIN ({FORMAT_RECORDS_SQL}) f ON f.id = c.id
"""

SELECT_RECORDS_SQL = """
SELECT p.pick_list, c.* FROM (SELECT DISTINCT pick_list, id FROM export_picks) p JOIN card_txn c USING (id)
"""

EXPORT_PICKED_ROWS_SQL = f"""
SELECT p.pick_list, row_number() OVER (PARTITION BY p.pick_list ORDER BY f.name, c.ts DESC, f.id) AS rank,
       f.id, f.student_id, f.name, f.major, f.grade, f.balance, f.timestamp, f.amount, f.merchant_type,
       f.location, f.tx_type
FROM (SELECT DISTINCT pick_list, id FROM export_picks) p JOIN card_txn c USING (id)
JOIN ({FORMAT_RECORDS_SQL}) f ON f.id = c.id
"""
