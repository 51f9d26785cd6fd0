"""The stored ledger: a fixed eleven-column schema read from Parquet.

Columns bind by name and are cast to the fixed types, so a file written with
another column order or a compatible physical type reads the same.  Nothing is
trimmed, filtered or de-duplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import MONEY

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("major", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("balance", T.DecimalType(18, 2)),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("merchant_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("tx_type", T.StringType()),
])
LEDGER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
LEGACY_SCHEMA = T.StructType([f for f in LEDGER_SCHEMA.fields if f.name != "balance"])


def conform_ledger(df: DataFrame) -> DataFrame:
    """Select the eleven ledger columns by name with their fixed types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger at ``path`` as typed rows, all rows kept."""
    return conform_ledger(spark.read.parquet(path))


def read_legacy(spark: SparkSession, path: str) -> DataFrame:
    """A ledger written before ``balance`` existed (ten columns)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEGACY_SCHEMA.fields])


def conform_schema(legacy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Give balance-less rows a balance of 0.00 and combine them with the ledger.

    Nothing is de-duplicated: ids of the two tables are assumed not to collide.
    """
    old = legacy.withColumn("balance", F.lit(0).cast(MONEY))
    return conform_ledger(old).unionByName(conform_ledger(ledger))


LEDGER_SCAN_SQL = """
SELECT id, student_id, name, major, grade, balance, ts, amount, merchant_type, location, tx_type FROM card_txn
"""

CONFORM_SCHEMA_SQL = """
SELECT id, student_id, name, major, grade, CAST(0 AS DECIMAL(18,2)) AS balance, ts, amount, merchant_type,
       location, tx_type FROM legacy_txn
UNION ALL
SELECT id, student_id, name, major, grade, balance, ts, amount, merchant_type, location, tx_type FROM card_txn
"""
