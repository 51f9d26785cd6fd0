"""Readers for the application's other tables: searches, edits, picks, uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("request_id").cast("bigint"),
        *[F.col(c).cast("string") for c in ("student_id", "name", "major", "grade", "start_date", "end_date")],
        F.col("time_asc").cast("boolean"),
    )


CHANGE_TEXT_FIELDS = (
    "student_id", "name", "major", "grade", "balance", "timestamp",
    "amount", "merchant_type", "location", "tx_type",
)


def read_ledger_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("change_id").cast("bigint"),
        F.col("batch_id").cast("bigint"),
        F.col("action").cast("string"),
        F.col("id").cast("bigint"),
        *[F.col(c).cast("string") for c in CHANGE_TEXT_FIELDS],
    )


def read_export_picks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("pick_list").cast("bigint"), F.col("id").cast("bigint"))


def read_import_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("file_name").cast("string"),
        F.col("uploaded_at").cast("timestamp_ntz"),
        F.col("body").cast("string"),
    )
