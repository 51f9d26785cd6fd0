"""New ledger ids: consecutive, in arrival order, above every id ever issued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank


def next_id(ledger: DataFrame) -> int:
    """One more than the greatest id of ``ledger`` (1 for an empty ledger)."""
    top = ledger.agg(F.max("id")).first()[0]
    return (top or 0) + 1


def assign_ids(rows: DataFrame, order, start: int, out: str = "id") -> DataFrame:
    """Number ``rows`` ``start``, ``start + 1``, ... in ``order`` (a total order).

    The numbering is distributed: rows are range-sorted and each partition's
    offset comes from per-partition counts, so no task sees all rows.
    """
    ranked = global_rank(rows, order, "_k")
    return ranked.withColumn(out, (F.col("_k") + F.lit(start - 1)).cast("bigint")).drop("_k")


def upload_order():
    """Arrival order of upload records: file upload time, file name, record number."""
    return [F.col("uploaded_at").asc(), F.col("file_name").asc(), F.col("record_no").asc()]
