"""A training corpus from raw documents: drop poor and repeated text, mask personal data, pack.

Each stage takes (spark, docs, folder), works on all documents the one before
it kept, and returns a DataFrame; all but the last return the columns of the
documents table.  ``run`` writes each stage's result to the shared work folder
and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.near_duplicates import keep_one_of_each_group
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.personal_data import mask_documents
from ledgerlens.llm.quality import keep_good_documents
from ledgerlens.llm.repeated_text import without_repeats
from ledgerlens.llm.tables import read_table
from ledgerlens.session import job_path, run_id


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return without_repeats(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data."""
    return mask_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a padded batch."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, path = read_table(spark, folder, "documents"), job_path(spark, "corpus", run_id())
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        result.write.parquet(f"{path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{path}/{name}")
    return docs
