"""Reading corpus tables for the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """The columns text operators read: doc_id and text, a null text being empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with as many underscores behind it as keep it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
