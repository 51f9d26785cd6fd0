"""Packing documents into batches of like length.

Batches are padded to one length each, so lengths are cut into buckets whose
upper bounds minimise the padding over the whole corpus.  A dynamic programme
finds them from the histogram of lengths; lengths are first rounded up to at
most 1/256 more, which bounds the histogram at a few thousand entries for any
corpus.  Inside a bucket, documents lie in order of length and doc_id, and each
run of ``token budget // bucket length`` documents is a batch.  A document
longer than the budget is a batch of its own.

A null or empty text has length 0 and is packed like any other; repeated rows
are packed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, texts, tokenizer_file
from ledgerlens.llm.word_bpe import worker_tokenizer
from ledgerlens.session import job_path, run_id

BUCKETS = 16
TOKEN_BUDGET = 65_536


# A length rounded up to a multiple of the power of two that is at most 1/256 of it.
ROUNDED = "shiftleft(shiftright(n_tokens - 1, step) + 1, step)"
STEP = "greatest(length(bin(n_tokens)) - 9, 0)"


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` buckets with the least padding; lengths ascend."""
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    before = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    # Tokens with padding are what a choice of bounds changes; the tokens themselves stay the same.
    cost = np.concatenate(([0.0], np.full(n, np.inf)))
    cuts = np.zeros((buckets, n + 1), np.int64)
    for k in range(buckets):
        longer = np.full(n + 1, np.inf)
        longer[0] = 0.0
        for end in range(1, n + 1):
            total = cost[:end] + lengths[end - 1] * (before[end] - before[:end])
            cuts[k, end] = total.argmin()
            longer[end] = total[cuts[k, end]]
        cost = longer
    bounds, end = [], n
    for k in reversed(range(buckets)):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cuts[k, end]
    return bounds[::-1]


def token_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens) by a tokenizers definition."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "n_tokens": [len(tokenizer.encode(text)) // 4 for text in batch["text"]]})

    return texts(docs).mapInPandas(count, "doc_id long, n_tokens long")


def pack(lengths: DataFrame, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Per row of (doc_id, n_tokens): the bucket's padded length, the batch and the place in it.

    Batches are numbered from 0 within each padded length.
    """
    spark = lengths.sparkSession
    path = job_path(spark, "packing", run_id())
    (lengths.select("doc_id", "n_tokens", F.expr(STEP).alias("step"))
     .select("doc_id", "n_tokens", F.expr(ROUNDED).alias("size")).write.parquet(f"{path}/lengths"))
    sized = spark.read.parquet(f"{path}/lengths")
    histogram = sized.groupBy("size").count().orderBy("size").toPandas()
    bounds = best_bounds(histogram["size"].to_numpy(), histogram["count"].to_numpy(), buckets)
    padded = F.array_min(F.filter(F.lit(bounds).cast("array<long>"), lambda bound: bound >= F.col("size")))

    # Sorted parts are numbered inside, and small totals per part and bucket give where each begins.
    (sized.withColumn("padded_length", padded).repartitionByRange("padded_length", "n_tokens", "doc_id")
     .sortWithinPartitions("padded_length", "n_tokens", "doc_id")
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{path}/sorted"))
    ordered = spark.read.parquet(f"{path}/sorted")
    runs = ordered.groupBy("padded_length", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per part and one more per bucket.
    runs = runs.select("padded_length", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                       .alias("shift"))
    per_batch = F.greatest(F.lit(1).cast("long"), F.floor(budget / F.greatest("padded_length", F.lit(1))))
    place = F.col("row") + F.col("shift")
    return ordered.join(F.broadcast(runs), ["padded_length", "part"]).select(
        "doc_id", "n_tokens", "padded_length", F.floor(place / per_batch).alias("batch"),
        (place % per_batch).alias("place"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the given documents."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(token_lengths(docs, file.read()))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of ``folder`` into padded batches."""
    return pack_documents(read_table(spark, folder, "documents"))
