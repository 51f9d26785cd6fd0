"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A token file is a Parquet table of segments in document order.  One segment
holds the ids of neighbouring documents back to back (two bytes an id where
the vocabulary allows it), the coded offset at which each document ends, the
document ids, and how many ids of the same part stand before it.  Parts are
ranges of doc_id, so one small total per part places every document in the
whole corpus.  A document of any length lies in a single segment.

A null or empty text holds the end id alone.  Rows that repeat a doc_id are
kept side by side; null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import elias_fano
from ledgerlens.llm.tables import read_table, texts, tokenizer_file
from ledgerlens.llm.word_bpe import worker_tokenizer
from ledgerlens.session import job_path, run_id

END_ID = 1
SEGMENT_IDS = 1 << 20

SEGMENTS = """part int, before long, n_ids long, id_bytes int, doc_ids array<long>, ends binary, ids binary"""


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every document with a tokenizers definition and write the token file at ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer(shared.value)
        width = 2 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else 4
        part, before, held, doc_ids, ends, n = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4").astype(f"<u{width}").tobytes()
            return pd.DataFrame([(part, before, n, width, doc_ids, elias_fano.encode(np.array(ends)), ids)],
                                columns=["part", "before", "n_ids", "id_bytes", "doc_ids", "ends", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = tokenizer.encode(text) + end_id.to_bytes(4, "little")
                held.append(ids)
                n += len(ids) // 4
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ends.append(n)
                if n >= SEGMENT_IDS:
                    yield segment()
                    before, held, doc_ids, ends, n = before + n, [], [], [], 0
        if ends:
            yield segment()

    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(segments, SEGMENTS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: its first id's place in the corpus, its length and a checksum of its ids."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, whose number the partitioning fixes.
    bases = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}").astype("<u4")
                ends = elias_fano.EliasFano(row.ends).values()
                starts = np.concatenate(([0], ends[:-1]))
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": starts + row.start, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    placed = segments.join(F.broadcast(bases), "part").select(
        "doc_ids", "ends", "ids", "id_bytes", (F.col("base") + F.col("before")).alias("start"))
    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of ``folder`` as a token file in the shared work folder and read it back."""
    path = job_path(spark, "token_files", run_id())
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        write_token_files(read_table(spark, folder, "documents"), path, file.read())
    return read_token_files(spark, path)
