"""Exactly-once output of ``foreachBatch`` micro-batches.

Each micro-batch writes its tables under ``<kind>/epoch=N/attempt=X`` and then
a marker ``_done/epoch=N/attempt=X``.  Readers take, for every epoch, only the
first marked attempt, so a micro-batch replayed after a failure (which Spark
does with the same input) never counts twice, and an unmarked attempt is
ignored.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_id


class EpochLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> str:
        # The letter keeps a name of digits from being read as a number.
        return f"a{run_id()}"

    def write(self, df: DataFrame, kind: str, epoch: int, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{kind}/epoch={epoch}/attempt={attempt}")

    def mark(self, epoch: int, attempt: str) -> None:
        (self.spark.range(1).select(F.lit(epoch).alias("e"))
         .write.mode("errorifexists").parquet(f"{self.root}/_done/epoch={epoch}/attempt={attempt}"))

    def _markers(self) -> DataFrame | None:
        try:
            done = self.spark.read.schema("epoch int, attempt string").parquet(f"{self.root}/_done")
        except AnalysisException:
            return None
        return done.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def holds(self, epoch: int) -> bool:
        markers = self._markers()
        return markers is not None and not markers.where(F.col("epoch") == epoch).isEmpty()

    def read(self, kind: str, schema: str, before: int | None = None) -> DataFrame:
        """Rows of ``kind`` from committed epochs (below ``before``), with column epoch."""
        empty = self.spark.createDataFrame([], f"{schema}, epoch int")
        markers = self._markers()
        if markers is None:
            return empty
        try:
            data = self.spark.read.schema(f"{schema}, epoch int, attempt string").parquet(f"{self.root}/{kind}")
        except AnalysisException:
            return empty
        if before is not None:
            data = data.where(F.col("epoch") < before)
            markers = markers.where(F.col("epoch") < before)
        return data.join(F.broadcast(markers), ["epoch", "attempt"], "left_semi").drop("attempt")
