"""Session helpers: where jobs write, and how finely work is split."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; jobs write their tables beneath it so
    that every executor sees them.  Raises when no shared folder is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark) + "/rdd")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's table under the shared work folder."""
    return "/".join([work_dir(spark), "ledgerlens", *parts])


def run_id() -> str:
    """A fresh name for one run's outputs."""
    return uuid.uuid4().hex[:12]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written once under the shared work folder, so that later steps read it and do not repeat it."""
    path = job_path(df.sparkSession, name, run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
