"""Distributed 1-based positions in a total order.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  Instead the
rows are range-partitioned and sorted, each row gets its position inside its
partition, and per-partition row counts (one small row per partition) give
the offsets.  The sorted, numbered rows are written once as a Parquet table in
the shared work folder, which fixes the numbering and cuts the lineage before
the offsets are applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import job_path, run_id

_LOCAL_MASK = (1 << 33) - 1


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    group_cols: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``rank_col``: the row's 1-based position in ``order``.

    ``order`` must be a total order (end it with a unique column).  With
    ``group_cols`` the position restarts at 1 in every group.  ``keep`` names
    the columns to return; by default all.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in group_cols], *order).select(*(keep or df.columns))
    numbered = (ordered
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    path = job_path(spark, "numbered", run_id())
    numbered.write.mode("errorifexists").parquet(path)
    tagged = spark.read.parquet(path)

    if not group_cols:
        sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        base = sizes.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias("_base"))
        # One row per partition: a size bound fixed by the partitioning.
        joined = tagged.join(F.broadcast(base), "_part")
    else:
        # Segments: the run of one group inside one partition, in global order.
        seg = tagged.groupBy("_part", *group_cols).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_minpos"))
        part_sizes = seg.groupBy("_part").agg(F.sum("_n").alias("_pn"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        part_off = part_sizes.select("_part", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off"))
        seg = seg.join(part_off, "_part").withColumn("_start", F.col("_off") + F.col("_minpos"))
        first = seg.groupBy(*group_cols).agg(F.min("_start").alias("_first"))
        base = (seg.join(first, list(group_cols), "inner")
                   .select("_part", *group_cols, (F.col("_off") - F.col("_first") + 1).alias("_base")))
        # One small row per group and partition that holds it; the numbered rows stay where they are.
        joined = tagged.join(F.broadcast(base), ["_part", *group_cols])
    return joined.withColumn(rank_col, F.col("_base") + F.col("_pos")).drop("_part", "_pos", "_base")
