"""Connected components of an edge table by repeated contraction.

Each round every node moves to its best neighbour, or stays when it is the
best itself, and the edges are rewritten between the nodes moved to.  "Best"
is the smallest id in odd rounds, which settles stars at once, and the
smallest hash in even ones, which shortens chains however their ids run.
Each round's tables are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import job_path, run_id


def components(edges: DataFrame) -> DataFrame:
    """(id, component): for every id in ``edges`` (columns a, b) the smallest id it is joined to."""
    spark = edges.sparkSession
    path = job_path(spark, "components", run_id())

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    edges = written(edges.where("a <> b").select("a", "b").distinct(), "edges-0")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = (lambda c: F.col(c)) if turn % 2 else (lambda c: F.xxhash64(c, F.lit(turn)))
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        moves = written(best.select(F.col("a").alias("at"),
                                    F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("to")),
                        f"moves-{turn}")
        nodes = written(nodes.join(moves, "at", "left").select("id", F.coalesce("to", "at").alias("at")),
                        f"nodes-{turn}")
        edges = written(edges.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
                        .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                        .distinct(), f"edges-{turn}")
    smallest = nodes.groupBy("at").agg(F.min("id").alias("component"))
    return nodes.join(smallest, "at").select("id", "component")
