"""Finding keys that hold too many rows for one task.

A card used by a shared point-of-sale terminal can hold a large share of the
ledger.  Window operators partitioned by card would put all of its rows into
one task, so they first mark such *hot* keys and split them into time chunks.

A key is hot when it holds more than ``1 / (2 * P)`` of all rows, where ``P``
is the number of shuffle partitions.  At most ``2 * P`` keys can pass that
test, so the list of hot keys has a size bound fixed by configuration and is
always safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shuffle_partitions

HOT = "_hot"


def hot_keys(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Keys of ``df`` holding more than 1/(2P) of its rows (at most 2P rows)."""
    p = parts or shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    total = counts.select(F.sum("_key_rows")).scalar()
    return counts.where(F.col("_key_rows") * F.lit(2 * p) > total).select(*keys, F.lit(True).alias(HOT))


def mark_hot(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Add a boolean ``_hot`` column telling whether the row's key is hot."""
    hot = hot_keys(df, keys, parts)
    return (df.join(F.broadcast(hot), on=list(keys), how="left")
              .withColumn(HOT, F.coalesce(F.col(HOT), F.lit(False))))
