"""Trailing-window counts: how many of a card's rows fall in the last W minutes.

For a row at time t, n counts the card's rows whose time lies in (t - W, t]
and that come at or before the row in (ts, id) order.  A row exactly W old
is out, rows sharing a second count 1, 2, 3 in id order, and later rows
never count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import BURST_WINDOW_MINUTES
from ledgerlens.functions.dates import epoch_seconds
from ledgerlens.operators.skew import HOT, mark_hot

CARD = ("student_id",)


def trailing_count(
    df: DataFrame,
    window_minutes: int = BURST_WINDOW_MINUTES,
    keys: Sequence[str] = CARD,
    out: str = "n",
    chunk_seconds: int | None = None,
    first_at_same_ts: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``, the trailing count of each row.

    n = (rows at or before this one in (sec, id) order) - (rows at least W
    older), computed per card.  Hot cards are cut into time chunks of at
    least W seconds; each chunk also receives copies of the previous chunk's
    last W seconds of rows, so every row's window lies inside its own
    partition.  The copies only serve as context and are dropped afterwards.

    With ``first_at_same_ts`` a struct column ``_first`` holds those fields of
    the card's lowest-id row at the same second, computed in the same window.
    """
    keys = list(keys)
    width = window_minutes * 60
    chunk = max(chunk_seconds or width, width)
    base = (mark_hot(df, keys)
            .withColumn("_sec", epoch_seconds(F.col("ts")))
            .withColumn("_chunk", F.when(F.col(HOT), F.floor(F.col("_sec") / chunk))
                                   .otherwise(F.lit(0)).cast("bigint"))
            .withColumn("_ctx", F.lit(False)))
    context = (base.where(F.col(HOT) & (F.col("_sec") >= (F.col("_chunk") + 1) * chunk - width))
                   .withColumn("_chunk", F.col("_chunk") + 1)
                   .withColumn("_ctx", F.lit(True)))
    rows = base.unionByName(context)
    part = Window.partitionBy(*keys, "_chunk")
    upto = F.count(F.lit(1)).over(
        part.orderBy("_sec", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    aged = F.count(F.lit(1)).over(part.orderBy("_sec").rangeBetween(Window.unboundedPreceding, -width))
    counted = rows.withColumn(out, (upto - aged).cast("bigint"))
    if first_at_same_ts:
        same_second = part.orderBy("_sec").rangeBetween(0, 0)
        fields = F.struct(*[F.col(c) for c in first_at_same_ts])
        counted = counted.withColumn("_first", F.min_by(fields, F.col("id")).over(same_second))
    return counted.where(~F.col("_ctx")).drop("_sec", "_chunk", "_ctx", HOT)


def trailing_count_sql(table: str, window_minutes: int = BURST_WINDOW_MINUTES) -> str:
    """Reference SQL for the trailing count over ``table`` (used by tests)."""
    return f"""
SELECT id, student_id, ts,
       COUNT(*) OVER (PARTITION BY student_id ORDER BY ts, id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
     - COUNT(*) OVER (PARTITION BY student_id ORDER BY epoch(ts)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND {window_minutes * 60} PRECEDING) AS n
FROM {table}
"""


TRAILING_COUNT_SQL = f"SELECT id, n FROM ({trailing_count_sql('card_txn')})"
