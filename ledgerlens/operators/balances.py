"""Running and stored balances per card.

The running balance of a row is the opening balance plus the signed sum of
the card's amounts through that row, in ``(ts, id)`` order: top-ups and
refunds add, every other type subtracts.  Overdraft is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import MONEY, OPENING_BALANCE
from ledgerlens.functions.dates import epoch_seconds
from ledgerlens.functions.money import money_lit, signed_amount
from ledgerlens.operators.skew import HOT, mark_hot

CARD = ("student_id",)


def running_balance(
    df: DataFrame,
    opening: Decimal = OPENING_BALANCE,
    keys: Sequence[str] = CARD,
    out: str = "balance",
    chunk_seconds: int = 60,
    brought: DataFrame | None = None,
    only: DataFrame | None = None,
    undone: str | None = None,
) -> DataFrame:
    """Replace (or add) ``out`` with each row's recomputed running balance.

    Rows of ordinary cards are summed in one window per card.  Rows of hot
    cards (see :mod:`ledgerlens.operators.skew`) are split into chunks of
    ``chunk_seconds``; each chunk is summed on its own and shifted by the
    total of the card's earlier chunks, which a second, much smaller window
    over per-chunk totals provides.

    ``brought`` (the keys and ``brought``, one row per card) holds what rows
    before those of ``df`` add up to.  With ``only``, a table of keys, the rows
    of other cards keep their ``out``.  Both are joined to the totals: a join of
    the rows on the card would put all rows of a hot card into one task.

    ``undone`` names a column that is false for a row of a table, true for a
    repetition of such a row that takes it back, and null for a row to keep.
    What is taken back is left out with its repetition.  They meet in the
    windows of their card, so the table need not be joined on its ids first.
    """
    keys = list(keys)
    # Rows without a time come first, as in the order of the windows.
    chunk = F.coalesce(F.floor(epoch_seconds(F.col("ts")) / chunk_seconds), F.lit(-(1 << 62)))
    base = (mark_hot(df, keys)
            .withColumn("_signed", signed_amount(F.col("tx_type"), F.col("amount")))
            .withColumn("_chunk", F.when(F.col(HOT), chunk).otherwise(F.lit(0)).cast("bigint")))
    in_time = Window.partitionBy(*keys, "_chunk").orderBy("ts", "id")
    rows = base
    if undone is not None:
        at_its_place = F.max(undone).over(in_time.rangeBetween(Window.currentRow, Window.currentRow))
        rows = base.withColumn("_taken", at_its_place).where(F.col(undone).isNull() | ~F.col("_taken")).drop("_taken", undone)
        base = base.withColumn("_signed", F.when(F.col(undone), -F.col("_signed")).otherwise(F.col("_signed")))
    in_chunk = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_local", F.sum("_signed").over(in_chunk))

    none = F.lit(Decimal("0"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summed = base.where(F.col(HOT)) if brought is None and only is None else base
    offsets = (summed.groupBy(*keys, "_chunk").agg(F.sum("_signed").alias("_chunk_total"))
                     .select(*keys, "_chunk", F.coalesce(F.sum("_chunk_total").over(earlier), none).alias("_offset")))
    if brought is not None:
        offsets = (offsets.join(brought.select(*keys, "brought"), keys, "left")
                          .select(*keys, "_chunk", (F.col("_offset") + F.coalesce("brought", none)).alias("_offset")))
    if only is not None:
        offsets = offsets.join(only.select(*keys).distinct(), keys, "left_semi")

    joined = local.join(offsets, on=[*keys, "_chunk"], how="left")
    value = (money_lit(opening) + F.col("_local") + F.coalesce(F.col("_offset"), none)).cast(MONEY)
    if only is not None:
        value = F.when(F.col("_offset").isNotNull(), value).otherwise(F.col(out))
    return joined.withColumn(out, value).drop("_signed", "_chunk", "_local", "_offset", HOT)


def latest_balance(df: DataFrame, keys: Sequence[str] = CARD) -> DataFrame:
    """Stored balance on each card's newest row (greatest ts, then greatest id).

    ``max_by`` aggregates partially on every task before the shuffle, so a
    card with many rows costs no more than any other.
    """
    return df.groupBy(*keys).agg(
        F.max_by(F.col("balance"), F.struct("ts", "id")).alias("current_balance"))


RUNNING_BALANCE_SQL = """
SELECT id, student_id, ts,
       CAST(500.00 + SUM(CASE WHEN tx_type IN ('充值', '退款') THEN amount ELSE -amount END)
            OVER (PARTITION BY student_id ORDER BY ts, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
FROM card_txn
"""

LATEST_BALANCE_SQL = """
SELECT student_id, balance AS current_balance FROM card_txn
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY ts DESC, id DESC) = 1
"""


def _recomputed_sql(src: str) -> str:
    return f"""
SELECT id, student_id, name, major, grade,
       CAST(500.00 + SUM(CASE WHEN tx_type IN ('充值', '退款') THEN amount ELSE -amount END)
            OVER (PARTITION BY student_id ORDER BY ts, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance,
       ts, amount, merchant_type, location, tx_type
FROM {src}
"""


REBALANCE_LEDGER_SQL = _recomputed_sql("card_txn")
MIGRATE_LEGACY_LEDGER_SQL = _recomputed_sql("""(
SELECT id, student_id, name, major, grade, ts, amount, merchant_type, location, tx_type FROM legacy_txn
UNION ALL
SELECT id, student_id, name, major, grade, ts, amount, merchant_type, location, tx_type FROM card_txn)""")
