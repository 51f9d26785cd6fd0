"""Row filters on the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import PURCHASE


def purchases_only(df: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Rows whose tx_type is exactly the purchase label (no trimming or case folding)."""
    return df.where(F.col("tx_type") == F.lit(purchase))


PURCHASES_ONLY_SQL = "SELECT * FROM card_txn WHERE tx_type = '消费'"
