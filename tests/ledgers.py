"""Small hand-made ledgers for rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.ledger import LEDGER_SCHEMA

PURCHASE, TOP_UP, REFUND = "消费", "充值", "退款"


def row(id, ts, amount, tx_type=PURCHASE, student_id="2025001", name="张三", major="计算机", grade="2025",
        balance=None, location="一食堂", merchant_type="餐饮"):
    if isinstance(ts, str):
        ts = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    bal = None if balance is None else Decimal(str(balance))
    return (id, student_id, name, major, grade, bal, ts, Decimal(str(amount)), merchant_type, location, tx_type)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
