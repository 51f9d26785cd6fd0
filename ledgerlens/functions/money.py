"""Money expressions: signed amounts, exact sums, parsing and text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import CREDIT_TYPES, MONEY

# A finite decimal of ASCII digits with optional sign, point and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def money_lit(value) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def signed_amount(tx_type: Column, amount: Column) -> Column:
    """Top-ups and refunds add to the balance; every other type subtracts."""
    return F.when(tx_type.isin(*CREDIT_TYPES), amount).otherwise(-amount)


def money_sum(amount: Column) -> Column:
    """Exact sum of a money column, kept at two decimals."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column) -> Column:
    return F.coalesce(money_sum(amount), money_lit("0"))


def mean_double(total: Column, count: Column) -> Column:
    """Mean as a double: the exact sum divided by the count; null when empty."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def parse_money(text: Column) -> Column:
    """Parse trimmed text as money rounded half up to cents; null when not a finite number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY))


def money_text(value: Column) -> Column:
    """Plain decimal text with exactly two decimals and no grouping; null stays null."""
    return value.cast(MONEY).cast("string")
