"""Decimal expressions for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum an amount, returning 0.00 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def format_amount(number: Column) -> Column:
    """Format a double with two decimals, rounding half away from zero; null if not finite."""
    overflow_fallback = F.when(
        F.abs(number) < float("inf"), F.format_string("%.2f", number)
    )
    return F.coalesce(
        number.try_cast("decimal(38,2)").cast("string"), overflow_fallback
    )
