"""Exact money arithmetic. Amounts stay decimal and are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillhouse.model import AMOUNT, PRICE


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(AMOUNT)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(AMOUNT)


def to_scaled_units(amount: Column) -> Column:
    """Convert an amount to ten-thousandths. Every amount fits in a bigint, which sums much faster than a wide decimal."""
    return (amount * 10_000).cast("bigint")


def from_scaled_units(units: Column) -> Column:
    """Convert ten-thousandths back to a decimal amount."""
    return (units.cast("decimal(18,0)") * Decimal("0.0001")).cast(AMOUNT)


def divide_money(amount: Column, count: Column, data_type: str = PRICE) -> Column:
    """Return ``amount / count`` to four decimal places, or null if the count is zero.

    Use this for averages instead of ``avg``, which rounds to eight places first and can cause double-rounding errors.
    """
    return try_divide(amount.cast(AMOUNT), count).cast(data_type)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
