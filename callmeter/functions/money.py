"""Money arithmetic in exact decimals.

Amounts are pesos as DECIMAL. Commissions are rounded half-up to cents, VAT
is computed from the rounded commission and rounded again, and the total is
their sum, so ``total - vat == commission`` always holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmeter import schemas


def dec(value: Decimal | str | int) -> Column:
    """An exact decimal literal; never a double."""
    return F.lit(Decimal(str(value)))


def to_cents(amount: Column) -> Column:
    """Round half-up to two decimals and store as DECIMAL(18,2)."""
    return F.round(amount, 2).cast(schemas.MONEY)


def vat_of(commission: Column, rate: Decimal) -> Column:
    return to_cents(commission * dec(rate))


def format_money(amount: Column) -> Column:
    """Display text with ',' thousands and exactly two decimals: '1,234,567.50'.

    Amounts are already cents, so no rounding happens; NULL stays NULL.
    """
    return F.format_number(amount, 2)


def zero_of(dtype) -> Column:
    """A zero literal of the given decimal type, so coalesce keeps that type."""
    return F.lit(0).cast(dtype)
