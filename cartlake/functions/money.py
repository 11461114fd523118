"""Exact money arithmetic.

Tables store amounts as doubles with cent precision. Sums use integer cents, which is exact,
independent of row order and much cheaper than decimal arithmetic. Only results are cast to decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    rint,
    when,
)

MONEY_TYPE = "decimal(18,2)"
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a double amount to integer cents."""
    return rint(_to_column(amount) * 100).cast("long")


def from_cents(amount_in_cents: Column | str) -> Column:
    """Convert integer cents to a decimal amount, preserving nulls."""
    return (
        _to_column(amount_in_cents).cast(_INTEGER_DECIMAL_TYPE) * lit(Decimal("0.01"))
    ).cast(MONEY_TYPE)


def sum_money(amount_in_cents: Column | str) -> Column:
    """Sum integer cents into a decimal amount, returning 0 for empty input."""
    return from_cents(coalesce(F.sum(amount_in_cents), lit(0)))


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price and round to cents, with ties rounded away from zero.

    Decimal arithmetic is only needed for prices with fractional cents. Adding 0.0 normalizes -0.0 to 0.0.
    """
    price_in_cents = rint(price * 100)
    rounded_total = F.round(quantity * price.try_cast("decimal(27,12)"), 2).cast(
        "double"
    )
    return when(
        price_in_cents / 100 == price, quantity * price_in_cents / 100 + 0.0
    ).otherwise(rounded_total)


def repair_line_total(billed_total: Column, quantity: Column, price: Column) -> Column:
    """Return the billed total, recomputing it from quantity and price if it is null or zero."""
    return when(billed_total != 0, billed_total).otherwise(line_total(quantity, price))


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute ``amount * numerator / denominator`` exactly on 64-bit integers, rounding ties away from zero.

    Requires ``numerator >= 0`` and ``denominator > 0``. Falls back to decimals only if 64 bits could overflow.
    """

    def scale_and_round(
        abs_amount: Column, numerator: Column, denominator: Column
    ) -> Column:
        return call_function(
            "div", abs_amount * numerator * 2 + denominator, denominator * 2
        )

    operands = (F.abs(amount), numerator, denominator)
    fits_in_long = greatest(*operands) < 2**31
    magnitude = when(fits_in_long, scale_and_round(*operands)).otherwise(
        scale_and_round(*[operand.cast(_INTEGER_DECIMAL_TYPE) for operand in operands])
    )
    return magnitude * when(amount < 0, -1).otherwise(1)
