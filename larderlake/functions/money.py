"""Exact decimal arithmetic. Ties round away from zero (HALF_UP), and overflow returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larderlake.functions.columns import ColumnOrName, as_column

# Storage types for amounts and their totals, and the precision of stored percentages.
AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(21,2)"
PERCENTAGE_DIGITS = 5

_HUNDREDTH = Decimal("0.01")


def to_amount(col: ColumnOrName) -> Column:
    """Cast a decimal to ``AMOUNT_TYPE``; null on overflow."""
    return as_column(col).try_cast(AMOUNT_TYPE)


def double_to_decimal(col: ColumnOrName, precision: int = 10) -> Column:
    """Round a double to a decimal using its shortest representation; null on NaN or overflow.

    Spark's cast formats each double as a string and parses it. Nearly all values already have at
    most two decimal places, and those take an integer fast path that gives the same result.
    """
    col = as_column(col).try_cast("double")
    decimal_type = f"decimal({precision},2)"
    hundredths = F.rint(col * 100)
    use_fast_path = (hundredths / 100 == col) & (F.abs(hundredths) < 10**precision)
    fast_path = from_cents(hundredths.cast("bigint")).cast(decimal_type)
    return F.when(use_fast_path, fast_path).otherwise(col.try_cast(decimal_type))


def net_price(qty: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Return the line item total after discount."""
    return _percent_of(qty * unit_price, 100 - discount_pct)


def discount_amount(qty: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Return the discount amount for a line item."""
    return _percent_of(qty * unit_price, discount_pct)


def _percent_of(gross: Column, percent: Column) -> Column:
    # Multiplying by 0.01 is as exact as dividing by 100, and decimal division is far slower.
    return to_amount(gross * percent * _HUNDREDTH)


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of non-null amounts, or 0.00 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal with scale 2 to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) * _HUNDREDTH


def sum_of_amounts(amount: ColumnOrName) -> Column:
    """Aggregate function: equivalent to ``sum``, but accumulated in integer cents.

    This is faster with very many groups, because Spark stores high-precision decimal sums as bytes.
    """
    return from_cents(F.sum(to_cents(amount)))


def exact_ratio(numerator: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Divide to ``scale`` decimal places without floating-point error; null if ``count`` is 0."""
    return F.round(F.try_divide(as_column(numerator).cast(TOTAL_TYPE), count), scale)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in full double precision; null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
