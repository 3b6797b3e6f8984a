"""Exact money arithmetic.

Tables store dollars as doubles with two decimal places. Sums use integer cents, so they do not
depend on row order or partitioning; multiplication by rates uses decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_TYPE = "decimal(24,2)"
_RATE_TYPE = "decimal(10,6)"


def to_cents(usd_column: str) -> Column:
    """Convert a dollar amount to integer cents."""
    return F.expr(f"cast(rint(`{usd_column}` * 100) as bigint)")


def to_dollars(prefix: str) -> Column:
    """Convert the column ``<prefix>_cents`` to dollars, aliased as ``<prefix>_usd``."""
    return F.expr(f"`{prefix}_cents` / 100").alias(f"{prefix}_usd")


def total(column: str | Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(column))


def to_decimal(amount: Column) -> Column:
    """Cast a dollar amount to a decimal."""
    return amount.cast(_AMOUNT_TYPE)


def to_wide_decimal(value: Column) -> Column:
    """Cast a count or an amount in cents to ``decimal(38,0)`` to avoid multiplication overflow."""
    return value.cast("decimal(38,0)")


def deduct_rate(amount: Column, rate: Column) -> Column:
    """Return ``amount * (1 - rate)`` as a decimal, rounded half up to the nearest cent."""
    return to_decimal(F.round(to_decimal(amount) * (1 - rate.cast(_RATE_TYPE)), 2))


def multiply_by_quantity(amount: Column, quantity: Column) -> Column:
    """Return ``amount * quantity`` as a decimal."""
    return to_decimal(to_decimal(amount) * quantity)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def divide_half_away(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding to the nearest integer with ties away from zero."""
    magnitude = F.call_function(
        "div", 2 * F.abs(dividend) + F.abs(divisor), 2 * F.abs(divisor)
    )
    return F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(-magnitude)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide integers with half-even (banker's) rounding. The divisor must be positive."""
    quotient = floor_divide(dividend, divisor)
    excess = 2 * F.pmod(dividend, divisor) - divisor
    should_round_up = (excess > 0) | ((excess == 0) & (F.pmod(quotient, 2) == 1))
    return quotient + should_round_up.cast("long")
