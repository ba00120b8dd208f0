"""Exact arithmetic on monetary amounts.

Amounts remain decimals until presentation so that totals and threshold comparisons are deterministic
regardless of partitioning.
"""

import operator
from collections.abc import Iterable
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    ceil,
    coalesce,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from crossfoot.functions.evaluation import let

MONEY_TYPE = "decimal(22,4)"
TOTAL_TYPE = "decimal(38,4)"
WHOLE_TOTAL_TYPE = "decimal(38,0)"
RATE_TYPE = "decimal(15,12)"

MILLION = 1_000_000


class RoundingMode(StrEnum):
    """Strategy for rounding to a whole number."""

    HALF_AWAY = "half_away"
    HALF_EVEN = "half_even"
    TRUNCATE = "truncate"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def add_up(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def total(
    amount: Column | str, data_type: str = TOTAL_TYPE, over: WindowSpec | None = None
) -> Column:
    """Sum over a group or window, ignoring nulls and returning 0 if there are no values."""
    return coalesce(
        F.sum(amount) if over is None else F.sum(amount).over(over), lit(0)
    ).cast(data_type)


def round_amount(amount: Column, mode: RoundingMode = RoundingMode.HALF_AWAY) -> Column:
    """Round a decimal amount to a whole number, keeping a decimal type."""
    match RoundingMode(mode):
        case RoundingMode.HALF_AWAY:
            return F.round(amount)
        case RoundingMode.HALF_EVEN:
            return bround(amount)
        case RoundingMode.TRUNCATE:
            return when(amount < 0, ceil(amount)).otherwise(floor(amount))


def whole_millions(
    amount: Column, mode: RoundingMode = RoundingMode.HALF_AWAY
) -> Column:
    """Convert a decimal amount to whole millions.

    Rounds before dividing to avoid double rounding: dividing a high-precision decimal keeps only six
    decimal places, so 2,499,999.9 would otherwise round to 3.
    """
    match RoundingMode(mode):
        case RoundingMode.HALF_AWAY:
            amount = F.round(amount, -6)
        case RoundingMode.HALF_EVEN:
            amount = bround(amount, -6)
    return integer_divide(amount, MILLION)


def to_millions(amount: Column) -> Column:
    """Convert an amount to millions without rounding."""
    return amount.cast("double") / MILLION


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def comparable_product(left: Column, right: Column) -> Column:
    """Return the exact product of two non-negative totals, for use in comparisons only.

    The product can need twice the maximum decimal precision, so it is returned as a struct of
    base-10^18 digits, most significant first.
    """
    base = 10**18

    def split_digits(amount: Column) -> Column:
        unscaled = (amount * 10_000).cast(WHOLE_TOTAL_TYPE)
        return array(unscaled % base, integer_divide(unscaled, base)).cast(
            "array<decimal(18,0)>"
        )

    def multiply(factors: Column) -> Column:
        a, b = factors[0], factors[1]
        low = a[0] * b[0]
        middle = a[1] * b[0] + a[0] * b[1] + integer_divide(low, base)
        high = a[1] * b[1] + integer_divide(middle, base)
        return struct(
            high.alias("high"),
            (middle % base).alias("middle"),
            (low % base).alias("low"),
        )

    return let(array(split_digits(left), split_digits(right)), multiply)
