"""Exact arithmetic on dollar amounts of any size.

An amount multiplied by a rate has a scale of 16, which leaves too few integer digits for very large sums. *Dollars*
are therefore stored as a struct of ``whole`` and ``fraction`` fields that are summed separately. The carry from
``fraction`` to ``whole`` is applied only when needed, since decimal division is slow and duplicates its input expression.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, struct, when

from crossfoot.functions import amounts
from crossfoot.functions.amounts import WHOLE_TOTAL_TYPE, add_up, integer_divide

# Leaves enough precision to add five values without losing scale.
_FRACTION_TYPE = "decimal(34,16)"


def _dollars_struct(whole: Column, fraction: Column) -> Column:
    return struct(
        whole.cast(WHOLE_TOTAL_TYPE).alias("whole"),
        fraction.cast(_FRACTION_TYPE).alias("fraction"),
    )


def _apply_carry(whole: Column, fraction: Column) -> Column:
    carry = floor(fraction)
    return _dollars_struct(whole + carry, fraction - carry)


def _narrow_if_fits(number: Column, integer_digits: int, places: int) -> Column:
    """Cast to a narrower decimal type, or return null if the integer part has more than ``integer_digits`` digits."""
    return when(
        F.abs(number) < 10**integer_digits,
        number.cast(f"decimal({integer_digits + places},{places})"),
    )


def carried(dollars: Column) -> Column:
    """Normalise the fraction to [0, 1) so that struct ordering matches numeric ordering."""
    return _apply_carry(dollars["whole"], dollars["fraction"])


def convert_to_dollars(amount: Column, rate: Column) -> Column:
    """Multiply an amount by an exchange rate. Rates have a scale of 12, so multiples of 10^12 yield whole dollars."""
    trillion = 10**12
    product = _narrow_if_fits(amount, 14, 4) * rate
    whole = integer_divide(amount, trillion) * (rate * trillion).cast("decimal(15,0)")
    split_product = _apply_carry(
        whole, (amount % trillion).cast("decimal(16,4)") * rate
    )
    return when(F.abs(product) < 10**9, _dollars_struct(lit(0), product)).otherwise(
        split_product
    )


def times(dollars: Column, count: Column) -> Column:
    """Multiply a dollar amount by an integer of any size."""
    whole = dollars["whole"]
    fraction = dollars["fraction"]
    base = 10**16
    product = _narrow_if_fits(fraction, 9, 16) * _narrow_if_fits(count, 8, 0)
    remainder = (fraction % 1).cast("decimal(16,16)")
    whole_product = (whole + integer_divide(fraction, 1)) * count + integer_divide(
        count, base
    ) * (remainder * base).cast("decimal(16,0)")
    split_product = _dollars_struct(
        whole_product, (count % base).cast("decimal(16,0)") * remainder
    )
    return when(product.isNotNull(), _dollars_struct(whole * count, product)).otherwise(
        split_product
    )


def scale_dollars(dollars: Column, factor: int) -> Column:
    """Multiply a dollar amount, already normalised by :func:`carried`, by a constant of up to 17 digits."""
    return _dollars_struct(
        dollars["whole"] * factor, dollars["fraction"].cast("decimal(16,16)") * factor
    )


def net_balance(added: Iterable[Column], subtracted: Iterable[Column] = ()) -> Column:
    """Return the row-wise sum of the ``added`` dollar columns minus the ``subtracted`` ones."""
    terms = [(term["whole"], term["fraction"]) for term in added]
    terms += [(-term["whole"], -term["fraction"]) for term in subtracted]
    return _dollars_struct(*map(add_up, zip(*terms)))


def total(dollars: Column, over: WindowSpec | None = None) -> Column:
    """Sum over a group or window, ignoring nulls and returning 0 if there are no values."""
    whole = amounts.total(dollars["whole"], WHOLE_TOTAL_TYPE, over).alias("whole")
    return struct(
        whole,
        amounts.total(dollars["fraction"], _FRACTION_TYPE, over).alias("fraction"),
    )


def _as_decimal(dollars: Column) -> Column:
    """Convert to an exact decimal, or null if the magnitude is 10^20 or more."""
    return dollars["whole"].try_cast("decimal(20,0)") + dollars["fraction"]


def exceeds(dollars: Column, threshold: float) -> Column:
    """Check whether the exact amount is greater than a threshold of up to 18 digits."""
    return coalesce(
        _as_decimal(dollars) > lit(Decimal(str(threshold))), dollars["whole"] > 0
    )


def as_double(dollars: Column, places: int | None = None) -> Column:
    """Convert to the nearest double, first rounding half away from zero to ``places`` decimals if given."""
    decimal_amount = (
        _as_decimal(dollars)
        if places is None
        else F.round(_as_decimal(dollars), places)
    )
    return coalesce(
        decimal_amount.cast("double"),
        dollars["whole"].cast("double") + dollars["fraction"].cast("double"),
    )
