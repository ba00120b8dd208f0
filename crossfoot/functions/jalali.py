"""Jalali (Solar Hijri) calendar functions, based on the 33-year arithmetic cycle.

Days are ``YYYYMMDD`` integers and months are ``YYYYMM``. They are never parsed as dates: 14040231 is a
valid Jalali date, and the feeds also contain invalid dates whose amounts must still be counted.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, least, lit, substring, unix_date, when

from crossfoot.functions.amounts import integer_divide

_DAYS_BEFORE_1970 = 492_268
_DAYS_IN_33_YEARS = 12_053
# Months 1 to 6 have 31 days. The rest have 30, except that month 12 has 29 in a non-leap year.
_DAYS_IN_LONG_MONTHS = 186
_MAX_INT = 2**31 - 1


def leading_digits(number: Column, length: int) -> Column:
    """Return the first ``length`` characters of an integer, as an integer. A minus sign counts as a character."""
    return substring(number.cast("string"), 1, length).cast("int")


def year_month(day: Column) -> Column:
    """Extract the ``YYYYMM`` month as the first six digits of ``day``, regardless of its length."""
    has_eight_digits = day.between(10_000_000, 99_999_999)
    return when(has_eight_digits, integer_divide(day, 100).cast("int")).otherwise(
        leading_digits(day, 6)
    )


def since_year_sql(day_col: str, year: int) -> str:
    """Build a standard SQL predicate that is true when the month of ``day_col`` is in ``year`` or later.

    The predicate has one range per possible digit count. Unlike a filter on the derived month, range
    filters on the stored column can be pushed down to use Parquet statistics and database indexes.
    """
    lower_bounds = {digits: year * 10 ** (digits - 4) for digits in range(6, 11)}
    ranges = (
        f"{day_col} BETWEEN {lower_bound} AND {min(10**digits - 1, _MAX_INT)}"
        for digits, lower_bound in lower_bounds.items()
        if lower_bound <= _MAX_INT
    )
    return f"({' OR '.join(ranges)})"


def is_since_year(day_col: str, year: int) -> Column:
    """Check whether the month of ``day_col`` is in ``year`` or later."""
    return expr(since_year_sql(day_col, year))


def is_valid_month(month: Column) -> Column:
    """Check whether a month has six digits and ends in 01 to 12."""
    return month.between(100_000, 999_999) & (month % 100).between(1, 12)


def month_index(month: Column | int) -> Column:
    """Convert a valid ``YYYYMM`` month to an index that is consecutive across year boundaries."""
    month = lit(month)
    return (integer_divide(month, 100) * 12 + month % 100 - 1).cast("int")


def month_from_index(index: Column) -> Column:
    """Convert an index from :func:`month_index` back to a ``YYYYMM`` month."""
    return (integer_divide(index, 12) * 100 + index % 12 + 1).cast("int")


def is_valid_day(day: Column) -> Column:
    """Check whether ``day`` is a valid eight-digit Jalali date. Returns false for null."""
    month = integer_divide(day, 100)
    is_leap_year = (integer_divide(day, 10_000) * 25 + 11) % 33 < 8
    days_in_month = (
        when(month % 100 <= 6, 31)
        .when((month % 100 <= 11) | is_leap_year, 30)
        .otherwise(29)
    )
    return (
        day.isNotNull() & is_valid_month(month) & (day % 100).between(1, days_in_month)
    )


def _days_before_year(year: Column) -> Column:
    return (year - 1) * 365 + integer_divide(year * 8 + 21, 33)


def to_epoch_day(day: Column) -> Column:
    """Convert a valid Jalali date to the number of days since 1970-01-01."""
    months_before = integer_divide(day, 100) % 100 - 1
    day_of_year = months_before * 30 + least(months_before, lit(6)) + day % 100 - 1
    return (
        _days_before_year(integer_divide(day, 10_000)) + day_of_year - _DAYS_BEFORE_1970
    ).cast("int")


def to_jalali(gregorian: Column) -> Column:
    """Convert a Gregorian date or local timestamp to a Jalali ``YYYYMMDD`` integer."""
    days = unix_date(gregorian.cast("date")).cast("long") + _DAYS_BEFORE_1970
    year = integer_divide(days * 33 + 3, _DAYS_IN_33_YEARS) + 1
    day_of_year = days - _days_before_year(year)
    second_half_offset = day_of_year - _DAYS_IN_LONG_MONTHS
    month_and_day = when(
        second_half_offset < 0,
        integer_divide(day_of_year, 31) * 100 + day_of_year % 31 + 101,
    ).otherwise(
        integer_divide(second_half_offset, 30) * 100 + second_half_offset % 30 + 701
    )
    return (year * 10_000 + month_and_day).cast("int")


def jalali_day(gregorian: date) -> int:
    """Convert a Python date as :func:`to_jalali` does. Used to name a job's files after its as-of date."""
    days = (gregorian - date(1970, 1, 1)).days + _DAYS_BEFORE_1970
    year = (days * 33 + 3) // _DAYS_IN_33_YEARS + 1
    day_of_year = days - (year - 1) * 365 - (year * 8 + 21) // 33
    month, day = (
        divmod(day_of_year, 31)
        if day_of_year < _DAYS_IN_LONG_MONTHS
        else divmod(day_of_year - 6, 30)
    )
    return year * 10_000 + (month + 1) * 100 + day + 1
