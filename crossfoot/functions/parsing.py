"""Parse numbers from text fields and workbook cells. Malformed or out-of-range values become null."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import bround, regexp_replace, translate, when

from crossfoot.functions.amounts import MONEY_TYPE, RATE_TYPE

_DIGITS = r"[0-9]+"
# The format a field must match to be parsed as each type. A plain cast is more lenient: it
# accepts padding, signs and non-ASCII digits, and rounds off extra decimal places.
_PATTERNS_BY_TYPE = {
    "int": _DIGITS,
    "bigint": _DIGITS,
    MONEY_TYPE: r"-?[0-9]{1,18}(\.[0-9]{1,4})?",
    RATE_TYPE: r"\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]{1,3})?\s*",
}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return _null_unless_matches(text, _PATTERNS_BY_TYPE[data_type]).try_cast(data_type)


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents as two parallel strings."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def clean_number(text: Column) -> Column:
    """Strip all but digits, decimal points and minus signs from a manually entered amount, then round half to even.

    Cleaning is lossy: ``(100)`` becomes 100 and ``1e5`` becomes 15. Returns null if no valid number
    remains or it overflows a 64-bit integer.
    """
    cleaned = regexp_replace(
        translate(text, *_build_digit_translation()), r"[^0-9.-]+", ""
    )
    number = _null_unless_matches(cleaned, r"-?([0-9]++\.?[0-9]*+|\.[0-9]++)")
    # Beyond the first decimal place, rounding depends only on whether any later digit is non-zero.
    shortened = regexp_replace(number, r"(?<=\.[0-9])0*+[1-9][0-9]*+", "1")
    return bround(shortened.try_cast("decimal(22,2)")).try_cast("bigint")
