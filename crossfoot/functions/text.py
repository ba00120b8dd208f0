"""Clean and compare manually entered labels and names in Latin and Arabic script."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    lit,
    lower,
    substr,
    translate,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ZERO_WIDTH_NON_JOINER = "\N{ZERO WIDTH NON-JOINER}"
# Persian and Arabic keyboards produce different code points for yeh and kaf that look alike.
_PERSIAN_LETTERS = "\N{ARABIC LETTER FARSI YEH}\N{ARABIC LETTER KEHEH}"
_ARABIC_LETTERS = "\N{ARABIC LETTER YEH}\N{ARABIC LETTER KAF}"

# Placeholder for missing names in reports.
MISSING_NAME = "Null"


def strip_label(label: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would remove only ASCII spaces."""
    return btrim(label, lit(WHITE_SPACE))


def normalise(text: Column) -> Column:
    """Lowercase text, map Persian yeh and kaf to Arabic, and remove whitespace and zero-width non-joiners."""
    return translate(
        lower(text),
        _PERSIAN_LETTERS + WHITE_SPACE + _ZERO_WIDTH_NON_JOINER,
        _ARABIC_LETTERS,
    )


def display_name(name: Column) -> Column:
    """Return a name for reports, replacing null and empty strings with ``MISSING_NAME``."""
    return when(name != "", name).otherwise(MISSING_NAME)


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return concat(left(text, position - 1), substr(text, position + 1))
