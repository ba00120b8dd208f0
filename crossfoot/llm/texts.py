"""Text and word column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return unhex(left(sha2(text, 256), lit(32)))
