"""Bitmap encoding for integer sets. Each block of 64 consecutive integers is stored as one long."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitmap_block(column: str) -> Column:
    """Return the bitmap block index of the integer in ``column``."""
    return shiftright(column, 6).alias("block")


def bitmap_mask(column: str) -> Column:
    """Return the integer's bit mask within its block. Aggregate with ``bit_or`` to build the block's bitmap."""
    return expr(f"shiftleft(1L, CAST({column} & 63 AS int))")
