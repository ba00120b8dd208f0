"""Arithmetic on local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def time_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Bucket timestamps into consecutive slots of ``slot_seconds`` seconds and return the slot index."""
    elapsed_seconds = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    return floor(elapsed_seconds / slot_seconds)
