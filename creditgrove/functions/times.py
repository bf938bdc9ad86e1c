"""Timestamps use UTC wall-clock time (``timestamp_ntz``), so the session time zone never shifts a date or hour."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_wall_clock(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def sent_date() -> Column:
    """Derive the ``sent_date`` column from a message's ``sent_at`` timestamp."""
    return F.col("sent_at").cast("date").alias("sent_date")
