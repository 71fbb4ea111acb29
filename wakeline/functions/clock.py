"""UTC time arithmetic on epoch values, so that results are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

# Epoch seconds for the start of year 1 and the end of year 9999.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def has_event_time() -> Column:
    """Return whether ``received_timestamp`` is a positive, in-range epoch second; null if it is missing."""
    return col("received_timestamp").between(1, MAX_EPOCH_SECOND)


def period_number(epoch_second: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains ``epoch_second``."""
    return floor(epoch_second / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``period_seconds`` since the epoch."""
    return timestamp_seconds(
        period_number(unix_seconds(timestamp), period_seconds) * period_seconds
    )


def utc_date(epoch_second: Column) -> Column:
    """Convert an epoch second to a UTC date."""
    return date_from_unix_date(period_number(epoch_second, DAY).cast("int"))


def latest_arrival(df: DataFrame) -> Column:
    """Return the maximum ``ingest_ts`` of a log or micro-batch. Timeouts use this instead of wall-clock time."""
    return df.agg(F.max("ingest_ts")).scalar()
