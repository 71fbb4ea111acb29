"""Extract position fixes (one valid position per vessel and second), the input to all track analytics.

A fix has ``mmsi``, ``second`` (event time in epoch seconds), ``seq``, ``latitude``, ``longitude``, ``sog`` and ``cog``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, timestamp_seconds

from wakeline.functions.clock import has_event_time
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.identifiers import has_valid_mmsi, is_position_report
from wakeline.operators.dedup import ARRIVAL_ORDER, first_per_key

# Maximum reportable speed, and the threshold below which a vessel is considered stationary, in knots.
MAX_SPEED_KNOTS = 102.2
STATIONARY_SPEED_KNOTS = 0.5

COORDINATE_COLUMNS = ["latitude", "longitude"]
TRACK_COLUMNS = ["mmsi", "second", *COORDINATE_COLUMNS]


def is_usable_position() -> Column:
    """Check whether a record is a position report with a valid MMSI, coordinates and event time."""
    return (
        is_position_report()
        & has_valid_mmsi()
        & has_valid_coordinates()
        & has_event_time()
    )


def speed_or_null() -> Column:
    """Return the speed, or null if it is out of range or an "unavailable" sentinel (63 in long-range reports)."""
    return expr(
        f"IF(sog >= 0 AND sog <= {MAX_SPEED_KNOTS} AND NOT (message_id = 27 AND sog = 63), sog, NULL)"
    )


def course_or_null() -> Column:
    """Return the course, or null if it is out of range or "unavailable"."""
    return expr("IF(cog >= 0 AND cog <= 359.9, cog, NULL)")


def clean_fixes(records: DataFrame) -> DataFrame:
    """Extract fixes from decoded records and deduplicate by vessel and second, keeping the first to arrive."""
    reports = records.filter(is_usable_position()).select(
        "mmsi",
        col("received_timestamp").alias("second"),
        *ARRIVAL_ORDER,
        *COORDINATE_COLUMNS,
        speed_or_null().alias("sog"),
        course_or_null().alias("cog"),
    )
    return first_per_key(reports, ["mmsi", "second"], ARRIVAL_ORDER).drop("ingest_ts")


def event_time() -> Column:
    """Return a fix's event time as the timestamp column ``event_ts``."""
    return timestamp_seconds("second").alias("event_ts")
