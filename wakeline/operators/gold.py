"""Apply data quality checks to records and prepare the accepted ones for the gold tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_seconds, when

from wakeline.functions.clock import has_event_time
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.identifiers import has_valid_mmsi
from wakeline.operators.validation import out_of_range_sql
from wakeline.runtime import rebalance_small_output

COMPLETENESS_THRESHOLD = 0.7

# A gold table has one row per vessel and event time.
KEY_COLUMNS = ["mmsi", "event_ts"]

# Fields that count toward a position report's completeness, mapped to their "unavailable" sentinel, if any.
SCORED_FIELDS: Mapping[str, float | None] = {
    "latitude": None,
    "longitude": None,
    "sog": 102.3,
    "cog": 360,
    "true_heading": 511,
    "nav_status": None,
    "rate_of_turn_raw": None,
    "position_accuracy": None,
    "utc_second": None,
    "source_station": None,
}


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def _identity_rejection_reason() -> Column:
    return when(col("record_quality") == "ERROR", "TAGGED_ERROR").when(
        _is_false_or_null(has_valid_mmsi()), "BAD_MMSI"
    )


def validate_positions(
    reports: DataFrame,
    threshold: float = COMPLETENESS_THRESHOLD,
    fields: Mapping[str, float | None] = SCORED_FIELDS,
) -> DataFrame:
    """Add ``completeness`` (the fraction of ``fields`` populated) and ``verdict`` to each position report.

    The verdict is KEEP, or the first reason for excluding the report from the gold table.
    """
    populated_count_sql = " + ".join(
        (
            f"IF({name} IS NOT NULL, 1, 0)"
            if sentinel is None
            else f"IF({name} != {sentinel}, 1, 0)"
        )
        for name, sentinel in fields.items()
    )
    verdict = (
        _identity_rejection_reason()
        .when(_is_false_or_null(has_valid_coordinates()), "BAD_POSITION")
        .when(expr(out_of_range_sql("sog", 0, 102.2, unavailable=102.3)), "BAD_SPEED")
        .when(_is_false_or_null(has_event_time()), "NO_TIME")
        .when(col("completeness") < threshold, "INCOMPLETE")
        .otherwise("KEEP")
    )
    return reports.withColumn(
        "completeness", expr(populated_count_sql) / len(fields)
    ).withColumn("verdict", verdict)


def classify_static_reports(records: DataFrame) -> DataFrame:
    """Select complete static reports (type 5 and merged type 24) and add a ``verdict`` to each."""
    verdict = (
        _identity_rejection_reason()
        .when(_is_false_or_null(has_event_time()), "NO_TIME")
        .otherwise("KEEP")
    )
    return records.filter(
        "message_id = 5 OR (message_id = 24 AND type24_joined)"
    ).withColumn("verdict", verdict)


def select_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Select accepted records, adding the key column ``event_ts`` and ``updated_ts`` for ordering corrections."""
    timestamp_columns = {
        "event_ts": timestamp_seconds("received_timestamp"),
        "updated_ts": col("ingest_ts"),
    }
    return validated_df.filter("verdict = 'KEEP'").withColumns(timestamp_columns)


def select_skipped_records(validated_df: DataFrame) -> DataFrame:
    """Select the few rejected records, rebalanced so that logging them does not write a small file per task."""
    return rebalance_small_output(validated_df.filter("verdict != 'KEEP'"))
