"""Detect when an aid to navigation (type 21), such as a buoy or beacon, reports being off its charted position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, timestamp_seconds

from wakeline.analytics.fixes import TRACK_COLUMNS
from wakeline.functions.clock import has_event_time
from wakeline.functions.geo import distance_km, position_struct, has_valid_coordinates
from wakeline.functions.identifiers import has_valid_mmsi
from wakeline.operators.dedup import ARRIVAL_ORDER, REPORT_KEY, first_per_key
from wakeline.operators.timeline import assign_run_numbers


def find_off_position_periods(records: DataFrame) -> DataFrame:
    """Return one row per run of consecutive off-position reports, so the responsible authority can recover the aid.

    ``drift_km`` is the distance from the preceding on-position report to the last report of the run. It is null if
    the aid has no earlier on-position report.
    """
    is_aid_report = expr("message_id = 21 AND off_position IS NOT NULL")
    reports = records.filter(
        is_aid_report & has_valid_mmsi() & has_valid_coordinates() & has_event_time()
    )
    timeline = first_per_key(reports, REPORT_KEY, ARRIVAL_ORDER).withColumn(
        "second", col("received_timestamp")
    )
    runs = assign_run_numbers(
        timeline.select(*TRACK_COLUMNS, "off_position"),
        lambda previous, current: previous.off_position != current.off_position,
        "spell",
    )
    return (
        runs.filter("off_position")
        .groupBy("mmsi", "spell")
        .agg(
            timestamp_seconds(F.min("second")).alias("start_ts"),
            timestamp_seconds(F.max("second")).alias("end_ts"),
            count("*").alias("report_count"),
            distance_km(
                min_by("previous", "second"), max_by(position_struct(), "second")
            ).alias("drift_km"),
        )
        .drop("spell")
    )
