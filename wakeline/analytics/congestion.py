"""Harbour congestion metrics: hourly occupancy and vessel waiting times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    unix_seconds,
    when,
)

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS
from wakeline.analytics.tracks import SEGMENT_GAP_SECONDS
from wakeline.functions.clock import HOUR, period_number, utc_date
from wakeline.functions.geo import distance_km, position_struct
from wakeline.runtime import checkpoint

APPROACH_KM = 30

_MOVEMENT_COLUMNS = ["arrivals", "departures", "first_heard", "last_heard"]


def _to_movement_events(calls: DataFrame, fixes: DataFrame) -> DataFrame:
    """Unpivot each harbour call into a start event and an end event.

    An event at the vessel's first or last fix marks the boundary of the data, not a real arrival or departure.
    """
    track_bounds = fixes.groupBy("mmsi").agg(
        F.min("second").alias("first_fix"), F.max("second").alias("last_fix")
    )
    start_event = "unix_seconds(arrival_ts), IF(unix_seconds(arrival_ts) = first_fix, 'first_heard', 'arrivals')"
    end_event = "unix_seconds(departure_ts), IF(unix_seconds(departure_ts) = last_fix, 'last_heard', 'departures')"
    return calls.join(track_bounds, "mmsi").selectExpr(
        "harbour_id", f"stack(2, {start_event}, {end_event}) AS (second, kind)"
    )


def compute_hourly_occupancy(
    calls: DataFrame, fixes: DataFrame, records: DataFrame
) -> DataFrame:
    """Return arrivals, departures, and starting and peak vessel counts per harbour and occupied hour.

    Hours without events are filled in only within the ingest time range of ``records``, since clock errors can
    stretch a call over decades. To avoid sending all calls of a busy harbour to one task, the running count is
    computed in two stages: first within each hour, over at most 3,600 rows, and then over one row per hour.
    """
    intra_hour_window = Window.partitionBy("harbour_id", "hour").orderBy("second")
    harbour_window = Window.partitionBy("harbour_id").orderBy("hour")
    net_change = expr("arrivals + first_heard - departures - last_heard")
    hour = col("hour")
    active_hours = (
        _to_movement_events(calls, fixes)
        .groupBy(
            "harbour_id", period_number(col("second"), HOUR).alias("hour"), "second"
        )
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in _MOVEMENT_COLUMNS))
        .withColumn("gain", F.sum(net_change).over(intra_hour_window))
        .groupBy("harbour_id", "hour")
        .agg(
            *(F.sum(kind).alias(kind) for kind in _MOVEMENT_COLUMNS),
            expr("greatest(max(gain), 0) AS peak_gain"),
        )
        .withColumns(
            {
                "after": F.sum(net_change).over(harbour_window),
                "next_hour": lead(hour).over(harbour_window),
            }
        )
        .withColumn("before", col("after") - net_change)
    )
    ingest_hour = period_number(unix_seconds("ingest_ts"), HOUR)
    ingest_range = records.agg(array(F.min(ingest_hour), F.max(ingest_hour))).scalar()
    gap_bounds = {
        "since": greatest(hour + 1, ingest_range[0]),
        "until": least(col("next_hour") - 1, ingest_range[1]),
    }
    output_hour = explode(
        expr(
            "array(hour) || IF(after > 0 AND since <= until, sequence(since, until), array())"
        )
    )
    return (
        active_hours.withColumns(gap_bounds)
        .withColumn("listed", output_hour)
        .selectExpr(
            "harbour_id",
            f"timestamp_seconds(listed * {HOUR}) AS hour_start",
            *(f"IF(listed = hour, {kind}, 0) AS {kind}" for kind in _MOVEMENT_COLUMNS),
            "IF(listed = hour, before, after) AS vessels_before",
            "IF(listed = hour, before + peak_gain, after) AS peak_vessels",
        )
    )


def compute_waiting_times(
    approach_fixes: DataFrame, approach_km: float = APPROACH_KM
) -> DataFrame:
    """Aggregate the time vessels spent stationary within ``approach_km`` before a call, per harbour and UTC day.

    The interval since the previous fix counts as waiting unless it was a reporting gap, the vessel later left the
    approach area, or it was still closer to its origin harbour. Waiting time is unknown for calls with no fix under
    way, so they are included in ``call_count`` but excluded from ``passage_count`` and the mean.
    """
    remaining_km = distance_km(position_struct(), col("goal"))
    call_keys = ["mmsi", "arrival", "harbour_id"]
    is_closer_to_origin = (
        remaining_km > distance_km(position_struct(), col("origin"))
    ).eqNullSafe(True)
    is_stationary = (
        (col("sog") < STATIONARY_SPEED_KNOTS)
        & (col("step_seconds") < SEGMENT_GAP_SECONDS)
        & ~col("is_call")
    )
    idle_seconds = when(
        is_stationary & (remaining_km <= approach_km) & ~is_closer_to_origin,
        col("step_seconds"),
    ).otherwise(0)
    outside_approach_at = when(
        (remaining_km > approach_km) & ~col("is_jump").eqNullSafe(True), col("second")
    )
    steps = checkpoint(
        approach_fixes.select(
            *call_keys,
            "second",
            "is_call",
            idle_seconds.alias("idle"),
            outside_approach_at.alias("away"),
        )
    )
    calls = steps.groupBy(*call_keys).agg(
        F.max("away").alias("last_away"), bool_or(~col("is_call")).alias("seen")
    )
    return (
        calls.join(steps.filter("idle > 0"), call_keys, "left")
        .groupBy(*call_keys, "seen")
        .agg(
            expr(
                "IF(seen, coalesce(sum(IF(second < last_away, 0, idle)), 0), NULL) AS waited"
            )
        )
        .groupBy("harbour_id", utc_date(col("arrival")).alias("arrival_date"))
        .agg(
            count("*").alias("call_count"),
            count("waited").alias("passage_count"),
            count_if(col("waited") > 0).alias("waiting_count"),
            avg("waited").alias("mean_wait_seconds"),
            F.max("waited").alias("max_wait_seconds"),
        )
    )
