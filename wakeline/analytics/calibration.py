"""Estimate station clock offsets and locations from the traffic that each station receives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.analytics.fixes import COORDINATE_COLUMNS, is_usable_position
from wakeline.functions.clock import DAY, period_number
from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    position_struct,
    vector_to_point,
    unit_vector,
)
from wakeline.operators.quantiles import exact_quantiles
from wakeline.runtime import lookup_table

# Maximum ingest delay. A timestamp further than this from the ingest time is treated as invalid.
MAX_DELAY_SECONDS = 7 * DAY

# Clock skew is detected when enough records show a large, nearly constant lag. Real delays vary more.
MIN_RECORDS = 10
MIN_OFFSET_SECONDS = 30
MAX_JITTER_SECONDS = 5

# Reception cannot follow ingestion, so an uncorrected clock may run ahead by at most this much.
MAX_LEAD_SECONDS = MIN_OFFSET_SECONDS

# A location estimate is reliable if it has enough votes and their spread is consistent with a fixed antenna.
VOTE_CELLS_PER_DEGREE = 64
MIN_RELIABLE_VOTES = 10
MAX_RELIABLE_SPREAD_KM = 200


def with_corrected_times(records: DataFrame) -> DataFrame:
    """Add a corrected ``event_ts`` to every record, and a ``time_source`` describing how it was derived.

    STATION means the timestamp is unchanged, MILLISECONDS that it was converted to seconds, and SHIFTED that it was
    adjusted by the station's clock offset for that ingest day. ARRIVAL means the ingest time is used as a fallback
    for a missing or implausible timestamp, including one that is still ahead of the ingest time after correction.
    """
    ingest_time = unix_seconds("ingest_ts")
    received_time = col("received_timestamp")
    earliest = ingest_time - MAX_DELAY_SECONDS
    latest = ingest_time + MAX_DELAY_SECONDS
    rescaled_time = expr("received_timestamp DIV 1000")
    reported_time = when(received_time.between(earliest, latest), received_time).when(
        rescaled_time.between(earliest, latest), rescaled_time
    )
    records_with_lag = records.withColumns(
        {
            "stated": reported_time,
            "lag": ingest_time - reported_time,
            "day": period_number(ingest_time, DAY),
        }
    )

    keys = ["source_station", "day"]
    lag_samples = records_with_lag.filter(
        "source_station IS NOT NULL AND lag IS NOT NULL"
    )
    eligible_station_days = (
        lag_samples.groupBy(*keys).count().filter(col("count") >= MIN_RECORDS)
    )
    offsets = (
        exact_quantiles(
            lag_samples, keys, "lag", {"short": 25, "offset": 50, "long": 75}
        )
        .filter(
            f"abs(offset) >= {MIN_OFFSET_SECONDS} AND long - short <= {MAX_JITTER_SECONDS}"
        )
        .join(eligible_station_days, keys, "left_semi")
    )
    shifted_time = col("stated") + coalesce("offset", lit(0))
    valid_time = when(shifted_time <= ingest_time + MAX_LEAD_SECONDS, shifted_time)
    time_source = (
        when(valid_time.isNull(), "ARRIVAL")
        .when(isnotnull("offset"), "SHIFTED")
        .when(col("stated") != received_time, "MILLISECONDS")
        .otherwise("STATION")
    )
    event_time = coalesce(valid_time, ingest_time)
    time_columns = [
        timestamp_seconds(event_time).alias("event_ts"),
        time_source.alias("time_source"),
    ]
    return records_with_lag.join(lookup_table(offsets), keys, "left").select(
        *records.columns, *time_columns
    )


def estimate_station_locations(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate station locations from received positions, to locate unsurveyed antennas and detect moved ones.

    Each vessel contributes one vote per grid cell and the estimate is a median, so it is robust to moored ships and
    outliers. ``spread_km`` is the interquartile spread of the votes, which is very large for a satellite.
    ``off_survey_km`` is the distance to the surveyed position, if there is one. Every station that received a
    usable position is included, and ``reliable`` flags whether its estimate can be trusted.
    """
    cell_centre = (
        ((floor(col(axis) * VOTE_CELLS_PER_DEGREE) + 0.5) / VOTE_CELLS_PER_DEGREE)
        for axis in COORDINATE_COLUMNS
    )
    positions = records.filter(is_usable_position() & isnotnull("source_station"))
    votes = (
        positions.select("source_station", "mmsi", *cell_centre)
        .distinct()
        .toDF("station_id", "mmsi", *COORDINATE_COLUMNS)
    )
    quartiles = (
        percentile_approx(axis, [0.25, 0.5, 0.75])
        for axis in unit_vector(position_struct())
    )
    axis_quartiles = [col("quartiles")[axis] for axis in range(3)]
    spread_km = (
        sqrt(sum((axis[2] - axis[0]) ** 2 for axis in axis_quartiles)) * EARTH_RADIUS_KM
    )
    is_reliable = (col("vote_count") >= MIN_RELIABLE_VOTES) & (
        spread_km <= MAX_RELIABLE_SPREAD_KM
    )
    station_metadata = stations.select(
        "station_id", "station_kind", position_struct().alias("surveyed")
    )
    return (
        votes.groupBy("station_id")
        .agg(count("*").alias("vote_count"), array(*quartiles).alias("quartiles"))
        .withColumn("middle", vector_to_point(*(axis[1] for axis in axis_quartiles)))
        .join(station_metadata, "station_id", "left")
        .select(
            "station_id",
            "station_kind",
            "vote_count",
            "middle.*",
            spread_km.alias("spread_km"),
            distance_km(col("middle"), col("surveyed")).alias("off_survey_km"),
            (is_reliable & ~col("station_kind").eqNullSafe("satellite")).alias(
                "reliable"
            ),
        )
    )
