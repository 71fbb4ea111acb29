"""Compare reported ETAs with actual arrival times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    least,
    struct,
    unix_date,
    when,
    year,
)

from wakeline.functions.clock import DAY, HOUR, MINUTE, has_event_time, utc_date
from wakeline.operators.dedup import ARRIVAL_ORDER, REPORT_KEY, last_per_key
from wakeline.operators.timeline import with_previous

_HAS_VALID_ETA_TIME = (
    "message_id = 5 AND eta_hour BETWEEN 0 AND 23 AND eta_minute BETWEEN 0 AND 59"
)


def _eta_epoch_second() -> Column:
    """Return the ETA in epoch seconds, or null for an invalid date. ETAs have no year, so the nearest is used."""
    # Spark may evaluate this before the event time filter, and an out-of-range timestamp would overflow.
    received_time = when(has_event_time(), col("received_timestamp"))

    def build_eta_candidate(year_offset: int) -> Column:
        date_parts = (
            year(utc_date(received_time)) + year_offset,
            col("eta_month"),
            col("eta_day"),
        )
        epoch_day = unix_date(
            format_string("%d-%d-%d", *date_parts).try_cast("date")
        ).cast("bigint")
        eta = (
            epoch_day * DAY
            + col("eta_hour").cast("bigint") * HOUR
            + col("eta_minute").cast("bigint") * MINUTE
        )
        return when(
            epoch_day.isNotNull(),
            struct(F.abs(eta - received_time).alias("apart"), eta.alias("second")),
        )

    return least(*map(build_eta_candidate, (-1, 0, 1)))["second"]


def compute_arrival_delays(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each leg with the last ETA reported in transit and the ``delay_seconds`` relative to it.

    This is an as-of join: arrivals and reports are unioned into one timeline, where the matching report is the
    row before the arrival. The sort key is in half seconds so that arrivals precede reports from the same second.
    """
    eta_records = records.filter(
        expr(_HAS_VALID_ETA_TIME) & has_event_time()
    ).withColumn("expected", _eta_epoch_second())
    reports = last_per_key(
        eta_records.filter("expected IS NOT NULL"), REPORT_KEY, ARRIVAL_ORDER
    ).selectExpr(
        "mmsi",
        "2 * received_timestamp + 1 AS second",
        "struct(received_timestamp, expected, destination) AS report",
    )
    arrivals = legs.selectExpr(
        "mmsi",
        "2 * unix_seconds(arrival_ts) AS second",
        "struct(departure_ts, arrival_ts, to_harbour_id) AS leg",
    )
    reported_in_transit = (
        "previous.report.received_timestamp >= unix_seconds(leg.departure_ts)"
    )
    return (
        with_previous(arrivals.unionByName(reports, allowMissingColumns=True))
        .filter("leg IS NOT NULL")
        .withColumn("report", expr(f"IF({reported_in_transit}, previous.report, NULL)"))
        .selectExpr(
            "mmsi",
            "leg.*",
            "report.destination",
            "timestamp_seconds(report.received_timestamp) AS reported_ts",
            "timestamp_seconds(report.expected) AS expected_ts",
            "unix_seconds(leg.arrival_ts) - report.expected AS delay_seconds",
        )
    )
