"""Test harbour occupancy, waiting times and buoy drift on hand-built cases."""

import pytest

from tests.plain.tracks import haversine_km
from tests.support import (
    FIX_SCHEMA,
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_rows,
    assert_tuples,
    timestamp_at,
    make_df,
    with_arrival_metadata,
    make_square_harbour,
)
from wakeline.analytics.buoys import find_off_position_periods
from wakeline.analytics.congestion import (
    compute_hourly_occupancy,
    compute_waiting_times,
)
from wakeline.analytics.harbours import select_approach_fixes, detect_port_calls
from wakeline.schemas import ARRIVAL


@pytest.fixture
def harbours(spark):
    return make_df(
        spark,
        "harbours",
        [make_square_harbour(1, 0, 0), make_square_harbour(2, 0, 0.2)],
    )


def make_equator_tracks_df(spark, *tracks):
    """Build position fixes along the equator, with one vessel per track of (second, longitude, knots) tuples."""
    fixes = [
        {
            "mmsi": VESSEL_MMSI + index,
            "second": START_EPOCH_SECOND + second,
            "latitude": 0.0,
            "longitude": lon,
            "sog": knots,
        }
        for index, track in enumerate(tracks)
        for second, lon, knots in track
    ]
    return make_df(spark, FIX_SCHEMA, fixes)


def test_occupancy_includes_idle_hours_and_counts_open_ended_calls_separately(
    spark, harbours
):
    fixes_df = make_equator_tracks_df(
        spark,
        [(0, 0, 0), (11_000, 0, 0), (11_100, 0.05, 9)],
        [(5, 0.05, 9), (10, 0, 0), (1000, 0, 0), (1100, 0.05, 9)],
        [(900, 0.05, 9), (1000, 0, 0), (3600 * 10**6, 0, 0)],
    )
    ingest_times_df = make_df(
        spark,
        ARRIVAL,
        [{"ingest_ts": timestamp_at(0)}, {"ingest_ts": timestamp_at(15_000)}],
    )
    expected_by_hour = {
        0: (2, 1, 1, 0, 0, 2),
        1: (0, 0, 0, 0, 2, 2),
        2: (0, 0, 0, 0, 2, 2),
        3: (0, 1, 0, 0, 2, 2),
    }
    expected_by_hour |= {4: (0, 0, 0, 0, 1, 1), 10**6: (0, 0, 0, 1, 1, 1)}
    result = compute_hourly_occupancy(
        detect_port_calls(fixes_df, harbours), fixes_df, ingest_times_df
    )
    assert_tuples(
        result,
        [
            (1, timestamp_at(3600 * hour), *counts)
            for hour, counts in expected_by_hour.items()
        ],
    )


def test_waiting_time_counts_only_stationary_periods_on_approach(spark, harbours):
    departure = [(0, 0.0, 0), (600, 0.0, 0), (900, 0.05, 0)]
    approach = [
        (1500, 0.15, 9),
        (1600, 0.15, 0),
        (1700, 0.15, None),
        (1900, 0.15, 0.4),
        (9000, 0.15, 0),
    ]
    fixes_df = make_equator_tracks_df(
        spark, [*departure, *approach, (9100, 0.2, 0), (9700, 0.2, 0)]
    )
    expected = [
        (1, timestamp_at(0).date(), 1, 0, 0, None, None),
        (2, timestamp_at(0).date(), 1, 1, 1, 300.0, 300),
    ]
    assert_tuples(
        compute_waiting_times(select_approach_fixes(fixes_df, harbours)), expected
    )


def test_waiting_time_includes_first_arrivals_and_returns_but_not_departures(
    spark, harbours
):
    first_arrival = [(0, 0.05, 0), (100, 0.05, 0), (700, 0, 0), (1300, 0, 0)]
    round_trip = [
        (2000, -0.05, 0),
        (6000, -0.5, 9),
        (9500, -0.05, 9),
        (10_000, -0.05, 0),
    ]
    fixes_df = make_equator_tracks_df(
        spark, [*first_arrival, *round_trip, (11_000, 0, 0), (12_000, 0, 0)]
    )
    assert_tuples(
        compute_waiting_times(select_approach_fixes(fixes_df, harbours)),
        [(1, timestamp_at(0).date(), 2, 2, 2, 300.0, 500)],
    )


def test_buoy_drift_is_measured_from_last_on_position_report(spark):
    states = [(-200, 5.0, True), (-100, 0.0, False), (-50, 0.01, True), (0, 3.0, None)]
    states += [(50, 0.02, True), (50, 9.0, False)]
    buoy = {"message_id": 21, "mmsi": VESSEL_MMSI, "longitude": 0.0}
    reports = [
        buoy
        | {
            "received_timestamp": START_EPOCH_SECOND + second,
            "latitude": lat,
            "off_position": off_position,
        }
        for second, lat, off_position in states
    ]
    expected = [
        {
            "start_ts": timestamp_at(-200),
            "end_ts": timestamp_at(-200),
            "report_count": 1,
        },
        {
            "start_ts": timestamp_at(-50),
            "end_ts": timestamp_at(50),
            "report_count": 2,
            "drift_km": haversine_km(reports[1], reports[4]),
        },
    ]
    assert_rows(
        find_off_position_periods(
            make_df(spark, "ais_records", with_arrival_metadata(reports))
        ).drop("mmsi"),
        expected,
    )
