"""Test clock correction, station location estimates and ETA delays against known ground truth."""

from statistics import median

from tests.plain.tracks import haversine_km
from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    run_checked_query,
    assert_rows,
    assert_tuples,
    timestamp_at,
    make_df,
    with_arrival_metadata,
    rows_of,
)
from wakeline.analytics.calibration import (
    estimate_station_locations,
    with_corrected_times,
)
from wakeline.analytics.punctuality import compute_arrival_delays
from wakeline.plans import monitoring

LEG_SCHEMA = {
    "mmsi": "bigint",
    "departure_ts": "timestamp",
    "arrival_ts": "timestamp",
    "to_harbour_id": "bigint",
}


def test_corrects_constant_clock_offset_but_not_variable_latency(spark):
    def make_record(station, received_timestamp, expected_second, time_source):
        input_fields = {
            "source_station": station,
            "received_timestamp": received_timestamp,
            "ingest_ts": timestamp_at(0),
        }
        return input_fields | {
            "event_ts": timestamp_at(expected_second),
            "time_source": time_source,
        }

    rows = with_arrival_metadata(
        [make_record("fast", START_EPOCH_SECOND + 3600, 0, "SHIFTED")] * 10
        + [
            make_record("fast", START_EPOCH_SECOND + 3000, -600, "SHIFTED"),
            make_record("fast", START_EPOCH_SECOND + 5400, 0, "ARRIVAL"),
        ]
        + [
            make_record("rare", START_EPOCH_SECOND + 3600, 0, "ARRIVAL"),
            make_record("rare", START_EPOCH_SECOND + 30, 30, "STATION"),
        ]
        + [
            make_record("satellite", START_EPOCH_SECOND - 100 * n, -100 * n, "STATION")
            for n in range(12)
        ]
        + [make_record(None, (START_EPOCH_SECOND - 7) * 1000 + 999, -7, "MILLISECONDS")]
        + [
            make_record("fast", received_timestamp, 0, "ARRIVAL")
            for received_timestamp in (None, 0, -(2**63), 2**63 - 1)
        ]
    )
    assert_rows(with_corrected_times(make_df(spark, "ais_records", rows)), rows)


def test_locates_station_on_antimeridian_despite_moored_vessel_and_outliers(spark):
    nearby_positions = [
        (10 + lat_step / 20, lon)
        for lat_step in range(-3, 4)
        for lon in (179.9, 179.95, 180, -179.95, -179.9)
    ]
    positions = [*nearby_positions, *[(10.3, 179.7)] * 200, (-60, 20), (80, -100)]
    report = {
        "message_id": 1,
        "mmsi": VESSEL_MMSI,
        "received_timestamp": START_EPOCH_SECOND,
        "source_station": "unlisted",
    }
    rows = with_arrival_metadata(
        [report | {"latitude": lat, "longitude": lon} for lat, lon in positions]
    )
    (station,) = rows_of(
        estimate_station_locations(
            make_df(spark, "ais_records", rows), make_df(spark, "stations", [])
        )
    )
    assert haversine_km(station, {"latitude": 10, "longitude": 180}) < 2
    assert (station["off_survey_km"], station["reliable"]) == (None, True)


def test_flags_satellites_and_stations_with_few_samples_as_unreliable(spark):
    report = {
        "message_id": 1,
        "received_timestamp": START_EPOCH_SECOND,
        "latitude": 1.0,
        "longitude": 2.0,
    }
    sample_counts = [("rare", 1), ("mast", 10), ("orbit", 10)]
    rows = with_arrival_metadata(
        [
            report | {"source_station": station_id, "mmsi": VESSEL_MMSI + n}
            for station_id, count in sample_counts
            for n in range(count)
        ]
    )
    stations = [
        {"station_id": "mast", "station_kind": "coast"},
        {"station_id": "orbit", "station_kind": "satellite"},
    ]
    columns = ["station_id", "station_kind", "vote_count", "reliable"]
    result = estimate_station_locations(
        make_df(spark, "ais_records", rows), make_df(spark, "stations", stations)
    ).select(columns)
    assert_tuples(
        result,
        [
            ("rare", None, 1, False),
            ("mast", "coast", 10, True),
            ("orbit", "satellite", 10, False),
        ],
    )


def test_estimated_positions_are_close_to_surveyed_positions(spark, folder):
    estimates = rows_of(
        run_checked_query(monitoring.estimate_station_positions, spark, folder)
    )
    assert (
        median(
            row["off_survey_km"]
            for row in estimates
            if row["off_survey_km"] is not None
        )
        < 10
    )


def test_arrival_delay_uses_latest_valid_en_route_eta_across_year_boundary(spark):
    def make_report(second, month, day, hour):
        eta_fields = {
            "eta_month": month,
            "eta_day": day,
            "eta_hour": hour,
            "eta_minute": 0,
        }
        return eta_fields | {
            "message_id": 5,
            "mmsi": VESSEL_MMSI,
            "received_timestamp": START_EPOCH_SECOND + second,
        }

    invalid_reports = [
        make_report(-400, 2, 30, 1),
        make_report(-300, 0, 0, 1),
        make_report(-200, 1, 1, 24),
        make_report(-100, None, 1, 1),
    ]
    invalid_reports += [
        make_report(second - START_EPOCH_SECOND, 1, 1, 1)
        for second in (-(2**63), 2**63 - 1)
    ]
    reports = with_arrival_metadata(
        [
            make_report(-900, 12, 31, 23),
            make_report(-500, 1, 1, 1),
            *invalid_reports,
            make_report(4000, 1, 1, 9),
        ]
    )
    legs = [
        {
            "mmsi": VESSEL_MMSI,
            "departure_ts": timestamp_at(-1000),
            "arrival_ts": timestamp_at(4000),
        },
        {
            "mmsi": VESSEL_MMSI,
            "departure_ts": timestamp_at(5000),
            "arrival_ts": timestamp_at(9000),
        },
    ]
    expected = [
        legs[0]
        | {
            "reported_ts": timestamp_at(-500),
            "expected_ts": timestamp_at(3600),
            "delay_seconds": 400,
        },
        legs[1],
    ]
    assert_rows(
        compute_arrival_delays(
            make_df(spark, LEG_SCHEMA, legs), make_df(spark, "ais_records", reports)
        ),
        expected,
    )
