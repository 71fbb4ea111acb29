"""Test report queries against hand-computed results on small inputs with ties and nulls."""

import math

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    run_checked_query,
    assert_tuples,
    timestamp_at,
    make_df,
    with_arrival_metadata,
)
from wakeline.plans import monitoring, records, vessels

KM_PER_DEGREE = 6371 * math.pi / 180
OTHER_MMSI = VESSEL_MMSI + 1
TODAY = timestamp_at(0).date()

STATIONS = [
    {"station_id": "A", "provider": "north", "latitude": 0.0, "longitude": 0.0},
    {"station_id": "B", "provider": "south"},
    {"station_id": "C", "provider": "west"},
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes AIS records and any extra tables to Parquet, then runs a query on them."""

    def run_query(query, rows, **extra_tables):
        for name, table_rows in (
            {
                "ais_records": with_arrival_metadata(rows),
                "stations": STATIONS,
                "rule_enums": [],
            }
            | extra_tables
        ).items():
            pq.write_table(
                make_df(spark, name, table_rows).toArrow(), tmp_path / f"{name}.parquet"
            )
        return run_checked_query(query, spark, str(tmp_path))

    return run_query


def make_position_report(second, station=None, **overrides):
    """Build a position report on the equator, received ``second`` seconds after the start of the day."""
    received_timestamp = None if second is None else START_EPOCH_SECOND + second
    defaults = {"message_id": 1, "mmsi": VESSEL_MMSI, "latitude": 0.0, "longitude": 0.0}
    return (
        defaults
        | {"received_timestamp": received_timestamp, "source_station": station}
        | overrides
    )


def test_violation_rollup_counts_once_per_record_and_keeps_null_topic(answer):
    rows = [
        make_position_report(0, message_id=18, sog=200.0, source_topic="coast"),
        make_position_report(0, message_id=18, source_topic="coast"),
    ]
    rows += [
        make_position_report(0, source_topic="coast"),
        make_position_report(0, sog=200.0, mmsi=None),
    ]
    expected = [
        ("type", "SOG_RANGE", "coast", 18, 1, 1, 1 / 2),
        ("topic", "SOG_RANGE", "coast", None, 1, 1, 1 / 3),
        *[("type", name, None, 1, 1, 0, 1.0) for name in ("SOG_RANGE", "MMSI_FORMAT")],
        *[
            ("topic", name, None, None, 1, 0, 1.0)
            for name in ("SOG_RANGE", "MMSI_FORMAT")
        ],
        ("all", "SOG_RANGE", None, None, 2, 1, 2 / 4),
        ("all", "MMSI_FORMAT", None, None, 1, 0, 1 / 4),
    ]
    assert_tuples(answer(monitoring.violation_rollup, rows), expected)


def test_detects_leading_interior_and_trailing_feed_gaps(answer):
    receptions = [
        (0, "coast", None),
        (3599, "coast", None),
        (3600, None, "A"),
        (10_800, "coast", None),
    ]
    rows = [
        make_position_report(
            0, station, ingest_ts=timestamp_at(second), source_topic=topic
        )
        for second, topic, station in receptions
    ]
    expected = [("topic", "coast", timestamp_at(3600), timestamp_at(10_800), 2)]
    expected += [
        ("station", "A", timestamp_at(0), timestamp_at(3600), 1),
        ("station", "A", timestamp_at(7200), timestamp_at(14_400), 2),
    ]
    assert_tuples(answer(monitoring.feed_gap_detection, rows), expected)


def test_provider_overlap_does_not_count_ties_as_earlier(answer):
    receptions = [
        (1, "A", 5),
        (1, "B", 5),
        (2, "A", 9),
        (2, "A", 1),
        (2, "B", 3),
        (3, "A", 0),
        (3, "unlisted", 0),
    ]
    receptions += [(4, "C", 0), (None, "B", 0)]
    rows = [
        make_position_report(second, station, ingest_ts=timestamp_at(arrival))
        for second, station, arrival in receptions
    ]
    expected = [
        ("north", "south", 3, 1, 2, 1),
        ("south", "north", 2, 0, 2, 0),
        ("north", "west", 3, 1, 0, 0),
    ]
    expected += [
        ("south", "west", 2, 0, 0, 0),
        ("west", "north", 1, 1, 0, 0),
        ("west", "south", 1, 1, 0, 0),
    ]
    assert_tuples(answer(monitoring.provider_overlap, rows), expected)


def test_scorecard_uses_lower_median_and_first_tied_violation(answer):
    rows = [
        make_position_report(5, "A", sog=200.0),
        make_position_report(-7, "A", latitude=91.0),
        make_position_report(None, "A", mmsi=OTHER_MMSI),
    ]
    rows = [
        row | {"ingest_ts": timestamp_at(0.9)}
        for row in [*rows, make_position_report(None, "a"), make_position_report(0)]
    ]
    expected = [
        ("A", TODAY, "north", 3, 1, 1, 1, 2, "LAT_RANGE", -5),
        ("a", TODAY, None, 1, 1, 0, 0, 1, None, None),
    ]
    assert_tuples(answer(monitoring.station_quality_scorecard, rows), expected)


def test_reception_range_keeps_first_duplicate_and_skips_unsurveyed_stations(answer):
    receptions = [(1, 1.0), (1, 50.0), (2, -2.0), (3, 2.0), (4, 9.0)]
    rows = [
        make_position_report(second, "A", longitude=longitude)
        for second, longitude in receptions
    ]
    rows += [make_position_report(5, "A", latitude=None), make_position_report(6, "B")]
    expected = [("A", 4, 1, 2 * KM_PER_DEGREE, 9 * KM_PER_DEGREE, 9 * KM_PER_DEGREE)]
    assert_tuples(answer(monitoring.station_reception_range, rows), expected)


def test_outage_loses_only_reports_exclusive_to_the_station(answer):
    rows = [
        make_position_report(0, "A"),
        make_position_report(0, "A"),
        make_position_report(0, "new"),
        make_position_report(1, "A"),
        make_position_report(3600, "A"),
        make_position_report(3600),
    ]
    assert_tuples(
        answer(monitoring.station_outage_impact, rows),
        [("A", "north", 3, 2, 1), ("new", None, 1, 0, 0)],
    )


def test_registry_mismatches_use_latest_report_and_last_tied_entry(answer):
    voyage_fields = {
        "message_id": 5,
        "ingest_ts": timestamp_at(0),
        "call_sign": "AB1",
        "imo_number": 0,
    }
    rows = [
        make_position_report(0, vessel_name=name, **voyage_fields)
        for name in ("OLD", " gull ")
    ] + [make_position_report(0, mmsi=OTHER_MMSI, **voyage_fields)]
    entry = {"mmsi": VESSEL_MMSI, "vessel_name": "GULL", "imo_number": 9074729}
    registry = [
        entry | {"entry_id": 1, "call_sign": "AB1"},
        *[entry | {"entry_id": 2, "call_sign": "ab2"}] * 2,
    ]
    expected = [
        (VESSEL_MMSI, "CALL_SIGN", 2, 2, "AB1", "ab2"),
        (OTHER_MMSI, "UNREGISTERED", 3, None, None, None),
    ]
    assert_tuples(
        answer(vessels.registry_mismatches, rows, vessel_registry=registry), expected
    )


def test_static_history_creates_versions_for_null_and_reverted_values(answer):
    reported_names = [
        (0, "REPLACED"),
        (0, "GULL"),
        (10, "GULL"),
        (20, None),
        (90_000, None),
        (90_010, "GULL"),
    ]
    history = answer(
        vessels.vessel_static_history,
        [
            make_position_report(second, message_id=5, vessel_name=name)
            for second, name in reported_names
        ],
    )
    expected = [
        (1, timestamp_at(0), timestamp_at(20), "GULL", 2),
        (2, timestamp_at(20), timestamp_at(90_010), None, 2),
        (3, timestamp_at(90_010), None, "GULL", 1),
    ]
    assert_tuples(
        history.select(
            "version_no", "valid_from", "valid_to", "vessel_name", "report_count"
        ),
        expected,
    )


def test_step_across_midnight_is_attributed_to_later_day_and_operator(answer):
    track = [
        (-100, 0.0, 9.0),
        (200, 0.01, 0.5),
        (500, 0.02, None),
        (510, 5.0, 9.0),
        (2310, 5.01, 9.0),
    ]
    rows = [
        make_position_report(second, longitude=longitude, sog=knots)
        for second, longitude, knots in track
    ]
    registry = [
        {
            "entry_id": 1,
            "mmsi": VESSEL_MMSI,
            "valid_from": timestamp_at(0),
            "fleet_name": "Blue",
            "ship_class": "tug",
        }
    ]
    expected = [
        (timestamp_at(-1).date(), None, None, 1, 1, 0.0, 0),
        (TODAY, "Blue", "tug", 1, 4, 0.02 * KM_PER_DEGREE, 300),
    ]
    assert_tuples(
        answer(vessels.fleet_daily_summary, rows, vessel_registry=registry), expected
    )


def test_hourly_weather_skips_unknown_values_and_uses_lower_tied_sector(answer):
    def make_weather_report(second, knots, direction, temperature_tenths, pressure):
        measurement_bits = f"{knots:07b}{knots:07b}{direction:09b}{0:09b}{temperature_tenths:011b}{0:017b}{pressure:09b}"
        return make_position_report(
            second,
            message_id=8,
            dac=1,
            fid=11,
            data_bits=("0" * 65 + measurement_bits).ljust(296, "0"),
        )

    rows = [
        make_weather_report(0, 10, 100, 50, 201),
        make_weather_report(0, 99, 100, 0, 0),
        make_weather_report(60, 20, 50, 70, 211),
    ]
    rows += [
        make_weather_report(120, 127, 360, 60, 511),
        make_weather_report(None, 99, 100, 0, 0),
    ]
    assert_tuples(
        answer(vessels.weather_hourly, rows),
        [(VESSEL_MMSI, timestamp_at(0), 3, 15.0, 20, 5.0, 7.0, 0, 1010, 1)],
    )


def test_density_grid_floors_coordinates_and_puts_pole_in_separate_cell(answer):
    south_west = {"latitude": -0.001, "longitude": -0.001}
    rows = [
        make_position_report(0, sog=4.0, **south_west),
        make_position_report(0, sog=9.0),
        make_position_report(0, mmsi=OTHER_MMSI, sog=102.3, **south_west),
    ]
    rows.append(make_position_report(1, latitude=90.0, longitude=180.0))
    expected = [
        row
        for n in (1, 8, 64)
        for row in [(n, -1, -1, 2, 2, 4.0), (n, 90 * n, 180 * n, 1, 1, None)]
    ]
    assert_tuples(answer(vessels.traffic_density_grid, rows), expected)


def test_deduplicates_within_arrival_window_and_keeps_null_timestamps(answer):
    receptions = [
        (0, "A", 5),
        (0, "B", 0),
        (0, "B", 0),
        (0, None, 29.999),
        (0, "A", 30),
        (None, "A", 0),
        (None, None, 0),
    ]
    rows = [
        make_position_report(second, station, ingest_ts=timestamp_at(arrival))
        for second, station, arrival in receptions
    ]
    deduplicated = answer(records.dedup_reports, rows).select(
        "seq", "copies", "station_count"
    )
    assert_tuples(deduplicated, [(2, 4, 2), (5, 1, 1), (6, 1, 1), (7, 1, 0)])


def test_unpaired_type24_parts_with_null_mmsi_and_at_timeout_boundary(answer):
    parts = [
        (0, None, 0),
        (0, 0, 0),
        (300, None, 1),
        (0, VESSEL_MMSI, 1),
        (299.999, VESSEL_MMSI, 0),
        (301, OTHER_MMSI, 0),
    ]
    rows = [
        {"ingest_ts": timestamp_at(second), "mmsi": mmsi, "part_number": part}
        for second, mmsi, part in parts
    ]
    unpaired = answer(
        records.unpaired_type24_halves, [*rows, {"ingest_ts": timestamp_at(600)}]
    )
    expected = [
        (1, None, "REPLACED", 2),
        (2, 0, "EXPIRED", None),
        (3, None, "EXPIRED", None),
    ]
    expected += [(6, OTHER_MMSI, "PENDING", None)]
    assert_tuples(unpaired.select("seq", "mmsi", "fate", "replaced_by"), expected)
