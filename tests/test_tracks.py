"""Edge cases for track analytics: the antimeridian, the poles, long histories and skewed grid cells."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.plain import tracks as plain
from tests.support import (
    FIX_SCHEMA,
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_rows,
    timestamp_at,
    column,
    make_df,
    instant,
    with_arrival_metadata,
    rows_of,
    make_square_harbour,
)
from wakeline.analytics import harbours
from wakeline.analytics.destinations import match_destinations
from wakeline.analytics.encounters import find_encounters
from wakeline.analytics.fixes import clean_fixes
from wakeline.analytics.simplify import FIXES_PER_TASK, simplify
from wakeline.analytics.tracks import find_jumps, resample
from wakeline.analytics.traffic import detect_anchorages
from wakeline.analytics.untangle import BLOCK_SECONDS, split_tracks
from wakeline.learning.lanes import extract_lanes


def make_fixes(points, **overrides):
    """Build fixes from (offset in seconds, latitude, longitude) tuples, each with an optional trailing MMSI."""
    return [
        {
            "mmsi": (*mmsi, VESSEL_MMSI)[0],
            "second": START_EPOCH_SECOND + second,
            "event_ts": timestamp_at(second),
            "seq": seq,
            "sog": 5.0,
        }
        | {"latitude": latitude, "longitude": longitude}
        | overrides
        for seq, (second, latitude, longitude, *mmsi) in enumerate(points)
    ]


def wrap_longitude(longitude):
    return (longitude + 180) % 360 - 180


def test_clean_fixes_keeps_first_valid_report_per_second(spark):
    report = {
        "message_id": 27,
        "mmsi": VESSEL_MMSI,
        "received_timestamp": START_EPOCH_SECOND,
        "latitude": 90.0,
        "longitude": -180.0,
    }
    invalid_overrides = [
        {"latitude": math.nan},
        {"longitude": None},
        {"message_id": 4},
        {"mmsi": 5},
        {"received_timestamp": 0},
    ]
    rows = with_arrival_metadata(
        [report | override for override in invalid_overrides]
        + [report | {"sog": 63.0, "cog": 360.0}, report | {"sog": 1.0}]
    )
    assert_rows(
        clean_fixes(make_df(spark, "ais_records", rows)),
        [report | {"second": START_EPOCH_SECOND, "seq": 6}],
    )


def test_resampling_and_jump_detection_wrap_at_antimeridian(spark):
    fixes = make_df(
        spark,
        FIX_SCHEMA,
        make_fixes([(300, 0.0, 179.99), (1200, 0.03, -179.95), (3000, 0.0, 0.05)]),
    )
    expected = [
        {
            "mmsi": VESSEL_MMSI,
            "grid_ts": timestamp_at(600),
            "latitude": 0.01,
            "longitude": -179.99,
            "interpolated": True,
        },
        {
            "mmsi": VESSEL_MMSI,
            "grid_ts": timestamp_at(1200),
            "latitude": 0.03,
            "longitude": -179.95,
            "interpolated": False,
        },
        {
            "mmsi": VESSEL_MMSI,
            "grid_ts": timestamp_at(3000),
            "latitude": 0.0,
            "longitude": 0.05,
            "interpolated": False,
        },
    ]
    assert_rows(resample(fixes), expected)
    assert [row["event_ts"] for row in rows_of(find_jumps(fixes))] == [
        timestamp_at(3000)
    ]


@pytest.mark.parametrize("fixes_per_task", [FIXES_PER_TASK, 150])
def test_simplify_matches_reference_for_long_and_short_segments(
    spark, configure, fixes_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    winding_points = [
        (60 * n, 0.05 * math.sin(n / 40), wrap_longitude(179.9 + n / 2000))
        for n in range(500)
    ]
    moored_points = [(100_000 + n, 1.0, 1.0) for n in range(200)]
    fixes = make_fixes(
        [
            *winding_points,
            *moored_points,
            (200_000, 2.0, 2.0),
            (0, 0.0, 0.0, 2),
            (9, 5.0, 5.0, 2),
        ]
    )
    assert_rows(
        simplify(make_df(spark, FIX_SCHEMA, fixes), fixes_per_task=fixes_per_task),
        plain.simplify(fixes),
    )


@pytest.mark.parametrize("block_seconds", [BLOCK_SECONDS, 21_600])
def test_shared_mmsi_split_is_independent_of_block_size(spark, block_seconds):
    rng, points = random.Random(1), []
    for second in sorted(rng.sample(range(0, 100_000, 10), 500)):
        latitude = rng.choice([-0.25, -0.25, 0.25, 0.25, 0.0, rng.uniform(-90, 90)])
        points.append((second + (30_000 if second > 80_000 else 0), latitude, 0.0))
    fixes = make_fixes(
        [*points, (0, 0.0, 0.0, 2), (21_599, 0.0, 0.0, 2), (43_199, 0.0, 0.0, 2)]
    )
    assert_rows(
        split_tracks(make_df(spark, FIX_SCHEMA, fixes), block_seconds=block_seconds),
        plain.split_tracks(fixes),
    )


@pytest.mark.parametrize("fixes_per_cell", [500, 2], ids=["plain", "salted"])
def test_encounters_match_brute_force_including_poles_and_antimeridian(
    spark, fixes_per_cell
):
    rng, points = random.Random(2), {}
    areas = [
        (0, 0, 0.01),
        (0, 180, 0.01),
        (71, -180, 0.03),
        (89.97, 9, 20),
        (90, 0, 180),
        (-90, 0, 180),
    ]
    for latitude, longitude, spread in areas:
        for _ in range(120):
            sample_lat = latitude + rng.uniform(-0.01, 0.01)
            sample_lon = longitude + rng.uniform(-spread, spread)
            position = max(-90, min(90, sample_lat)), wrap_longitude(sample_lon)
            points[rng.randrange(-150, 150, 10), rng.randrange(60)] = position
    fixes = make_fixes(
        [(second, *position, mmsi) for (second, mmsi), position in points.items()]
        + [(0, 0.0, 180.0, 99)]
    )
    contacts = defaultdict(list)
    for a, b in combinations(fixes, 2):
        if (
            a["mmsi"] != b["mmsi"]
            and abs(a["second"] - b["second"]) <= 60
            and plain.haversine_km(a, b) <= 0.5
        ):
            contact_ts = instant(min(a["second"], b["second"]))
            contacts[(*sorted([a["mmsi"], b["mmsi"]]), contact_ts.date())].append(
                (contact_ts, plain.haversine_km(a, b))
            )
    expected = [
        {"mmsi_a": a, "mmsi_b": b, "contact_date": date, "contact_count": len(events)}
        | {
            "first_ts": min(events)[0],
            "last_ts": max(events)[0],
            "min_distance_km": min(km for _, km in events),
        }
        for (a, b, date), events in contacts.items()
    ]
    assert_rows(
        find_encounters(
            make_df(spark, FIX_SCHEMA, fixes), fixes_per_cell=fixes_per_cell
        ),
        expected,
    )


def test_assigns_smallest_containing_harbour(spark):
    rng = random.Random(3)
    star_outline = [
        {
            "latitude": radius * math.sin(n * math.pi / 7),
            "longitude": radius * math.cos(n * math.pi / 7),
        }
        for n, radius in enumerate([1.4, 0.6] * 7)
    ]
    invalid_outlines = [
        None,
        [],
        star_outline[:2],
        [*star_outline, None],
        [*star_outline, {"latitude": None, "longitude": 0.0}],
    ]
    harbour_rows = [
        {"harbour_id": harbour_id, "outline": outline}
        for harbour_id, outline in enumerate(invalid_outlines)
    ]
    harbour_rows += [
        make_square_harbour(7, 0, 0, half=0.25),
        {"harbour_id": 8, "outline": star_outline},
    ]
    edge_case_points = [
        (0, lat, lon) for lat in (-0.25, 0.0, 0.25) for lon in (-0.25, 0.0, 0.25)
    ]
    fixes = make_fixes(
        edge_case_points
        + [(0, rng.uniform(-1.5, 1.5), rng.uniform(-1.5, 1.5)) for _ in range(1500)]
    )
    expected = [
        next(
            (
                harbour["harbour_id"]
                for harbour in harbour_rows
                if plain.contains(harbour["outline"], fix)
            ),
            None,
        )
        for fix in fixes
    ]
    result = harbours.with_harbour(
        make_df(spark, FIX_SCHEMA, fixes), make_df(spark, "harbours", harbour_rows)
    )
    assert column(result, "harbour_id") == expected


def test_anchorage_spans_antimeridian(spark):
    cells = [(0.001, 180.0), (0.009, 179.999), (0.017, 179.99), (0.1, 179.99)]
    dense_points = [
        (second, *cell, mmsi) for mmsi, cell in enumerate(cells) for second in range(5)
    ]
    fixes = make_fixes([*dense_points, (99, 0.025, 179.99)], sog=0.0)
    expected = [
        {
            "cell_y": 0,
            "cell_x": -23040,
            "cell_count": 3,
            "fix_count": 15,
            "vessel_count": 3,
        },
        {
            "cell_y": 12,
            "cell_x": 23038,
            "cell_count": 1,
            "fix_count": 5,
            "vessel_count": 1,
        },
    ]
    assert_rows(
        detect_anchorages(
            make_df(spark, FIX_SCHEMA, fixes), make_df(spark, "harbours", [])
        ),
        expected,
    )


def test_matches_destinations_within_edit_distance_two(spark):
    harbour_rows = [
        {"harbour_id": 1, "harbour_name": "Port Élan", "harbour_code": "xa pel"},
        {"harbour_id": 2, "harbour_name": "Ay"},
    ]
    expected = {
        "port-lan": (1, 0),
        "HOME>ELSEWHERE>XAPEL": (1, 0),
        "RTLAN": (1, 2),
        "XXPORTLAN": (1, 2),
        "PXRTLXN": (1, 2),
        "POXRTLA": (1, 2),
        "TLAN": (None, None),
        "XAY": (2, 1),
        "AY": (None, None),
        "": (None, None),
    }
    records = make_df(
        spark,
        "ais_records",
        with_arrival_metadata(
            [{"message_id": 5, "destination": text} for text in expected]
        ),
    )
    matches = rows_of(
        match_destinations(records, make_df(spark, "harbours", harbour_rows))
    )
    assert {
        row["destination"]: (row["harbour_id"], row["edit_distance"]) for row in matches
    } == expected


def test_lane_follows_curved_passages(spark):
    def make_passage(mmsi, amplitude):
        transit_points = [
            (
                1200 + 600 * n,
                amplitude * math.sin(math.pi * n / 40),
                wrap_longitude(179.5 + n / 40),
                mmsi,
            )
            for n in range(41)
        ]
        return [(0, 0.0, 179.5, mmsi), *transit_points, (30_000, 0.0, -179.5, mmsi)]

    amplitudes = [0.08, 0.09, 0.1, 0.11, 0.12, -1.5]
    fixes = make_df(
        spark,
        FIX_SCHEMA,
        make_fixes(
            [
                point
                for mmsi, amplitude in enumerate(amplitudes)
                for point in make_passage(mmsi, amplitude)
            ]
        ),
    )
    endpoint_harbours = make_df(
        spark,
        "harbours",
        [make_square_harbour(1, 0.0, 179.5), make_square_harbour(2, 0.0, -179.5)],
    )
    lane = {
        row["point_no"]: row
        for row in rows_of(
            extract_lanes(harbours.select_passage_fixes(fixes, endpoint_harbours))
        )
    }
    assert sorted(lane) == list(range(1, 20))
    assert plain.haversine_km(lane[10], {"latitude": 0.1, "longitude": 180}) < 0.01
    assert (lane[10]["passage_count"], lane[10]["width_km"]) == (
        6,
        pytest.approx(4.448, abs=0.01),
    )
    assert (lane[10]["detour_count"], lane[10]["detour_offset_km"]) == (
        1,
        pytest.approx(-166.8, abs=0.1),
    )
    low_support_lane = rows_of(
        extract_lanes(
            harbours.select_passage_fixes(fixes.filter("mmsi = 0"), endpoint_harbours)
        )
    )
    assert (
        lane[10]["well_supported"],
        [row["well_supported"] for row in low_support_lane],
    ) == (True, [False] * 19)
