"""Tests for reporting gap classification and identity consensus, using rows with known results."""

from tests.support import (
    FIX_SCHEMA,
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_rows,
    make_df,
    with_arrival_metadata,
)
from wakeline.analytics.identity import compute_identity_consensus
from wakeline.analytics.silences import classify_gaps


def test_classifies_each_gap_cause(spark):
    # MMSI -> (latitude, speed in knots, report times in seconds).
    tracks = {
        1: (10.0, 0.0, [0, 7200]),
        2: (10.1, None, [0, 7200]),
        3: (10.2, 5.0, [0, 7199]),
        4: (10.3, 5.0, [0, 7200]),
    }
    fixes = [
        {
            "mmsi": mmsi,
            "second": START_EPOCH_SECOND + second,
            "latitude": latitude,
            "longitude": 0.0,
            "sog": knots,
        }
        for mmsi, (latitude, knots, seconds) in tracks.items()
        for second in seconds
    ]
    result = classify_gaps(make_df(spark, FIX_SCHEMA, fixes)).select(
        "mmsi", "witness_count", "cause"
    )
    expected = [(1, 1, "LAID_UP"), (2, 1, "SWITCHED_OFF"), (4, 0, "NO_COVERAGE")]
    assert_rows(result, [dict(zip(result.columns, row)) for row in expected])


def test_identity_consensus_counts_duplicate_reports_once(spark):
    # Synthetic names, one of them deliberately corrupted.
    names = [(1, "SEA OTTER"), (2, " sea otter"), (3, " "), *[(4, "SEA OT?ER")] * 5]
    reports = [
        {"received_timestamp": second, "vessel_name": name, "imo_number": 0}
        for second, name in names
    ]
    reports += [{"ship_type": 80}, {"ship_type": 70}]
    result = compute_identity_consensus(
        make_df(
            spark,
            "ais_records",
            with_arrival_metadata(
                [report | {"mmsi": VESSEL_MMSI} for report in reports]
            ),
        )
    )
    expected = [
        (VESSEL_MMSI, "vessel_name", "SEA OTTER", 3, 2, 2 / 3),
        (VESSEL_MMSI, "ship_type", "70", 2, 2, 0.5),
    ]
    assert_rows(result, [dict(zip(result.columns, row)) for row in expected])
