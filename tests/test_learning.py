"""Saved models reproduce training-time predictions, and insufficient data yields no model rather than an error."""

import json
import math

import pytest

from tests.support import (
    FIX_SCHEMA,
    START_EPOCH_SECOND,
    assert_rows,
    make_df,
    rows_of,
    make_square_harbour,
)
from wakeline.analytics.harbours import select_passage_fixes
from wakeline.learning import arrival, movement, ship_class

KNOTS_PER_DEGREE_AND_HOUR = 60.04


def make_voyage_fixes(speeds_by_mmsi):
    """Build one fix per minute for each MMSI: stationary at longitude 0, under way at its speed, stationary at 1."""
    fixes = []
    for mmsi, knots in speeds_by_mmsi.items():
        degrees_per_minute = knots / KNOTS_PER_DEGREE_AND_HOUR / 60
        for minute in range(-15, math.ceil(1 / degrees_per_minute) + 16):
            longitude = min(max(minute * degrees_per_minute, 0), 1)
            position = {
                "latitude": 0.0,
                "longitude": longitude,
                "sog": knots if 0 < longitude < 1 and minute != 9 else None,
            }
            fixes.append(
                {
                    "mmsi": mmsi,
                    "second": START_EPOCH_SECOND + 60 * minute,
                    "seq": len(fixes),
                }
                | position
            )
    return fixes


def registry(spark, classes):
    entries = [
        {"entry_id": mmsi, "mmsi": mmsi, "ship_class": class_name}
        for mmsi, class_name in classes.items()
    ]
    return make_df(spark, "vessel_registry", entries)


def test_saved_classifier_labels_unregistered_vessels(spark, tmp_path):
    fixes_df = make_df(
        spark,
        FIX_SCHEMA,
        make_voyage_fixes({mmsi: 5.0 if mmsi % 3 else 20.0 for mmsi in range(24)}),
    )
    classes = {mmsi: "tug" if mmsi % 3 else "passenger" for mmsi in range(24)}
    ship_class.train_and_classify(fixes_df, registry(spark, classes), str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {
        "test_vessels": 6,
        "accuracy": 1,
        "baseline_accuracy": pytest.approx(4 / 6),
    }
    predictions_df = ship_class.classify(
        make_df(spark, FIX_SCHEMA, make_voyage_fixes({101: 20.5, 102: 4.5})),
        str(tmp_path),
    )
    assert_rows(
        predictions_df,
        [
            {"mmsi": 101, "predicted_class": "passenger"},
            {"mmsi": 102, "predicted_class": "tug"},
        ],
    )


@pytest.mark.parametrize(
    ("classes", "predicted"), [({4: "tug"}, None), ({1: ""}, "")], ids=["none", "one"]
)
def test_classifier_handles_zero_or_one_training_vessel(
    spark, tmp_path, classes, predicted
):
    result_df = ship_class.train_and_classify(
        make_df(spark, FIX_SCHEMA, make_voyage_fixes({1: 9.0, 4: 9.0})),
        registry(spark, classes),
        str(tmp_path),
    )
    assert [row["predicted_class"] for row in rows_of(result_df)] == [predicted] * 2


def test_saved_arrival_model_predicts_without_future_data(spark, tmp_path):
    harbours_df = make_df(
        spark,
        "harbours",
        [make_square_harbour(1, 0.0, 0.0), make_square_harbour(2, 0.0, 1.0)],
    )
    passage_fixes_df = select_passage_fixes(
        make_df(
            spark,
            FIX_SCHEMA,
            make_voyage_fixes({mmsi: 6.0 + 2 * mmsi for mmsi in range(1, 8)}),
        ),
        harbours_df,
    )
    original_predictions = rows_of(
        arrival.train_and_predict(passage_fixes_df, str(tmp_path))
    )
    assert (
        json.loads((tmp_path / "report.json").read_text())["median_error_seconds"] < 120
    )
    first_hour_df = passage_fixes_df.filter(
        f"second <= {START_EPOCH_SECOND + 3600}"
    ).drop("arrival", "sailed_km")
    predictions_df = arrival.predict(first_hour_df, str(tmp_path))
    expected = [
        row | {"second": int(row["event_ts"].timestamp())}
        for row in original_predictions
    ]
    assert_rows(
        predictions_df.select("mmsi", "second", "predicted_seconds"),
        [row for row in expected if row["second"] <= START_EPOCH_SECOND + 3600],
    )


@pytest.mark.parametrize("count", [1, 7])
def test_identical_segments_share_a_cluster(spark, tmp_path, count):
    segments_df = make_df(
        spark,
        dict.fromkeys(movement.FEATURES, "double"),
        [dict.fromkeys(movement.FEATURES, 0.5)] * count,
    )
    clustered_rows = rows_of(movement.train_and_cluster(segments_df, str(tmp_path)))
    assert [row["cluster_id"] for row in clustered_rows] == [0] * count
    assert_rows(movement.assign_clusters(segments_df, str(tmp_path)), clustered_rows)
