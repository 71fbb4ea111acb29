"""Test routes that curve around land, using synthetic passages with known tracks and held-out vessels."""

import math
from collections import Counter
from statistics import quantiles

import pytest

from tests.plain.tracks import haversine_km
from tests.support import (
    FIX_SCHEMA,
    START_EPOCH_SECOND,
    run_checked_query,
    make_df,
    rows_of,
    make_square_harbour,
)
from wakeline.analytics.fixes import clean_fixes
from wakeline.analytics.harbours import select_passage_fixes
from wakeline.learning.routes import (
    compute_route_deviations,
    extract_routes,
    compute_shapes,
)
from wakeline.plans import models
from wakeline.sources.tables import read_table


def make_detour_fixes(mmsi, peak_latitude):
    """Build a track from longitude 179.9 to -179.9 that first heads west and peaks at ``peak_latitude``."""
    angles = [math.pi * step / 60 for step in range(61)]
    track = [
        (
            peak_latitude * math.sin(angle),
            180 - 0.1 * math.cos(angle) - 0.2 * math.sin(2 * angle),
        )
        for angle in angles
    ]
    return [
        {
            "mmsi": mmsi,
            "second": START_EPOCH_SECOND + 900 * step,
            "latitude": latitude,
            "longitude": (longitude + 180) % 360 - 180,
        }
        for step, (latitude, longitude) in enumerate([track[0], *track, track[-1]])
    ]


def test_extracts_distinct_routes_unaffected_by_outliers(spark):
    peak_latitudes = [0.49, 0.495, 0.5, 0.505, 0.51, -0.29, -0.3, -0.31, 0.9, 2.0]
    fixes = [
        fix
        for mmsi, peak_latitude in enumerate(peak_latitudes)
        for fix in make_detour_fixes(mmsi, peak_latitude)
    ]
    fixes[20] |= {"latitude": 60.0}
    harbours_df = make_df(
        spark,
        "harbours",
        [make_square_harbour(1, 0.0, 179.9), make_square_harbour(2, 0.0, -179.9)],
    )
    passage_fixes_df = select_passage_fixes(
        make_df(spark, FIX_SCHEMA, fixes), harbours_df
    )
    routes_df = extract_routes(passage_fixes_df)
    midpoints = sorted(
        rows_of(routes_df.filter("point_no = 20")), key=lambda point: point["route_no"]
    )
    counts = [
        (point["passage_count"], point["unrouted_count"], point["well_supported"])
        for point in midpoints
    ]
    assert counts == [(5, 1, True), (3, 1, True), (1, 1, False)]
    for point, peak_latitude in zip(midpoints, (0.5, -0.3)):
        assert haversine_km(point, {"latitude": peak_latitude, "longitude": 180}) < 0.1
        assert point["width_km"] == pytest.approx(2.2, abs=0.1)
    deviations = rows_of(compute_route_deviations(passage_fixes_df, routes_df))
    deviation_by_mmsi = {
        row["mmsi"]: (row["route_no"], round(row["off_route_km"])) for row in deviations
    }
    assert [deviation_by_mmsi[mmsi] for mmsi in (0, 2, 6, 8)] == [
        (1, 1),
        (1, 0),
        (2, 0),
        (1, 44),
    ]


def make_passage_fixes_df(spark, peak_latitudes):
    fixes = [
        fix
        for mmsi, peak_latitude in enumerate(peak_latitudes)
        for fix in make_detour_fixes(mmsi, peak_latitude)
    ]
    harbours_df = make_df(
        spark,
        "harbours",
        [make_square_harbour(1, 0.0, 179.9), make_square_harbour(2, 0.0, -179.9)],
    )
    return select_passage_fixes(make_df(spark, FIX_SCHEMA, fixes), harbours_df)


def test_deviations_are_exact_without_higher_order_functions_over_segments(
    spark, capsys
):
    peak_latitudes = [0.3 + 0.01 * i for i in range(70)]
    passage_fixes_df = make_passage_fixes_df(spark, peak_latitudes)
    # A route along the equator in which every other segment has zero length.
    route_points = [
        (1, 2, 1, point_no, 0.0, (point_no // 2 * 0.05 - 0.5) % 360 - 180, True)
        for point_no in range(41)
    ]
    column_names = [
        "from_harbour_id",
        "to_harbour_id",
        "route_no",
        "point_no",
        "latitude",
        "longitude",
        "well_supported",
    ]
    route_df = spark.createDataFrame(route_points, column_names)
    deviations_df = compute_route_deviations(passage_fixes_df, route_df)
    deviations_km = [
        row["off_route_km"] for row in rows_of(deviations_df.orderBy("mmsi"))
    ]
    assert deviations_km == pytest.approx(
        [6371 * math.radians(peak_latitude) for peak_latitude in peak_latitudes],
        abs=0.02,
    )
    unmatched_rows = rows_of(
        compute_route_deviations(
            passage_fixes_df, route_df.filter("from_harbour_id = 2")
        )
    )
    assert [(row["route_no"], row["off_route_km"]) for row in unmatched_rows] == [
        (None, None)
    ] * len(peak_latitudes)
    deviations_df.explain()
    assert not [
        node
        for node in capsys.readouterr().out.splitlines()
        if "line#" in node and "lambda" in node
    ]


def test_width_aggregation_groups_by_route_and_point_only(spark, capsys):
    routes_df = extract_routes(
        make_passage_fixes_df(spark, [0.49, 0.495, 0.5, 0.505, 0.51] * 14)
    )
    (midpoint,) = rows_of(routes_df.filter("point_no = 20"))
    assert (midpoint["passage_count"], midpoint["width_km"]) == (
        70,
        pytest.approx(2.2, abs=0.1),
    )
    routes_df.explain()
    aggregate_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "percentile_approx" in node
    ]
    assert aggregate_nodes and not any(
        "latitude" in node or "passage_count" in node for node in aggregate_nodes
    )


def test_shape_points_are_evenly_spaced_without_higher_order_functions(spark, capsys):
    shapes_df = compute_shapes(make_passage_fixes_df(spark, [0.5]))
    (passage,) = shapes_df.collect()
    segment_lengths = [
        math.dist(a, b) for a, b in zip(passage.shape, passage.shape[1:])
    ]
    assert segment_lengths == pytest.approx([passage.length_km / 40] * 40, rel=0.01)
    shapes_df.explain()
    assert "lambda" not in capsys.readouterr().out


def test_learned_routes_generalize_to_held_out_vessels(spark, folder):
    records_df, harbours_df = (
        read_table(spark, folder, name) for name in ("coastal_records", "harbours")
    )
    passage_fixes_df = select_passage_fixes(clean_fixes(records_df), harbours_df)
    deviations = rows_of(
        compute_route_deviations(
            passage_fixes_df.filter("mmsi % 4 = 0"),
            extract_routes(passage_fixes_df.filter("mmsi % 4 != 0")),
        )
    )
    relative_deviations = [
        row["off_route_km"] / row["length_km"] for row in deviations if row["route_no"]
    ]
    assert len(relative_deviations) >= len(deviations) / 2
    assert quantiles(relative_deviations)[2] < 0.05


def test_every_coastal_passage_is_counted_and_scored(spark, folder, tmp_path):
    points = rows_of(
        run_checked_query(
            models.coastal_route_extraction,
            spark,
            folder,
            model_folder=f"{tmp_path}/routes",
        )
    )
    assert spark.read.parquet(f"{tmp_path}/routes").count() == len(points)
    passage_counts = Counter()
    for point in (point for point in points if point["point_no"] == 0):
        unrouted_count = point["unrouted_count"] if point["route_no"] == 1 else 0
        passage_counts[point["from_harbour_id"], point["to_harbour_id"]] += (
            point["passage_count"] + unrouted_count
        )
    deviations = rows_of(
        run_checked_query(models.coastal_route_deviations, spark, folder)
    )
    assert (
        Counter((row["from_harbour_id"], row["to_harbour_id"]) for row in deviations)
        == passage_counts
    )
