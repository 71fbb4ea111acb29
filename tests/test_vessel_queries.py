"""Check track, graph and model queries with no SQL equivalent using brute-force results or holdout accuracy."""

import math
import re
from collections import Counter, defaultdict
from itertools import product
from statistics import median

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.plain import tracks
from tests.support import run_checked_query, assert_rows, rows_of
from wakeline.learning import movement
from wakeline.plans import models, vessels, vessels_sql


@pytest.fixture(scope="module")
def fixes(sql):
    return sql(vessels_sql.FIXES)


@pytest.fixture(scope="module")
def legs(sql):
    return sql(vessels_sql.LEGS)


def test_simplified_tracks(spark, folder, fixes):
    assert_rows(
        run_checked_query(vessels.simplify_tracks, spark, folder),
        tracks.simplify(fixes),
    )


def test_split_tracks(spark, folder, fixes):
    assert_rows(
        run_checked_query(vessels.split_shared_mmsi_tracks, spark, folder),
        tracks.split_tracks(fixes),
    )


def test_identity_clusters(spark, folder, plain):
    first_mmsi_by_identifier, edges = {}, []
    for row in plain["ais_records"] + plain["vessel_registry"]:
        if row["mmsi"] is not None and 10**8 <= row["mmsi"] < 10**9:
            imo, call_sign = str(row["imo_number"]), (row["call_sign"] or "").strip(" ")
            identifiers = [("own", row["mmsi"])]
            if re.fullmatch("[0-9]{7}", imo) and sum(
                int(imo[n]) * (7 - n) for n in range(6)
            ) % 10 == int(imo[6]):
                identifiers.append(("imo", imo))
            if re.fullmatch("[A-Za-z0-9]{4,7}", call_sign):
                identifiers.append(("sign", call_sign.upper()))
            edges += [
                (
                    row["mmsi"],
                    first_mmsi_by_identifier.setdefault(identifier, row["mmsi"]),
                )
                for identifier in identifiers
            ]
    root_by_mmsi = tracks.components(edges)
    cluster_sizes = Counter(root_by_mmsi.values())
    expected = [
        {"mmsi": mmsi, "cluster_mmsi": root, "cluster_size": cluster_sizes[root]}
        for mmsi, root in root_by_mmsi.items()
    ]
    assert_rows(
        run_checked_query(vessels.vessel_identity_clusters, spark, folder), expected
    )


def test_anchorages(spark, folder, plain, fixes):
    harbours = plain["harbours"]
    mmsis_by_cell = defaultdict(list)
    for fix in (fix for fix in fixes if fix["sog"] is not None and fix["sog"] < 0.5):
        nearby_harbours = (
            harbour
            for harbour in harbours
            if abs(harbour["latitude"] - fix["latitude"]) < 1
        )
        if not any(
            tracks.contains(harbour["outline"], fix) for harbour in nearby_harbours
        ):
            x = (math.floor(fix["longitude"] * 128) + 23040) % 46080 - 23040
            mmsis_by_cell[math.floor(fix["latitude"] * 128), x].append(fix["mmsi"])
    dense_cells = [cell for cell, mmsis in mmsis_by_cell.items() if len(mmsis) >= 5]
    adjacent_pairs = [
        (a, b)
        for a, b in product(dense_cells, dense_cells)
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) in (0, 1, 46079)
    ]
    clusters = defaultdict(list)
    for cell, root in tracks.components(adjacent_pairs).items():
        clusters[root].append(mmsis_by_cell[cell])
    expected = []
    for (y, x), members in clusters.items():
        mmsis = [mmsi for cell in members for mmsi in cell]
        counts = {
            "cell_count": len(members),
            "fix_count": len(mmsis),
            "vessel_count": len(set(mmsis)),
        }
        expected.append({"cell_y": y, "cell_x": x} | counts)
    assert_rows(run_checked_query(vessels.anchorage_clusters, spark, folder), expected)


def test_harbour_rank(spark, folder, plain, legs):
    edges = [(leg["from_harbour_id"], leg["to_harbour_id"]) for leg in legs]
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    expected = [
        {
            "harbour_id": node,
            "legs_in": in_degree[node],
            "legs_out": out_degree[node],
            "score": score,
        }
        for node, score in tracks.page_rank(
            [harbour["harbour_id"] for harbour in plain["harbours"]], edges
        ).items()
    ]
    assert_rows(run_checked_query(vessels.harbour_rank, spark, folder), expected)


def test_ship_class_model_beats_majority_class_baseline(spark, folder, fixes):
    result = rows_of(run_checked_query(models.ship_class_model, spark, folder))
    eligible_mmsis = [
        mmsi
        for mmsi, count in Counter(fix["mmsi"] for fix in fixes).items()
        if count >= 20
    ]
    assert sorted(row["mmsi"] for row in result) == sorted(eligible_mmsis)
    label_counts = Counter(
        row["ship_class"] for row in result if row["data_split"] == "train"
    )
    assert {row["predicted_class"] for row in result} <= label_counts.keys()
    holdout = [row for row in result if row["data_split"] == "test"]
    assert all(row["mmsi"] % 4 == 0 for row in holdout)
    model_correct = sum(row["predicted_class"] == row["ship_class"] for row in holdout)
    baseline_correct = sum(
        row["ship_class"] == label_counts.most_common(1)[0][0] for row in holdout
    )
    assert model_correct - baseline_correct >= 0.2 * len(holdout)


def test_arrival_time_model_beats_median_baseline(spark, folder, sql):
    result = run_checked_query(models.arrival_time_model, spark, folder)
    passage_fixes_sql = f"""
        SELECT mmsi, event_ts, to_harbour_id, if(mmsi % 4 = 0, 'test', 'train') AS data_split,
               (epoch_ms(arrival_ts) - epoch_ms(event_ts)) // 1000 AS remaining_seconds
        FROM ({vessels_sql.FIXES}) JOIN ({vessels_sql.LEGS}) USING (mmsi)
        WHERE event_ts > departure_ts AND event_ts < arrival_ts"""
    assert_rows(result.drop("predicted_seconds"), sql(passage_fixes_sql))
    rows = rows_of(result)
    assert all(0 <= row["predicted_seconds"] < math.inf for row in rows)
    baseline = median(
        row["remaining_seconds"] for row in rows if row["data_split"] == "train"
    )
    holdout = [
        (row["remaining_seconds"], row["predicted_seconds"])
        for row in rows
        if row["data_split"] == "test"
    ]
    median_abs_error = median(abs(actual - predicted) for actual, predicted in holdout)
    assert median_abs_error <= 0.5 * median(
        abs(actual - baseline) for actual, _ in holdout
    )


def test_movement_clusters_are_compact_and_converged(spark, folder, sql, tmp_path):
    result = run_checked_query(
        models.movement_clusters, spark, folder, model_folder=str(tmp_path)
    )
    features_sql = f"""
        SELECT mmsi, segment_no, mean_sog, max_sog, avg(CAST(sog < 0.5 AS INT)) AS stopped_share
        FROM ({vessels_sql.SEGMENTS}) JOIN ({vessels_sql.FIXES}) USING (mmsi)
        WHERE event_ts BETWEEN start_ts AND end_ts GROUP BY ALL HAVING count(sog) >= 10"""
    assert_rows(result.drop("cluster_id"), sql(features_sql))
    rows = rows_of(result)
    assert_rows(
        movement.assign_clusters(result.drop("cluster_id"), str(tmp_path)), rows
    )
    scaled_rows = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(result.drop("cluster_id"))
        .collect()
    )
    assert np.var(
        [row.features.toArray() for row in scaled_rows], axis=0
    ) == pytest.approx(1)
    points = np.array(
        [[row["mean_sog"], row["max_sog"], row["stopped_share"]] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids, assignments = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(5))
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), assignments].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95


def test_lanes_connect_harbours_linked_by_passages(spark, folder, plain, legs):
    harbours = {harbour["harbour_id"]: harbour for harbour in plain["harbours"]}
    leg_counts = Counter((leg["from_harbour_id"], leg["to_harbour_id"]) for leg in legs)
    points = rows_of(run_checked_query(models.shipping_lane_extraction, spark, folder))
    assert points
    for point in points:
        route = point["from_harbour_id"], point["to_harbour_id"]
        origin, destination = (harbours[harbour_id] for harbour_id in route)
        assert point["detour_count"] <= point["passage_count"] <= leg_counts[route]
        assert point["well_supported"] == (
            point["passage_count"] - point["detour_count"] >= 3
        )
        assert point["width_km"] >= 0
        if point["well_supported"]:
            assert tracks.haversine_km(origin, point) + tracks.haversine_km(
                point, destination
            ) < 1.5 * tracks.haversine_km(origin, destination)
