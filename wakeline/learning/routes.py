"""Cluster passages into routes, allowing routes that curve around land and multiple routes per harbour pair.

Gate-based lanes miss routes that head away from the destination. Here each passage is resampled to a *shape*: a
fixed number of points evenly spaced by distance sailed. Clustering is greedy: the passage through the densest cells
seeds a route, similar passages are assigned to it, and the process repeats on the unassigned passages. Each step is
a grouped count or a join with one row per harbour pair, which avoids pairwise comparison of passages.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lag,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    position_struct,
    vector_to_point,
    unit_vector,
)
from wakeline.runtime import checkpoint, lookup_table

SHAPE_STEPS = 40
MAX_ROUTES_PER_PAIR = 3

# Shapes match if the mean distance between corresponding points is at most this fraction of the route length.
SHAPE_TOLERANCE = 0.06
MIN_SUPPORTING_PASSAGES = 3

_CELL_KM = 4
_CHUNK_ROWS = 32
_HARBOUR_PAIR_KEY = ["from_harbour_id", "to_harbour_id"]
_PASSAGE_KEY = [*_HARBOUR_PAIR_KEY, "mmsi", "departure"]
_ROUTE_KEY = [*_HARBOUR_PAIR_KEY, "route_no"]


def _to_cartesian(point: Column) -> Column:
    """Convert a point to x, y and z in kilometres, avoiding the discontinuity at the antimeridian."""
    return array(*(component * EARTH_RADIUS_KM for component in unit_vector(point)))


def _interpolate(a: Column, b: Column, fraction: Column) -> Column:
    return array(*(a[axis] + (b[axis] - a[axis]) * fraction for axis in range(3)))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return sqrt(sum((a[axis] - b[axis]) ** 2 for axis in range(3)))


def compute_shapes(passage_fixes_df: DataFrame) -> DataFrame:
    """Compute each passage's ``length_km`` and resampled ``shape`` between the two harbour centres.

    Excludes position jumps and fixes further from the origin than the sailed and direct distances combined.
    """
    max_distance_km = col("sailed_km") + distance_km(col("origin"), col("goal"))
    is_valid = ~col("is_jump") & (
        distance_km(position_struct(), col("origin")) <= max_distance_km
    )
    endpoints_df = passage_fixes_df.select(
        *_PASSAGE_KEY, "arrival", "origin", "goal"
    ).distinct()
    points_df = endpoints_df.selectExpr(
        *_PASSAGE_KEY, "stack(2, departure, origin, arrival, goal) AS (second, point)"
    )
    points_df = points_df.union(
        passage_fixes_df.filter(is_valid).select(
            *_PASSAGE_KEY, "second", position_struct()
        )
    )

    passage_window = Window.partitionBy(*_PASSAGE_KEY)
    steps_df = (
        points_df.withColumn("b", _to_cartesian(col("point")))
        .withColumn("a", lag("b").over(passage_window.orderBy("second")))
        .withColumn("km", _euclidean_distance(col("a"), col("b")))
        .filter("km > 0")
        .withColumn("done", F.sum("km").over(passage_window.orderBy("second")))
        .withColumn("length_km", F.max("done").over(passage_window))
        .withColumn("last", floor(col("done") / col("length_km") * SHAPE_STEPS))
        .withColumn(
            "first", lag("last", 1, -1).over(passage_window.orderBy("second")) + 1
        )
    )
    fraction_from_end = expr(f"(done - number * length_km / {SHAPE_STEPS}) / km")
    return (
        steps_df.filter("first <= last")
        .withColumn("number", explode(sequence("first", "last")))
        .withColumn("place", _interpolate(col("b"), col("a"), fraction_from_end))
        .groupBy(*_PASSAGE_KEY, "length_km")
        .agg(
            sort_array(collect_list(struct("number", "place")))["place"].alias("shape")
        )
    )


def _select_representative_passages(passages_df: DataFrame) -> DataFrame:
    """Select the passage whose points fall in the densest grid cells for each harbour pair."""
    cell = array(*(floor(col("place")[axis] / _CELL_KM) for axis in range(3))).alias(
        "cell"
    )
    points_df = passages_df.select(
        *_PASSAGE_KEY, posexplode("shape").alias("number", "place")
    )
    points_df = points_df.select(*_PASSAGE_KEY, "number", cell)
    cell_counts_df = checkpoint(
        points_df.groupBy(*_HARBOUR_PAIR_KEY, "number", "cell").count()
    )
    density_df = (
        points_df.join(cell_counts_df, [*_HARBOUR_PAIR_KEY, "number", "cell"])
        .groupBy(*_PASSAGE_KEY)
        .agg(F.sum("count").alias("company"))
    )
    representative = F.max(
        struct("company", "mmsi", "departure", "length_km", "shape")
    ).alias("usual")
    return (
        passages_df.join(density_df, _PASSAGE_KEY)
        .groupBy(*_HARBOUR_PAIR_KEY)
        .agg(representative)
    )


def assign_routes(
    passages_df: DataFrame, routes_per_pair: int = MAX_ROUTES_PER_PAIR
) -> DataFrame:
    """Assign each shape a ``route_no``, starting at 1 for the most typical route; null if no route matches."""
    point_distances = zip_with("shape", "usual.shape", _euclidean_distance)
    mean_distance = aggregate(
        point_distances, lit(0.0), lambda acc, distance: acc + distance
    ) / (SHAPE_STEPS + 1)
    assigned_dfs = []
    unassigned_df = checkpoint(passages_df)
    for route_no in range(1, routes_per_pair + 1):
        matched_route = when(
            mean_distance <= SHAPE_TOLERANCE * col("usual.length_km"), route_no
        ).alias("route_no")
        labelled_df = checkpoint(
            unassigned_df.join(
                lookup_table(_select_representative_passages(unassigned_df)),
                _HARBOUR_PAIR_KEY,
            ).select(*passages_df.columns, matched_route)
        )
        assigned_dfs.append(labelled_df.filter("route_no IS NOT NULL"))
        unassigned_df = labelled_df.filter("route_no IS NULL")
    return reduce(DataFrame.union, assigned_dfs, unassigned_df)


def compute_centre_lines(routed_df: DataFrame) -> DataFrame:
    """Compute each route's ``passage_count`` and centre ``line``, the pointwise median of its shapes."""
    points_df = routed_df.filter("route_no IS NOT NULL").select(
        *_ROUTE_KEY, posexplode("shape").alias("number", "place")
    )
    median_point = array(
        *(percentile_approx(col("place")[axis], 0.5) for axis in range(3))
    ).alias("middle")
    line = sort_array(collect_list(struct("number", "middle")))["middle"].alias("line")
    medians_df = points_df.groupBy(*_ROUTE_KEY, "number").agg(
        median_point, count("*").alias("passages")
    )
    return medians_df.groupBy(*_ROUTE_KEY).agg(
        F.max("passages").alias("passage_count"), line
    )


def _to_coordinate_array(lines: pa.Array) -> np.ndarray:
    """Convert point lists to an array indexed by (axis, row, point), padding lists shorter than a shape with NaN."""
    lengths = pc.list_value_length(lines).fill_null(0).to_numpy()
    valid_mask = np.arange(lengths.max(initial=SHAPE_STEPS + 1)) < lengths[:, None]
    coordinates = np.full((3, *valid_mask.shape), np.nan)
    coordinates[:, valid_mask] = (
        lines.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 3).T
    )
    return coordinates


def _distance_to_nearest_segment(
    points: np.ndarray, vertices: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the nearest segment between its row's ``vertices``, indexed by (row, point)."""
    segments = np.diff(vertices)[:, :, None, :]
    offset = points[:, :, :, None] - vertices[:, :, None, :-1]
    squared_length = (segments * segments).sum(axis=0)
    fraction = (
        (offset * segments).sum(axis=0)
        / np.where(squared_length == 0, 1, squared_length)
    ).clip(0, 1)
    offset -= fraction * segments
    return np.sqrt(np.fmin.reduce((offset * offset).sum(axis=0), axis=-1))


def _distances_to_line(shape_col: str, line_col: str) -> Column:
    """Return the distance from each point of a shape to a polyline, or null if the polyline is null.

    Uses a vectorized Arrow UDF, since Spark would interpret a lambda for each of the 1,640 distances per row.
    """

    @arrow_udf("array<double>")
    def compute_distances(shapes: pa.Array, lines: pa.Array) -> pa.Array:
        distances_km = np.empty((len(shapes), SHAPE_STEPS + 1))
        for start in range(0, len(shapes), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            distances_km[chunk] = _distance_to_nearest_segment(
                _to_coordinate_array(shapes[chunk]), _to_coordinate_array(lines[chunk])
            )
        lengths = pc.list_value_length(shapes).to_numpy()
        valid_mask = np.arange(SHAPE_STEPS + 1) < lengths[:, None]
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()),
            distances_km[valid_mask],
            mask=lines.is_null(),
        )

    return compute_distances(shape_col, line_col)


def extract_routes(passage_fixes_df: DataFrame) -> DataFrame:
    """Return one row per point of each route's centre line, with the ``width_km`` covering 80% of its passages.

    ``unrouted_count`` is the number of the harbour pair's passages that match none of its routes.
    """
    routed_df = assign_routes(compute_shapes(passage_fixes_df))
    unrouted_counts_df = routed_df.groupBy(*_HARBOUR_PAIR_KEY).agg(
        count_if(isnull("route_no")).alias("unrouted_count")
    )
    centre_lines_df = lookup_table(compute_centre_lines(routed_df))
    widths_df = (
        routed_df.join(centre_lines_df, _ROUTE_KEY)
        .select(
            *_ROUTE_KEY,
            posexplode(_distances_to_line("shape", "line")).alias("point_no", "aside"),
        )
        .groupBy(*_ROUTE_KEY, "point_no")
        .agg((2 * percentile_approx("aside", 0.8)).alias("width_km"))
    )
    return (
        widths_df.join(centre_lines_df, _ROUTE_KEY)
        .withColumn(
            "centre",
            vector_to_point(*(col("line")[col("point_no")][axis] for axis in range(3))),
        )
        .select(
            *_ROUTE_KEY,
            "point_no",
            "centre.latitude",
            "centre.longitude",
            "passage_count",
            "width_km",
        )
        .join(unrouted_counts_df, _HARBOUR_PAIR_KEY)
        .withColumn("well_supported", col("passage_count") >= MIN_SUPPORTING_PASSAGES)
    )


def compute_route_deviations(
    passage_fixes_df: DataFrame, route_points_df: DataFrame
) -> DataFrame:
    """Return each passage's nearest well-supported route and maximum deviation from it; null if there is none."""
    line = sort_array(
        collect_list(
            struct("point_no", _to_cartesian(position_struct()).alias("place"))
        )
    )["place"].alias("line")
    centre_lines_df = (
        route_points_df.filter("well_supported").groupBy(*_ROUTE_KEY).agg(line)
    )
    return (
        compute_shapes(passage_fixes_df)
        .join(lookup_table(centre_lines_df), _HARBOUR_PAIR_KEY, "left")
        .withColumn("off_route_km", array_max(_distances_to_line("shape", "line")))
        .groupBy(*_PASSAGE_KEY, "length_km")
        .agg(F.min(struct("off_route_km", "route_no")).alias("nearest"))
        .selectExpr(
            "mmsi",
            "timestamp_seconds(departure) AS departure_ts",
            *_HARBOUR_PAIR_KEY,
            "length_km",
            "nearest.*",
        )
    )
