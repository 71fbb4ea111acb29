"""Extract shipping lanes between harbours from historical passages.

Gates are evenly spaced cross-sections of the great circle between two harbours. Each passage crosses a gate
at some cross-track offset to port or starboard. The median offset gives the lane's centre at that gate and
a percentile range gives its width, so both are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    atan2,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    position_struct,
    vector_to_point,
    unit_vector,
)
from wakeline.runtime import checkpoint, lookup_table, with_column_once

NUM_GATES = 19

# A point needs this many direct passages to be well supported. A passage is a detour if it exceeds its lane's
# lower-quartile distance by this factor, e.g. because of fishing, an undetected port call or a different route.
MIN_SUPPORTING_PASSAGES = 3
DETOUR_FACTOR = 1.3

# The lane width covers the middle 80% of passages.
_OFFSET_PERCENTILES = [0.1, 0.5, 0.9]

_HARBOUR_PAIR_KEY = ["from_harbour_id", "to_harbour_id"]
_LANE_KEY = [*_HARBOUR_PAIR_KEY, "origin", "goal"]


def _dot(a: Column, b: Column) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _cross(a: Column, b: Column) -> Column:
    return array(*(a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))))


def _vector(point: Column) -> Column:
    return array(*unit_vector(point))


def _with_lane_basis(lanes_df: DataFrame) -> DataFrame:
    """Add the lane's orthonormal basis vectors (``start``, ``ahead``, ``port``) and its central ``angle``."""
    start, finish, normal, sine = map(col, ("start", "finish", "normal", "sine"))
    return (
        lanes_df.withColumns(
            {"start": _vector(col("origin")), "finish": _vector(col("goal"))}
        )
        .withColumn("normal", _cross(start, finish))
        .withColumn("sine", sqrt(_dot(normal, normal)))
        .withColumn(
            "port", array(*(try_divide(normal[axis], sine) for axis in range(3)))
        )
        .withColumns(
            {
                "ahead": _cross(col("port"), start),
                "angle": atan2(sine, _dot(start, finish)),
            }
        )
    )


def _to_lane_coordinates(vector: Column, num_gates: int) -> Column:
    """Return a point's along-track position (``along``, in gates) and cross-track offset (``port``, in km)."""
    along_track_fraction = try_divide(
        atan2(_dot(vector, col("ahead")), _dot(vector, col("start"))), col("angle")
    )
    cross_track_km = asin(_dot(vector, col("port"))) * EARTH_RADIUS_KM
    return struct(
        (along_track_fraction * (num_gates + 1)).alias("along"),
        cross_track_km.alias("port"),
    )


def _find_gate_crossings(passage_fixes_df: DataFrame, num_gates: int) -> DataFrame:
    """Return the mean offset of forward crossings per passage and gate, in ``km`` to port."""
    steps_df = _with_lane_basis(passage_fixes_df.filter("NOT is_jump"))
    for endpoint, point in (("a", col("previous")), ("b", position_struct())):
        steps_df = with_column_once(
            steps_df.withColumn(endpoint, _vector(point)),
            endpoint,
            _to_lane_coordinates(col(endpoint), num_gates),
        )
    return (
        steps_df.withColumn("first_gate", greatest(floor("a.along") + 1, lit(1)))
        .withColumn("last_gate", least(floor("b.along"), lit(num_gates)))
        .filter("first_gate <= last_gate AND a.along < b.along")
        .withColumn("gate", explode(sequence("first_gate", "last_gate")))
        .groupBy(*_LANE_KEY, "gate", "mmsi", "departure", "sailed_km")
        .agg(
            expr(
                "avg(a.port + (b.port - a.port) * (gate - a.along) / (b.along - a.along)) AS km"
            )
        )
    )


def _flag_detours(crossings_df: DataFrame) -> DataFrame:
    baseline_df = crossings_df.groupBy(*_HARBOUR_PAIR_KEY).agg(
        percentile_approx("sailed_km", 0.25).alias("usual_km")
    )
    is_detour = col("sailed_km") > DETOUR_FACTOR * col("usual_km")
    return crossings_df.join(lookup_table(baseline_df), _HARBOUR_PAIR_KEY).withColumn(
        "is_detour", is_detour
    )


def extract_lanes(passage_fixes_df: DataFrame, num_gates: int = NUM_GATES) -> DataFrame:
    """Return the centre line of each directed lane, with one point per gate crossed by any passage.

    Each point has the lane's ``width_km`` and its ``offset_km`` to port of the great circle, computed from direct
    passages where available. Detours are also counted, and ``detour_offset_km`` is their median offset.
    """
    is_detour = col("is_detour")
    offset_km = col("km")
    direct_percentiles, detour_percentiles = (
        percentile_approx(when(condition, offset_km), _OFFSET_PERCENTILES)
        for condition in (~is_detour, is_detour)
    )
    gate_stats_df = (
        _flag_detours(checkpoint(_find_gate_crossings(passage_fixes_df, num_gates)))
        .groupBy(*_LANE_KEY, "gate")
        .agg(
            coalesce(direct_percentiles, detour_percentiles).alias("km"),
            detour_percentiles[1].alias("detour_offset_km"),
            count("*").alias("passage_count"),
            count_if(is_detour).alias("detour_count"),
        )
    )
    along_track_angle = col("angle") * col("gate") / (num_gates + 1)
    cross_track_angle = col("km")[1] / EARTH_RADIUS_KM
    centre = (
        cos(cross_track_angle)
        * (
            cos(along_track_angle) * col("start")[axis]
            + sin(along_track_angle) * col("ahead")[axis]
        )
        + sin(cross_track_angle) * col("port")[axis]
        for axis in range(3)
    )
    centres_df = _with_lane_basis(gate_stats_df).withColumn(
        "centre", vector_to_point(*centre)
    )
    return centres_df.select(
        "from_harbour_id",
        "to_harbour_id",
        col("gate").cast("int").alias("point_no"),
        "centre.*",
        (col("km")[2] - col("km")[0]).alias("width_km"),
        col("km")[1].alias("offset_km"),
        "passage_count",
        "detour_count",
        "detour_offset_km",
        expr(
            f"passage_count - detour_count >= {MIN_SUPPORTING_PASSAGES} AS well_supported"
        ),
    )
