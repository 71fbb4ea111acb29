"""Assign fixes to harbours, detect port calls and build the legs between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
)

from wakeline.analytics.fixes import COORDINATE_COLUMNS, TRACK_COLUMNS
from wakeline.analytics.tracks import measure_steps
from wakeline.operators.graphs import page_rank
from wakeline.operators.timeline import assign_run_numbers
from wakeline.runtime import checkpoint, lookup_table

MIN_STAY_SECONDS = 600

_IS_LEG = "from_harbour_id != to_harbour_id"

# The grid index uses narrow latitude bands so that few polygon edges intersect each band.
_BANDS_PER_DEGREE = 256
_COLUMNS_PER_DEGREE = 8


def _explode_cell_range(
    low: Column, high: Column, limit: int, cells_per_degree: int
) -> Column:
    """Generate one row per cell index between two coordinates, clamped to +/- ``limit`` degrees."""
    first, last = (
        floor(greatest(least(bound, lit(limit)), lit(-limit)) * cells_per_degree)
        for bound in (low, high)
    )
    return explode(sequence(first, last))


def _build_harbour_grid_index(harbours: DataFrame) -> DataFrame:
    """Index candidate harbours by grid cell, keeping only the polygon edges in each cell's latitude band."""
    has_valid_outline = "array_size(outline) >= 3 AND forall(outline, p -> p.latitude IS NOT NULL AND p.longitude IS NOT NULL)"
    edges_expr = "inline(transform(outline, (p, i) -> struct(p AS a, outline[(i + 1) % size(outline)] AS b)))"
    south = least("a.latitude", "b.latitude")
    north = greatest("a.latitude", "b.latitude")
    return (
        harbours.filter(has_valid_outline)
        .selectExpr("harbour_id", edges_expr)
        .withColumn("band", _explode_cell_range(south, north, 90, _BANDS_PER_DEGREE))
        .repartition("band")
        .groupBy("band", "harbour_id")
        .agg(
            F.min(least("a.longitude", "b.longitude")).alias("west"),
            F.max(greatest("a.longitude", "b.longitude")).alias("east"),
            collect_list(struct("a", "b")).alias("edges"),
        )
        .withColumn(
            "column",
            _explode_cell_range(col("west"), col("east"), 180, _COLUMNS_PER_DEGREE),
        )
        .groupBy("band", "column")
        .agg(
            collect_list(struct("harbour_id", "west", "east", "edges")).alias("nearby")
        )
    )


def with_harbour(fixes: DataFrame, harbours: DataFrame) -> DataFrame:
    """Add the smallest ``harbour_id`` whose polygon contains each fix, or null. The fixes are not shuffled."""
    latitude, longitude = map(col, COORDINATE_COLUMNS)

    def intersects_eastward_ray(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        numerator = (latitude - a["latitude"]) * (b["longitude"] - a["longitude"])
        crossing_lon = a["longitude"] + try_divide(
            numerator, b["latitude"] - a["latitude"]
        )
        return ((a["latitude"] > latitude) != (b["latitude"] > latitude)) & (
            crossing_lon > longitude
        )

    def contains_fix(harbour: Column) -> Column:
        crossings = size(F.filter(harbour["edges"], intersects_eastward_ray))
        return longitude.between(harbour["west"], harbour["east"]) & (
            crossings % 2 == 1
        )

    cell_keys = {
        "band": floor(latitude * _BANDS_PER_DEGREE),
        "column": floor(longitude * _COLUMNS_PER_DEGREE),
    }
    harbour_id = array_min(F.filter("nearby", contains_fix)["harbour_id"])
    joined = fixes.withColumns(cell_keys).join(
        lookup_table(_build_harbour_grid_index(harbours)), ["band", "column"], "left"
    )
    return joined.select(*fixes.columns, harbour_id.alias("harbour_id"))


def _with_sessions(fixes: DataFrame, harbours: DataFrame) -> DataFrame:
    """Assign a session number (``stint``) to each run of a vessel's fixes in one harbour or outside all harbours."""

    def harbour_changed(previous: Column, current: Column) -> Column:
        return ~previous["harbour_id"].eqNullSafe(current["harbour_id"])

    return measure_steps(
        assign_run_numbers(with_harbour(fixes, harbours), harbour_changed, "stint")
    )


def _summarise_sessions(session_fixes: DataFrame) -> DataFrame:
    """Aggregate to one row per session, with separate metrics for its entry step and its internal steps."""
    sailed_km_expr = "IF(is_jump, NULL, step_km)"
    sessions = session_fixes.groupBy("mmsi", "stint", "harbour_id").agg(
        F.min("second").alias("second"),
        F.max("second").alias("until"),
        count("*").alias("fix_count"),
        expr(f"sum({sailed_km_expr}) FILTER (WHERE starts_run) AS entry_km"),
        expr(f"sum({sailed_km_expr}) FILTER (WHERE NOT starts_run) AS inner_km"),
        expr("max(step_seconds) FILTER (WHERE starts_run) AS entry_gap"),
        expr("max(step_seconds) FILTER (WHERE NOT starts_run) AS inner_gap"),
    )
    return sessions.withColumn(
        "is_call",
        expr(f"harbour_id IS NOT NULL AND until - second >= {MIN_STAY_SECONDS}"),
    )


def detect_port_calls(fixes: DataFrame, harbours: DataFrame) -> DataFrame:
    """Detect harbour stays of at least ten minutes. A fix elsewhere ends a stay; a reporting gap does not."""
    return (
        _summarise_sessions(_with_sessions(fixes.select(*TRACK_COLUMNS), harbours))
        .filter("is_call")
        .selectExpr(
            "mmsi",
            "timestamp_seconds(second) AS arrival_ts",
            "timestamp_seconds(until) AS departure_ts",
            "harbour_id",
            "until - second AS stay_seconds",
            "fix_count",
        )
    )


def _with_trips(session_fixes: DataFrame) -> DataFrame:
    """Assign trip numbers to sessions. A trip starts after one port call and runs up to and including the next."""
    sessions = checkpoint(_summarise_sessions(session_fixes))
    return assign_run_numbers(
        sessions, lambda previous, current: previous["is_call"], "trip"
    )


def _summarise_trips(trip_sessions: DataFrame, trip_filter: str = _IS_LEG) -> DataFrame:
    """Return one row per trip matching ``trip_filter``, with ``departure`` and ``arrival`` in epoch seconds."""
    return (
        trip_sessions.groupBy("mmsi", "trip")
        .agg(
            expr("max(previous.until) FILTER (WHERE starts_run) AS departure"),
            expr("max(second) FILTER (WHERE is_call) AS arrival"),
            expr(
                "max(previous.harbour_id) FILTER (WHERE starts_run) AS from_harbour_id"
            ),
            expr("max(harbour_id) FILTER (WHERE is_call) AS to_harbour_id"),
            expr("2 + sum(IF(is_call, 0, fix_count)) AS fix_count"),
            expr(
                "max(IF(is_call, entry_gap, greatest(entry_gap, inner_gap))) AS longest_gap_seconds"
            ),
            expr(
                "sum(coalesce(entry_km, 0) + IF(is_call, 0, coalesce(inner_km, 0))) AS sailed_km"
            ),
        )
        .filter(trip_filter)
    )


def build_legs(fixes: DataFrame, harbours: DataFrame) -> DataFrame:
    """Build the legs between consecutive port calls at different harbours. ``sailed_km`` excludes position jumps."""
    return _summarise_trips(
        _with_trips(_with_sessions(fixes.select(*TRACK_COLUMNS), harbours))
    ).selectExpr(
        "mmsi",
        "timestamp_seconds(departure) AS departure_ts",
        "timestamp_seconds(arrival) AS arrival_ts",
        "from_harbour_id",
        "to_harbour_id",
        "arrival - departure AS passage_seconds",
        "fix_count",
        "longest_gap_seconds",
        "sailed_km",
    )


def _select_trip_fixes(
    fixes: DataFrame, harbours: DataFrame, trip_filter: str
) -> DataFrame:
    """Return each matching trip's in-transit fixes, plus the first fix of the port call that ends it (``is_call``)."""
    session_fixes = checkpoint(
        _with_sessions(fixes.select(*TRACK_COLUMNS, "sog"), harbours)
    )
    trip_sessions = checkpoint(_with_trips(session_fixes))
    trip_columns = [
        "departure",
        "arrival",
        "from_harbour_id",
        "to_harbour_id",
        "sailed_km",
    ]
    centres = harbours.select("harbour_id", struct(*COORDINATE_COLUMNS).alias("centre"))
    sessions = (
        trip_sessions.select("mmsi", "trip", "stint", "is_call")
        .join(
            _summarise_trips(trip_sessions, trip_filter).select(
                "mmsi", "trip", *trip_columns
            ),
            ["mmsi", "trip"],
        )
        .join(centres.toDF("from_harbour_id", "origin"), "from_harbour_id", "left")
        .join(centres.toDF("to_harbour_id", "goal"), "to_harbour_id")
    )
    step_columns = ["previous", "step_km", "step_seconds", "is_jump"]
    trip_fixes = session_fixes.join(sessions, ["mmsi", "stint"]).filter(
        "NOT is_call OR starts_run"
    )
    return trip_fixes.select(
        *TRACK_COLUMNS, "sog", *step_columns, *trip_columns, "origin", "goal", "is_call"
    )


def select_passage_fixes(fixes: DataFrame, harbours: DataFrame) -> DataFrame:
    """Return the fixes strictly inside each leg, with step metrics and the leg's times, distance and harbours.

    ``origin`` and ``goal`` hold the centre points of the departure and arrival harbours.
    """
    return (
        _select_trip_fixes(fixes, harbours, _IS_LEG)
        .filter("NOT is_call")
        .drop("is_call")
    )


def select_approach_fixes(fixes: DataFrame, harbours: DataFrame) -> DataFrame:
    """Return the fixes leading to each port call at ``harbour_id``, up to and including the call's first fix.

    Like ``select_passage_fixes``, but also covers returns to the same harbour and a vessel's first call,
    which has no ``origin``.
    """
    return _select_trip_fixes(fixes, harbours, "arrival IS NOT NULL").withColumnRenamed(
        "to_harbour_id", "harbour_id"
    )


def rank_by_page_rank(legs: DataFrame, harbours: DataFrame) -> DataFrame:
    """Compute each harbour's inbound and outbound leg counts and its PageRank ``score`` in the graph of legs."""
    endpoints = [
        col("from_harbour_id").alias("source"),
        col("to_harbour_id").alias("target"),
    ]
    edges = checkpoint(legs.groupBy(*endpoints).agg(count("*").alias("weight")))
    degrees = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, legs_in, legs_out)"
        )
        .groupBy("node")
        .agg(F.sum("legs_in").alias("legs_in"), F.sum("legs_out").alias("legs_out"))
    )
    scores = page_rank(harbours.selectExpr("harbour_id AS node"), edges)
    return scores.join(degrees, "node", "left").selectExpr(
        "node AS harbour_id",
        "coalesce(legs_in, 0) AS legs_in",
        "coalesce(legs_out, 0) AS legs_out",
        "score",
    )
