"""Tracks: the steps between a vessel's fixes, the segments they form, and a common clock for all vessels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from wakeline.analytics.fixes import (
    COORDINATE_COLUMNS,
    MAX_SPEED_KNOTS,
    TRACK_COLUMNS,
    event_time,
)
from wakeline.functions.clock import HOUR
from wakeline.functions.geo import (
    KM_PER_NAUTICAL_MILE,
    distance_km,
    position_struct,
    interpolate,
)
from wakeline.operators.timeline import assign_run_numbers, with_previous

SEGMENT_GAP_SECONDS = 1800
GRID_SECONDS = 600

# Shorter steps are never jumps: between close reports, position noise alone implies absurd speeds.
JUMP_KM = 2


def implied_knots(km, seconds):
    """The speed that a step implies; works on columns and arrays alike."""
    return km / KM_PER_NAUTICAL_MILE / (seconds / HOUR)


def is_jump(km, seconds):
    """Whether no vessel could make a step; works on columns and arrays alike."""
    return (km > JUMP_KM) & (implied_knots(km, seconds) > MAX_SPEED_KNOTS)


def measure_steps(linked: DataFrame) -> DataFrame:
    """Add ``step_km``, ``step_seconds`` and ``is_jump`` to fixes with their ``previous``; null for a first fix."""
    step = {
        "step_km": distance_km(col("previous"), position_struct()),
        "step_seconds": expr("second - previous.second"),
    }
    return linked.withColumns(step).withColumn(
        "is_jump", is_jump(col("step_km"), col("step_seconds"))
    )


def compute_steps(fixes: DataFrame, *more: str) -> DataFrame:
    """Each fix, reduced to its position and ``more`` columns, with the step that led to it."""
    return measure_steps(with_previous(fixes.select(*TRACK_COLUMNS, *more)))


def with_segments(
    fixes: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Add ``segment_no`` and ``previous``; a silence of ``gap_seconds`` or more starts a new segment."""

    def after_silence(before: Column, now: Column) -> Column:
        return now["second"] - before["second"] >= gap_seconds

    return assign_run_numbers(fixes, after_silence, "segment_no")


def summarise_segments(
    fixes: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """One row per continuous segment, with its times, length and speeds."""
    return (
        measure_steps(with_segments(fixes.select(*TRACK_COLUMNS, "sog"), gap_seconds))
        .groupBy("mmsi", "segment_no")
        .agg(
            timestamp_seconds(F.min("second")).alias("start_ts"),
            timestamp_seconds(F.max("second")).alias("end_ts"),
            count("*").alias("fix_count"),
            F.sum(expr("IF(starts_run, 0D, step_km)")).alias("distance_km"),
            avg("sog").alias("mean_sog"),
            F.max("sog").alias("max_sog"),
        )
    )


def find_jumps(fixes: DataFrame) -> DataFrame:
    """The impossible steps, which point to a faulty receiver, spoofing or a shared MMSI."""
    return (
        compute_steps(fixes)
        .filter("is_jump")
        .select(
            "mmsi",
            event_time(),
            timestamp_seconds("previous.second").alias("previous_ts"),
            *COORDINATE_COLUMNS,
            col("step_km").alias("distance_km"),
            implied_knots(col("step_km"), col("step_seconds")).alias("implied_knots"),
        )
    )


def resample(
    fixes: DataFrame,
    grid_seconds: int = GRID_SECONDS,
    gap_seconds: int = SEGMENT_GAP_SECONDS,
) -> DataFrame:
    """Each vessel's position at every multiple of ``grid_seconds`` within its segments.

    A fix supplies the grid times since the fix before it, so rows multiply only where they are needed.
    """
    covered_from = expr(
        f"IF(second - previous.second < {gap_seconds}, previous.second + 1, second)"
    )
    between = col("tick") != col("second")
    on_the_way = interpolate(
        col("previous"), struct("second", *COORDINATE_COLUMNS), col("tick")
    )
    return (
        with_previous(fixes.select(*TRACK_COLUMNS))
        .withColumn("first_tick", covered_from + pmod(-covered_from, lit(grid_seconds)))
        .filter("first_tick <= second")
        .withColumn(
            "tick", explode(sequence("first_tick", "second", lit(grid_seconds)))
        )
        .withColumn("point", when(between, on_the_way).otherwise(position_struct()))
        .select(
            "mmsi",
            timestamp_seconds("tick").alias("grid_ts"),
            "point.*",
            between.alias("interpolated"),
        )
    )
