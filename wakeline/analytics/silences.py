"""Distinguish intentional reporting gaps from gaps in receiver coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS
from wakeline.analytics.tracks import JUMP_KM, compute_steps
from wakeline.functions.clock import HOUR, period_number
from wakeline.functions.geo import position_struct
from wakeline.runtime import checkpoint

# A gap of this length always covers the whole clock hour after its start.
MIN_GAP_SECONDS = 2 * HOUR

WITNESS_CELLS_PER_DEGREE = 4


def _cell_hour_key(point: Column, second: Column) -> Column:
    cell = (
        floor(point[axis] * WITNESS_CELLS_PER_DEGREE).alias(axis)
        for axis in ("latitude", "longitude")
    )
    return struct(*cell, period_number(second, HOUR).alias("hour")).alias("cell_hour")


def classify_gaps(fixes: DataFrame) -> DataFrame:
    """Classify each reporting gap of at least two hours by its likely ``cause``.

    ``witness_count`` is the number of other vessels observed during the next clock hour in the grid cell where
    the gap began. The cause is LAID_UP if the vessel was stationary and resumed reporting within ``JUMP_KM``.
    Otherwise it is NO_COVERAGE if that count is zero, or SWITCHED_OFF if other vessels confirm receiver coverage.
    """
    checkpointed = checkpoint(fixes)
    coverage = checkpointed.groupBy(
        _cell_hour_key(position_struct(), col("second"))
    ).agg(count_distinct("mmsi").alias("witnesses"))
    cause = (
        when(
            (col("previous.sog") < STATIONARY_SPEED_KNOTS)
            & (col("step_km") <= JUMP_KM),
            "LAID_UP",
        )
        .when(isnull("witnesses"), "NO_COVERAGE")
        .otherwise("SWITCHED_OFF")
    )
    return (
        compute_steps(checkpointed, "sog")
        .filter(col("step_seconds") >= MIN_GAP_SECONDS)
        .select("*", _cell_hour_key(col("previous"), col("previous.second") + HOUR))
        .join(coverage, "cell_hour", "left")
        .select(
            "mmsi",
            timestamp_seconds("previous.second").alias("gap_start"),
            timestamp_seconds("second").alias("gap_end"),
            col("step_km").alias("distance_km"),
            coalesce("witnesses", lit(0)).alias("witness_count"),
            cause.alias("cause"),
        )
    )
