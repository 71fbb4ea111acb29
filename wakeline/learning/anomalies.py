"""Model the speed and course distribution of each grid cell, and score position fixes for anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    floor,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    when,
)

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS, event_time
from wakeline.runtime import lookup_table

CELLS_PER_DEGREE = 8
SPEED_BANDS, BAND_KNOTS = 5, 5
COURSE_SECTORS = 8

# One behaviour per (speed band, course sector) pair, plus one for stationary vessels.
STOPPED_BEHAVIOUR = SPEED_BANDS * COURSE_SECTORS
NUM_BEHAVIOURS = STOPPED_BEHAVIOUR + 1

_CELL_KEYS = ["cell_y", "cell_x"]
_MODEL_SCHEMA = (
    "cell_y bigint, cell_x bigint, supports map<bigint, bigint>, cell_support bigint"
)


def _with_behaviour(fixes_df: DataFrame) -> DataFrame:
    speed_band = least(floor(col("sog") / BAND_KNOTS), lit(SPEED_BANDS - 1))
    course_sector = floor(col("cog") / (360 // COURSE_SECTORS))
    return fixes_df.filter("sog IS NOT NULL AND cog IS NOT NULL").withColumns(
        {
            "cell_y": floor(col("latitude") * CELLS_PER_DEGREE),
            "cell_x": floor(col("longitude") * CELLS_PER_DEGREE),
            "behaviour": when(
                col("sog") < STATIONARY_SPEED_KNOTS, STOPPED_BEHAVIOUR
            ).otherwise(speed_band * COURSE_SECTORS + course_sector),
        }
    )


def fit_behaviour_model(fixes_df: DataFrame, model_dir: str) -> None:
    """Save distinct vessel counts per cell and behaviour. Counting vessels prevents any one from dominating."""
    vessel_counts_df = (
        _with_behaviour(fixes_df)
        .groupBy(*_CELL_KEYS, "behaviour")
        .agg(count_distinct("mmsi").alias("vessels"))
    )
    vessel_counts_df.groupBy(*_CELL_KEYS).agg(
        map_from_entries(collect_list(struct("behaviour", "vessels"))).alias(
            "supports"
        ),
        F.sum("vessels").alias("cell_support"),
    ).write.parquet(model_dir)


def score(fixes_df: DataFrame, model_dir: str) -> DataFrame:
    """Compute each fix's ``anomaly_score``: the negative log of its behaviour's smoothed probability in its cell."""
    model_df = lookup_table(
        fixes_df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_dir)
    )
    return (
        _with_behaviour(fixes_df)
        .join(model_df, _CELL_KEYS, "left")
        .select(
            "mmsi",
            event_time(),
            expr(
                "coalesce(try_element_at(supports, behaviour), 0) AS behaviour_support"
            ),
            expr("coalesce(cell_support, 0) AS cell_support"),
        )
        .withColumn(
            "anomaly_score",
            log(
                (col("cell_support") + NUM_BEHAVIOURS) / (col("behaviour_support") + 1)
            ),
        )
    )
