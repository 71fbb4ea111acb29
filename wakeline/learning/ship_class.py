"""Predict a vessel's class from its movement features, to impute and cross-check registry values."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    lit,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS
from wakeline.analytics.tracks import SEGMENT_GAP_SECONDS, compute_steps
from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    position_struct,
    unit_vector,
    wrap_degrees,
)
from wakeline.learning.evaluation import SEED, data_split, save_report
from wakeline.operators.dedup import last_per_key
from wakeline.runtime import checkpoint

MIN_FIXES = 20

_SPEED_BANDS = (3, 6, 9, 12, 15, 18, 22)
_MISSING_VALUE = -1.0


def build_movement_profiles(fixes: DataFrame) -> DataFrame:
    """Compute speed, turn, stop and movement radius features for each vessel with at least ``MIN_FIXES`` fixes.

    Every feature supports partial aggregation, so vessels with many fixes are reduced map-side before the shuffle.
    """
    is_moving = col("sog") >= STATIONARY_SPEED_KNOTS
    speed = when(is_moving, col("sog"))
    is_continuous = (col("step_seconds") < SEGMENT_GAP_SECONDS) & ~col("is_jump")
    was_moving = col("previous.sog") >= STATIONARY_SPEED_KNOTS
    is_under_way = is_continuous & is_moving & was_moving
    turn_angle = when(
        is_under_way, F.abs(wrap_degrees(col("cog") - col("previous.cog")))
    )
    position_variance = sum(
        var_pop(when(is_continuous, axis)) for axis in unit_vector(position_struct())
    )
    features = {
        "moving_share": avg(is_moving.cast("int")),
        "mean_speed": avg(speed),
        "speed_spread": stddev_pop(speed),
        "speed_change": avg(
            when(is_under_way, F.abs(col("sog") - col("previous.sog")))
        ),
        "mean_turn": avg(turn_angle),
        "sharp_turn_share": avg((turn_angle > 30).cast("int")),
        "stop_rate": avg(when(is_continuous, (is_moving != was_moving).cast("int"))),
        "report_interval": avg(when(is_continuous, col("step_seconds"))),
        "silence_share": avg((col("step_seconds") >= SEGMENT_GAP_SECONDS).cast("int")),
        "radius_km": sqrt(position_variance) * EARTH_RADIUS_KM,
    } | {
        f"share_above_{knots}": avg((speed > knots).cast("int"))
        for knots in _SPEED_BANDS
    }
    return (
        compute_steps(fixes, "sog", "cog")
        .groupBy("mmsi")
        .agg(
            count("*").alias("fixes"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(col("fixes") >= MIN_FIXES)
        .fillna(_MISSING_VALUE, list(features))
    )


def train(
    train_df: DataFrame, feature_cols: list[str], classes: list[str]
) -> PipelineModel:
    """Fit a random forest on profiles labelled with ``ship_class``. The model adds a ``predicted_class`` column."""
    indexed = StringIndexerModel.from_labels(classes, "ship_class", "label").transform(
        train_df
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(
            numTrees=50, maxDepth=7, minInstancesPerNode=2, seed=SEED
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=classes
        ),
    ]
    return Pipeline(stages=stages).fit(indexed)


def classify(fixes: DataFrame, model_dir: str) -> DataFrame:
    """Return each vessel's ``predicted_class``, using the model ``train_and_classify`` saved in ``model_dir``."""
    return (
        PipelineModel.load(f"{model_dir}/model")
        .transform(build_movement_profiles(fixes))
        .select("mmsi", "predicted_class")
    )


def train_and_classify(
    fixes: DataFrame, registry: DataFrame, model_dir: str
) -> DataFrame:
    """Train on the labelled training split, save the model and report to ``model_dir``, and classify all vessels."""
    profiles = build_movement_profiles(fixes)
    labels = last_per_key(registry, ["mmsi"], ["valid_from", "entry_id"]).select(
        "mmsi", "ship_class"
    )
    split = when(isnull("ship_class"), "unlabelled").otherwise(data_split())
    vessels = checkpoint(
        profiles.join(labels, "mmsi", "left").withColumn("data_split", split)
    )
    train_df = vessels.filter("data_split = 'train'")
    counts = sorted(
        train_df.groupBy("ship_class").count().collect(),
        key=lambda row: (-row["count"], row.ship_class),
    )
    output_cols = ["mmsi", "data_split", "ship_class"]
    if not counts:
        return vessels.select(
            *output_cols, lit(None).cast("string").alias("predicted_class")
        )

    model = train(
        train_df, profiles.drop("mmsi").columns, [row.ship_class for row in counts]
    )
    model.save(f"{model_dir}/model")
    predictions = model.transform(vessels).select(*output_cols, "predicted_class")
    report = predictions.filter("data_split = 'test'").agg(
        count("*").alias("test_vessels"),
        avg((col("ship_class") == col("predicted_class")).cast("int")).alias(
            "accuracy"
        ),
        avg((col("ship_class") == counts[0].ship_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    save_report(fixes.sparkSession, model_dir, report.first().asDict())
    return predictions
