"""Predict how long a vessel under way needs to reach its next harbour.

The initial estimate is remaining distance divided by recent speed. A random forest learns a correction factor
from historical passages, which generalizes to unseen routes and vessels.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS, event_time
from wakeline.functions.clock import DAY, HOUR, MINUTE, period_number
from wakeline.functions.geo import KM_PER_NAUTICAL_MILE, distance_km, position_struct
from wakeline.learning.evaluation import SEED, data_split, save_report
from wakeline.runtime import checkpoint

FEATURES = [
    "km_to_go",
    "km_gone",
    "elapsed",
    "sog",
    "cruising_knots",
    "closing_knots",
    "aim",
    "detour",
    "guess",
]

_DEFAULT_SPEED_KNOTS = 10.0
_ROLLING_WINDOW_FIXES = 20

# Clip labels so that passages spanning years because of bad timestamps do not skew the leaf means.
_MAX_LOG_FACTOR = 3.0

# Rows are weighted by inverse error, with the error floored at this value, so leaf means approximate medians.
_LOG_FACTOR_TOLERANCE = 0.1


def with_features(fixes_df: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to fixes with step columns, ``departure``, ``origin`` and ``goal``. Uses no future data."""
    vessel_day_window = Window.partitionBy(
        "mmsi", period_number(col("second"), DAY)
    ).orderBy("second")
    rolling_speed = avg(when(col("sog") >= STATIONARY_SPEED_KNOTS, col("sog"))).over(
        vessel_day_window.rowsBetween(-_ROLLING_WINDOW_FIXES, 0)
    )
    from_origin_km = distance_km(col("origin"), position_struct())
    remaining_km = distance_km(position_struct(), col("goal"))
    progress_km = distance_km(col("previous"), col("goal")) - remaining_km
    features_df = fixes_df.withColumns(
        {
            "km_to_go": remaining_km,
            "km_gone": from_origin_km,
            "elapsed": col("second") - col("departure"),
            "cruising_knots": coalesce(rolling_speed, lit(_DEFAULT_SPEED_KNOTS)),
            "closing_knots": progress_km
            / KM_PER_NAUTICAL_MILE
            * HOUR
            / col("step_seconds"),
            "aim": try_divide(progress_km, "step_km"),
            "detour": try_divide(
                from_origin_km + remaining_km, distance_km(col("origin"), col("goal"))
            ),
        }
    )
    initial_estimate = (
        col("km_to_go") / KM_PER_NAUTICAL_MILE / col("cruising_knots") * HOUR + MINUTE
    )
    return features_df.withColumn("guess", initial_estimate).fillna(
        {"sog": -1.0, "closing_knots": 0.0, "aim": 0.0, "detour": 1.0}
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the random forest on rows with features and ``remaining_seconds``."""
    log_factor = log(col("remaining_seconds") / col("guess"))
    label = greatest(least(log_factor, lit(_MAX_LOG_FACTOR)), lit(-_MAX_LOG_FACTOR))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestRegressor(
            numTrees=20,
            maxDepth=6,
            featureSubsetStrategy="0.6",
            weightCol="weight",
            seed=SEED,
        ),
    ]
    weight = 1 / greatest(F.abs(label), lit(_LOG_FACTOR_TOLERANCE))
    return Pipeline(stages=stages).fit(
        train_df.withColumns({"label": label, "weight": weight})
    )


def _predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    predicted_seconds = col("guess") * exp("prediction")
    return model.transform(features_df).select(
        *features_df.columns, predicted_seconds.alias("predicted_seconds")
    )


def predict(fixes_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_seconds`` to en-route fixes using the model ``train_and_predict`` saved in ``model_dir``."""
    return _predict(PipelineModel.load(f"{model_dir}/model"), with_features(fixes_df))


def train_and_predict(passage_fixes_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model and report in ``model_dir``, and return predictions for all fixes."""
    derived_columns = [
        event_time(),
        data_split().alias("data_split"),
        expr("arrival - second AS remaining_seconds"),
    ]
    features_df = checkpoint(
        with_features(passage_fixes_df).select(
            "mmsi", "to_harbour_id", *derived_columns, *FEATURES
        )
    )
    train_df = features_df.filter("data_split = 'train'")
    baseline_seconds = train_df.agg(
        percentile_approx("remaining_seconds", 0.5)
    ).first()[0]
    output_columns = [
        "mmsi",
        "event_ts",
        "to_harbour_id",
        "data_split",
        "remaining_seconds",
    ]
    if baseline_seconds is None:
        return features_df.select(
            *output_columns, lit(None).cast("double").alias("predicted_seconds")
        )

    model = train(train_df)
    model.save(f"{model_dir}/model")
    predictions_df = _predict(model, features_df).select(
        *output_columns, "predicted_seconds"
    )
    actual_seconds = col("remaining_seconds")
    metrics_df = predictions_df.filter("data_split = 'test'").agg(
        count("*").alias("test_fixes"),
        percentile_approx(F.abs(actual_seconds - col("predicted_seconds")), 0.5).alias(
            "median_error_seconds"
        ),
        percentile_approx(F.abs(actual_seconds - baseline_seconds), 0.5).alias(
            "baseline_median_error_seconds"
        ),
    )
    save_report(passage_fixes_df.sparkSession, model_dir, metrics_df.first().asDict())
    return predictions_df
