"""Cluster track segments by movement pattern, such as stationary, working at low speed or cruising."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, struct

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS
from wakeline.analytics.tracks import with_segments
from wakeline.learning.evaluation import SEED
from wakeline.runtime import checkpoint

NUM_CLUSTERS = 5
MIN_SPEED_SAMPLES = 10

FEATURES = ["mean_sog", "max_sog", "stopped_share"]


def compute_speed_features(fixes_df: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each segment with at least ``MIN_SPEED_SAMPLES`` non-null speeds."""
    return (
        with_segments(fixes_df.select("mmsi", "second", "sog"))
        .groupBy("mmsi", "segment_no")
        .agg(
            count("sog").alias("speeds"),
            avg("sog").alias("mean_sog"),
            F.max("sog").alias("max_sog"),
            avg((col("sog") < STATIONARY_SPEED_KNOTS).cast("int")).alias(
                "stopped_share"
            ),
        )
        .filter(col("speeds") >= MIN_SPEED_SAMPLES)
        .drop("speeds")
    )


def _fit_scaler(segments_df: DataFrame) -> SQLTransformer:
    """Fit a stage that scales features to mean 0 and population variance 1; Spark's scaler uses sample variance."""
    feature_stats = segments_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_exprs = (
        f"({name} - {mean!r}D) / {stddev or 1.0!r}D AS scaled_{name}"
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )


def assign_clusters(segments_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``cluster_id`` to segments using the scaler and centroids ``train_and_cluster`` saved in ``model_dir``."""
    return (
        PipelineModel.load(f"{model_dir}/model")
        .transform(segments_df)
        .select(*segments_df.columns, "cluster_id")
    )


def train_and_cluster(
    segments_df: DataFrame, model_dir: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit k-means on the standardized features, save the model in ``model_dir`` and add ``cluster_id``."""
    checkpointed_df = checkpoint(segments_df)
    if checkpointed_df.isEmpty():
        return checkpointed_df.withColumn("cluster_id", lit(0))
    stages = [
        _fit_scaler(checkpointed_df),
        VectorAssembler(
            inputCols=[f"scaled_{name}" for name in FEATURES], outputCol="features"
        ),
        # The block solver fails when there are fewer distinct segments than clusters.
        KMeans(
            k=num_clusters,
            solver="row",
            maxIter=50,
            tol=1e-2,
            seed=SEED,
            predictionCol="cluster_id",
        ),
    ]
    model = Pipeline(stages=stages).fit(checkpointed_df)
    model.save(f"{model_dir}/model")
    return model.transform(checkpointed_df).select(*segments_df.columns, "cluster_id")
