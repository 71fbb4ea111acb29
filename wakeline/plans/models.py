"""Queries that train models on vessel movement. Each saves its model and returns its results.

The model is saved to the new folder ``model_folder``, or by default under the shared folder. The path is logged.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.analytics.fixes import clean_fixes
from wakeline.analytics.harbours import select_passage_fixes
from wakeline.learning import anomalies, arrival, lanes, movement, routes, ship_class
from wakeline.runtime import new_work_folder
from wakeline.sources.tables import read_table

log = logging.getLogger(__name__)


def _resolve_model_folder(
    spark: SparkSession, model_folder: str | None, purpose: str
) -> str:
    model_folder = model_folder or new_work_folder(spark, purpose)
    log.info("The %s model is saved in %s.", purpose, model_folder)
    return model_folder


def _read_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return clean_fixes(read_table(spark, folder, "ais_records"))


def _read_passage_fixes(
    spark: SparkSession, folder: str, table: str = "ais_records"
) -> DataFrame:
    return select_passage_fixes(
        clean_fixes(read_table(spark, folder, table)),
        read_table(spark, folder, "harbours"),
    )


def _save_and_reload(points: DataFrame, model_folder: str) -> DataFrame:
    points.write.parquet(model_folder)
    return points.sparkSession.read.schema(points.schema).parquet(model_folder)


def ship_class_model(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Return each vessel's registered class and the class predicted from its movement.

    The random forest uses only speed, turn and stop features, so it can fill gaps in the registry and flag suspect
    entries. Its accuracy on held-out vessels is saved with the model, alongside a majority-class baseline.
    """
    registry = read_table(spark, folder, "vessel_registry")
    return ship_class.train_and_classify(
        _read_fixes(spark, folder),
        registry,
        _resolve_model_folder(spark, model_folder, "ship-class"),
    )


def arrival_time_model(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Return the actual and predicted time to the next harbour for each fix of a vessel under way.

    Features use only data available at the time of the fix. The error on held-out vessels is saved with the model,
    alongside a baseline that always predicts the median.
    """
    return arrival.train_and_predict(
        _read_passage_fixes(spark, folder),
        _resolve_model_folder(spark, model_folder, "arrival"),
    )


def movement_clusters(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Cluster track segments into five movement patterns.

    Runs k-means on mean speed, maximum speed and the fraction of stationary fixes, so no labels are needed.
    """
    return movement.train_and_cluster(
        movement.compute_speed_features(_read_fixes(spark, folder)),
        _resolve_model_folder(spark, model_folder, "movement"),
    )


def track_anomaly_scores(
    spark: SparkSession,
    folder: str,
    cut: datetime = datetime(2025, 12, 27, tzinfo=timezone.utc),
    model_folder: str | None = None,
) -> DataFrame:
    """Compute an anomaly score for each fix at or after ``cut``, based on earlier behaviour in its grid cell.

    The score is high when few vessels in the cell have had that speed and course. The behaviour model is saved so
    that new fixes can be scored without reading the history.
    """
    records = read_table(spark, folder, "ais_records")
    model_path = _resolve_model_folder(spark, model_folder, "habits")
    is_before_cutoff = col("received_timestamp") < int(cut.timestamp())
    anomalies.fit_behaviour_model(
        clean_fixes(records.filter(is_before_cutoff)), model_path
    )
    return anomalies.score(clean_fixes(records.filter(~is_before_cutoff)), model_path)


def shipping_lane_extraction(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Extract the centre line and width of each shipping lane between two harbours.

    Returns one row per lane point and direction, located at the median position of the passages. Points supported
    by few passages are flagged. The model is this table, saved as Parquet.
    """
    return _save_and_reload(
        lanes.extract_lanes(_read_passage_fixes(spark, folder)),
        _resolve_model_folder(spark, model_folder, "lanes"),
    )


def coastal_route_extraction(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Extract centre lines and widths of coastal routes, which curve around land; a harbour pair may have several.

    Returns one row per route point and direction. The model is this table, saved as Parquet.
    """
    points = routes.extract_routes(
        _read_passage_fixes(spark, folder, "coastal_records")
    )
    return _save_and_reload(
        points, _resolve_model_folder(spark, model_folder, "routes")
    )


def coastal_route_deviations(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Compute each coastal passage's deviation from the nearest extracted route between its harbours.

    A vessel far from every route has made a detour, which may indicate bad weather, an unreported stop or smuggling.
    """
    passages = _read_passage_fixes(spark, folder, "coastal_records")
    return routes.compute_route_deviations(
        passages,
        _save_and_reload(
            routes.extract_routes(passages),
            _resolve_model_folder(spark, model_folder, "routes"),
        ),
    )
