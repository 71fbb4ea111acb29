"""Train/test splitting and evaluation reporting shared by the supervised models."""

import json
import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, when

from wakeline.files import Files

log = logging.getLogger(__name__)

SEED = 7


def data_split() -> Column:
    """Split by MMSI, holding out a quarter of the vessels so that models are evaluated on unseen vessels."""
    return when(col("mmsi") % 4 == 0, "test").otherwise("train")


def save_report(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's test metrics and write them to ``report.json`` in ``model_dir``."""
    log.info("Model in %s: %s", model_dir, metrics)
    Files(spark, model_dir).create_text("report.json", json.dumps(metrics, indent=2))
