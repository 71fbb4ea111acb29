"""Raw archive of unmodified input lines, stored as JSON Lines and partitioned by topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros

_SCHEMA = "seq bigint, ingest_micros bigint, topic string, raw_text string"


def write_archive(raw_df: DataFrame, path: str) -> None:
    """Append raw lines to the archive. Rows also store the topic, since partition paths cannot represent every string."""
    df = raw_df.select(
        "seq", unix_micros("ingest_ts").alias("ingest_micros"), "topic", "raw_text"
    )
    df.withColumn("feed", col("topic")).write.mode("append").partitionBy("feed").json(
        path
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of all topic partitions into one DataFrame."""
    df = spark.read.schema(_SCHEMA).option("mode", "FAILFAST").json(path)
    return df.select(
        "seq", timestamp_micros("ingest_micros").alias("ingest_ts"), "topic", "raw_text"
    )
