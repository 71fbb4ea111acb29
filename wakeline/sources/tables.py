"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import Files
from wakeline.schemas import TABLES, to_ddl

MAX_BYTES_PER_BATCH = 256 * 1024**3

_BYTES_WORTH_A_TASK = 512 * 1024
_UNSPLIT_BYTES = 8 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{folder}/{name}.parquet")


def read_table_parallel(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for CPU-bound work, such as parsing, that takes far longer than the scan.

    Tables too small for Spark to split are repartitioned across cores; larger ones keep their partitioning.
    """
    df = read_table(spark, folder, name)
    size_bytes = Files(spark, folder).size(f"{name}.parquet")
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_WORTH_A_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _UNSPLIT_BYTES
        else df
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table's files in place, for jobs that do not depend on row order."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # Use a glob: unlike a plain path, the file source accepts it for both a directory and a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
