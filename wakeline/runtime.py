"""SparkSession setup and execution tuning helpers shared by the jobs."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    lit,
    octet_length,
    struct,
    to_json,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds for wide records. With
# this limit Spark splits such code into small methods instead, which then run several times faster.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")

# Without this, a cached result keeps all its shuffle partitions, however small they are.
_ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_LOCAL_MODE_CONF = {
    # Without Hadoop's native library, the default manager spawns several processes per streaming log entry.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # One JVM runs all tasks, so prefer GC throughput over short pauses and reserve memory for generated classes.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
}


def _is_local(master: str | None) -> bool:
    return (master or "").partition("[")[0] == "local"


def build_session(
    name: str, master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. ``master`` defaults to the ``spark-submit`` value."""
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # With isolation on, each stream gets its own class loader and Python workers and recompiles generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if _is_local(master):
        default_conf |= _LOCAL_MODE_CONF
    builder = (
        SparkSession.builder.appName(name)
        .config(*_HUGE_METHOD_LIMIT_CONF)
        .config(map=default_conf | (extra_conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/wakeline/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap generated method size to allow JIT compilation, for sessions not from ``build_session``."""
    return _override_conf(spark, *_HUGE_METHOD_LIMIT_CONF)


def limit_plan_string_length(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily truncate plan strings, which Spark renders for its listeners at every stage of every action."""
    return _override_conf(spark, "spark.sql.maxPlanStringLength", "2000")


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow tiny shuffle partitions so small writes to many folders, dominated by per-file cost, use all cores."""
    return _override_conf(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def enable_adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Re-enable adaptive query execution (AQE) within a micro-batch; Spark disables it for stateful streams."""
    return _override_conf(spark, "spark.sql.adaptive.enabled", "true")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    with limit_codegen_method_size(rows.sparkSession):
        return rows.checkpoint()


def cache(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` uncompressed, since they are read only a few times and soon unpersisted."""
    with_conf = partial(_override_conf, rows.sparkSession)
    with with_conf("spark.sql.inMemoryColumnarStorage.compressed", "false"), with_conf(
        _ADAPTIVE_CACHE_KEY, "true"
    ):
        return rows.persist()


def lookup_table(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint the small side of a join and broadcast it if its estimated size is at most ``limit_bytes``.

    Larger inputs fall back to a shuffle join, where AQE handles skewed keys on the other side. This is
    unnecessary for stored tables, whose size Spark estimates from their files.
    """
    checkpointed_df = checkpoint(rows)
    size_bytes = (
        checkpointed_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return broadcast(checkpointed_df) if size_bytes <= limit_bytes else checkpointed_df


def rebalance_small_output(rows: DataFrame) -> DataFrame:
    """Rebalance a typically small output into one partition to write a single file; AQE splits it if it is large."""
    return (
        rows.withColumn("everything", lit(0))
        .hint("rebalance", "everything")
        .drop("everything")
    )


def compute_task_count(
    spark: SparkSession, rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return a task count for ``rows`` that targets the default parallelism, within the rows-per-task bounds."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(rows / max_rows_per_task))


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once even if later filters use it.

    Predicate pushdown would inline the expression into each such filter; wrapping it in a generator prevents that.
    """
    return rows.withColumn(name, explode(array(value)))
