"""Replay a stored log as a stream, in arrival order, over multiple micro-batches."""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from wakeline.files import Files
from wakeline.runtime import get_shared_folder, compute_task_count
from wakeline.schemas import Columns, get_column_types, to_ddl

MIN_BATCHES = 3
MAX_ROWS_PER_BATCH = 500_000_000

_ROWS_PER_FILE = (5_000, 2_000_000)


@dataclass(frozen=True)
class FileFeed:
    """A streaming source for Parquet files or directories matching ``pattern``, read oldest first."""

    pattern: str
    columns: Columns
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the feed as a streaming DataFrame. Files are never skipped because of their age."""
        reader = spark.readStream.schema(to_ddl(self.columns)).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.pattern)


def stage_batches(
    log: DataFrame,
    folder: str,
    min_batches: int = MIN_BATCHES,
    cut: datetime | None = None,
) -> FileFeed:
    """Write ``log`` to ``batch=N`` partitions in a new ``folder``, range-partitioned by (``ingest_ts``, ``seq``).

    No batch spans the ``cut`` timestamp.
    """
    spark = log.sparkSession
    ingest_ts = col("ingest_ts")
    splits = (
        [log.filter(ingest_ts < lit(cut)), log.filter(ingest_ts >= lit(cut))]
        if cut
        else [log]
    )
    row_counts = [split_df.count() for split_df in splits]
    target_batches = max(min_batches, math.ceil(sum(row_counts) / MAX_ROWS_PER_BATCH))
    batch_counts = [
        math.ceil(target_batches * num_rows / max(sum(row_counts), 1))
        for num_rows in row_counts
    ]
    min_batch_rows = min(
        (
            math.ceil(num_rows / num_batches)
            for num_rows, num_batches in zip(row_counts, batch_counts)
            if num_batches
        ),
        default=0,
    )
    files_per_batch = compute_task_count(spark, min_batch_rows, *_ROWS_PER_FILE)
    for split_df, num_batches, first_batch in zip(
        splits, batch_counts, accumulate(batch_counts, initial=0)
    ):
        partitioned_df = split_df.repartitionByRange(
            max(num_batches * files_per_batch, 1), "ingest_ts", "seq"
        )
        batched_df = partitioned_df.withColumn(
            "batch", first_batch + floor(spark_partition_id() / files_per_batch)
        )
        batched_df.write.option("maxRecordsPerFile", 0).partitionBy("batch").parquet(
            folder, mode="append"
        )
    _set_mtimes_in_batch_order(Files(spark, folder), max(sum(batch_counts), 1))
    return FileFeed(f"{folder}/batch=*", get_column_types(log), files_per_batch)


def replay(log: DataFrame, folder: str, min_batches: int = MIN_BATCHES) -> DataFrame:
    """Stage ``log`` in a new ``folder`` and return a stream of all its rows."""
    return stage_batches(log, folder, min_batches).stream(log.sparkSession)


@contextmanager
def staged(log: DataFrame, cut: datetime | None = None) -> Iterator[FileFeed]:
    """Stage a temporary copy of ``log`` in the shared directory and remove it on exit."""
    scratch = Files(log.sparkSession, get_shared_folder(log.sparkSession))
    folder = scratch.scratch_name("wakeline/feed-")
    try:
        yield stage_batches(log, scratch.url(folder), cut=cut)
    finally:
        scratch.discard(folder)


def _set_mtimes_in_batch_order(files: Files, num_batches: int) -> None:
    """Give each batch's files a later modification time than the previous batch, since Spark's file source sorts by it."""
    mtime_ms = (int(time.time()) - num_batches) * 1000
    for batch in range(num_batches):
        mtime_ms += 1000
        folder = f"batch={batch}"
        files.make_folder(folder)
        names = files.names(folder)
        for name in names:
            files.set_modified(f"{folder}/{name}", mtime_ms)
        if names and files.modified(f"{folder}/{names[0]}") != mtime_ms:
            # Object stores set their own modification times, at one-second resolution, and update them on rename.
            time.sleep(1)
            for name in names:
                files.move(f"{folder}/{name}", f"{folder}/dated-{name}")
