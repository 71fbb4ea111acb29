"""Keyed buffers that fill in arrival order: the core of fragment assembly.

Each row is appended to the buffer for its key, which is reset first if its idle timeout has elapsed. A buffer
completes once its row count reaches the new row's ``quota``.

Each row's outcome depends on all earlier rows with its key, and a hot key is never idle, so this can neither be
expressed as a window function nor split on session gaps. Rows are instead range-partitioned into equal-sized
partitions (slices), regardless of key boundaries. ``filling`` applies the rule within a partition, and ``seams``
finds the few buffers that cross partition boundaries. Only the rows of those buffers are shuffled again.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
)

from wakeline.functions.clock import MICROS_PER_SECOND
from wakeline.operators.buffers.filling import (
    SORT_COLUMNS,
    complete_buffers,
    unfinished_rows,
)
from wakeline.operators.buffers.seams import find_crossing_spans
from wakeline.runtime import checkpoint
from wakeline.schemas import get_column_types


@dataclass(frozen=True)
class BufferRule:
    """Buffering settings: a non-null grouping key, the row count that completes a buffer, and the idle timeout."""

    key: Column
    quota: Column
    limit_seconds: int


@dataclass(frozen=True)
class Buffers:
    """One row per ``complete`` buffer, with its ``rows`` in arrival order, and the ``unfinished`` rows.

    Unfinished rows are not aggregated, since a buffer that never completes can grow without bound. Each has its
    ``buffer`` id and ``last_ts``, the arrival time of that buffer's last row.
    """

    complete: DataFrame
    unfinished: DataFrame


def _range_partition(
    df: DataFrame, rule: BufferRule, num_partitions: int | None
) -> DataFrame:
    keyed = df.select(
        rule.key.cast("string").alias("key"),
        unix_micros("ingest_ts").alias("micros"),
        rule.quota.alias("quota"),
        "seq",
        struct("ingest_ts", "seq", *df.drop("ingest_ts", "seq").columns).alias("row"),
    )
    partitioned = (
        keyed.repartitionByRange(num_partitions, *SORT_COLUMNS)
        if num_partitions
        else keyed.repartitionByRange(*SORT_COLUMNS)
    )
    position_columns = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to ensure that every pass sees the same partitions.
    return checkpoint(
        partitioned.sortWithinPartitions(*SORT_COLUMNS)
        .withColumns(position_columns)
        .drop("seq")
    )


def fill_buffers(
    df: DataFrame, rule: BufferRule, num_partitions: int | None = None
) -> Buffers:
    """Group rows into buffers, reading ``df`` twice: to sample the range boundaries and to partition the rows.

    Spark chooses the number of partitions unless ``num_partitions`` is set.
    """
    timeout_micros = rule.limit_seconds * MICROS_PER_SECOND
    partitioned = _range_partition(df, rule, num_partitions)
    row_type = get_column_types(partitioned)["row"]
    local_rows = partitioned
    crossing_rows = None
    if spans := find_crossing_spans(partitioned, timeout_micros):
        # Each partition has at most two spans. Broadcasting them also preserves the order of its other rows.
        spans = broadcast(df.sparkSession.createDataFrame(spans))
        in_span = expr(
            "slice = span_slice AND place >= span_start AND place < span_end"
        )
        local_rows = partitioned.join(spans, in_span, "left_anti")
        crossing_rows = partitioned.join(spans, in_span)

    complete = local_rows.mapInArrow(
        partial(complete_buffers, limit=timeout_micros), f"rows array<{row_type}>"
    )
    unfinished = local_rows.mapInArrow(
        partial(unfinished_rows, limit=timeout_micros),
        f"row {row_type}, buffer long, last_micros long",
    )
    if crossing_rows is not None:
        merged_buffers = (
            crossing_rows.filter("complete")
            .groupBy("buffer")
            .agg(sort_array(collect_list("row")))
        )
        complete = complete.union(merged_buffers.drop("buffer"))
        unfinished = unfinished.union(
            crossing_rows.filter("NOT complete").select(unfinished.columns)
        )
    return Buffers(
        complete,
        unfinished.selectExpr(
            "row.*", "buffer", "timestamp_micros(last_micros) AS last_ts"
        ),
    )
