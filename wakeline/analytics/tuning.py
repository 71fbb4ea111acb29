"""Simulate streaming timeouts and watermark delays on historical data to measure each setting's data loss."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    unix_seconds,
)

from wakeline.functions.clock import DAY, HOUR, MINUTE, has_event_time, period_number
from wakeline.operators.assembly import (
    completed_messages,
    buffer_fragments,
    extract_raw_fragments,
)
from wakeline.operators.screening import screen
from wakeline.runtime import checkpoint, lookup_table

FRAGMENT_TIMEOUTS = (2, 10, 30, 120)
WATERMARK_DELAYS = (30, 10 * MINUTE, HOUR, 6 * HOUR, DAY)


def simulate_fragment_timeouts(
    raw: DataFrame, timeouts: Sequence[int] = FRAGMENT_TIMEOUTS
) -> DataFrame:
    """Count lost fragments and accepted and rejected messages per topic and reassembly timeout in seconds.

    A short timeout drops messages with delayed fragments. A long one keeps orphaned fragments buffered until
    they corrupt the next message with the same sequence id, so the best value is a trade-off.
    """
    fragments = checkpoint(extract_raw_fragments(raw))

    def assemble_with_timeout(timeout: int) -> DataFrame:
        return completed_messages(buffer_fragments(fragments, timeout)).withColumn(
            "limit_seconds", lit(timeout)
        )

    screened = screen(
        reduce(DataFrame.unionByName, map(assemble_with_timeout, timeouts))
    ).selectExpr(
        "topic",
        "limit_seconds",
        "size(lines) AS used",
        "drop_reason IS NULL AS accepted",
    )
    fragment_counts = (
        fragments.groupBy("topic")
        .count()
        .withColumn("limit_seconds", explode(lit(list(timeouts))))
    )
    return (
        fragment_counts.unionByName(screened, allowMissingColumns=True)
        .groupBy("topic", "limit_seconds")
        .agg(
            expr("sum(count) AS fragment_count"),
            expr("sum(count) - coalesce(sum(used), 0) AS lost_fragments"),
            expr("count_if(accepted) AS accepted_messages"),
            expr("count_if(NOT accepted) AS rejected_messages"),
        )
    )


def simulate_watermark_drops(
    records: DataFrame,
    delays: Sequence[int] = WATERMARK_DELAYS,
    batch_seconds: int = MINUTE,
) -> DataFrame:
    """Count the late records an event-time stream would drop, per topic and watermark delay in seconds.

    A batch's watermark is the maximum event time of the topic's earlier batches minus the delay. Those event
    times are capped at ingest time; otherwise one fast station clock would make all other records late.
    """
    ingest_seconds = unix_seconds("ingest_ts")
    events = records.filter(isnotnull("source_topic") & has_event_time())
    events = events.withColumn("batch", period_number(ingest_seconds, batch_seconds))
    earlier_batches = (
        Window.partitionBy("source_topic")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_event_times = (
        events.groupBy("source_topic", "batch")
        .agg(F.max(least("received_timestamp", ingest_seconds)).alias("newest"))
        .select(
            "source_topic",
            "batch",
            F.max("newest").over(earlier_batches).alias("frontier"),
        )
    )
    lateness = col("frontier") - col("received_timestamp")
    late_counts = (
        struct(
            lit(delay).alias("delay_seconds"),
            count_if(lateness > delay).alias("late_count"),
        )
        for delay in delays
    )
    return (
        events.join(lookup_table(max_event_times), ["source_topic", "batch"])
        .groupBy("source_topic")
        .agg(count("*").alias("record_count"), array(*late_counts).alias("losses"))
        .select("source_topic", inline("losses"), "record_count")
        .withColumn("late_share", col("late_count") / col("record_count"))
    )
