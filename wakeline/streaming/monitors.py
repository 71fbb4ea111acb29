"""Streaming feed metrics: dead-letter rates, throughput and heavy-hitter transmitters.

Each job aggregates its batch into counts, adds the stored counts for the affected keys and upserts the totals.
A late row therefore updates the period it belongs to, and a replayed batch is not double-counted.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.clock import HOUR, MINUTE, period_number, period_start
from wakeline.operators.assembly import FRAGMENT_TIMEOUT_SECONDS
from wakeline.operators.screening import DROP_REASONS, screen
from wakeline.runtime import checkpoint
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.streaming.parser import assemble_batch
from wakeline.streaming.runner import MicroBatch

log = logging.getLogger(__name__)

ALARM_PERCENT = 1
WINDOW_SECONDS = 300

# With k counters per topic, a count is underestimated by at most 1 / (k + 1) of the topic's row count.
COUNTERS = 800
HEAVY_HITTER_SHARE = 0.01


def _add_stored_counts(
    counts: DataFrame, stored_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the stored counts for matching keys to a batch's counts. All non-key columns are summed."""
    sums = (F.sum(name).alias(name) for name in counts.drop(*keys).columns)
    return (
        counts.unionByName(stored_counts.join(counts, keys, "left_semi"))
        .groupBy(*keys)
        .agg(*sums)
    )


class DeadLetterMonitor:
    """Counts messages and rejections per topic and hour from micro-batches of raw lines.

    Use the parser's fragment timeout and checksum setting so that both reject the same messages. Logs a warning
    when an hour updated by the batch has a dead-letter rate above ``alarm_percent``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alarm_percent: float = ALARM_PERCENT,
        fragment_timeout_seconds: int = FRAGMENT_TIMEOUT_SECONDS,
        verify_checksums: bool = True,
    ) -> None:
        keys = {"topic": "string", "hour_start": "timestamp"}
        self._table = KeyedTable(
            spark,
            path,
            keys | dict.fromkeys(["message_count", *DROP_REASONS], "bigint"),
            keys,
        )
        self._alarm_percent = alarm_percent
        self._fragment_limit_seconds = fragment_timeout_seconds
        self._verify_checksums = verify_checksums

    def __call__(self, batch: MicroBatch) -> None:
        screened = screen(
            assemble_batch(batch, self._fragment_limit_seconds), self._verify_checksums
        )
        by_hour = screened.groupBy(
            "topic", period_start("ingest_ts", HOUR).alias("hour_start")
        )
        rejection_counts = (
            count_if(col("drop_reason") == reason).alias(reason)
            for reason in DROP_REASONS
        )
        counts = checkpoint(
            by_hour.agg(count("*").alias("message_count"), *rejection_counts)
        )
        totals = checkpoint(
            _add_stored_counts(counts, self._table.read(), self._table.keys)
        )
        self._table.upsert(totals, batch.identity)
        if (
            worst_hour := self._with_rates(totals)
            .filter("alarm")
            .orderBy(desc("dead_letter_rate"))
            .first()
        ):
            percent = 100 * worst_hour.dead_letter_rate
            log.warning(
                "Dead letters on %s have reached %.1f %%, mostly %s.",
                worst_hour.topic,
                percent,
                worst_hour.top_reason,
            )

    def figures(self) -> DataFrame:
        """Return the hourly metrics collected so far, each with an ``alarm`` flag."""
        return self._with_rates(self._table.read())

    def _with_rates(self, counts: DataFrame) -> DataFrame:
        rejected_count = sum(map(col, DROP_REASONS))
        ranked_reasons = (
            struct((-col(name)).alias("rank"), lit(name).alias("name"))
            for name in DROP_REASONS
        )
        top_reason = least(*ranked_reasons)
        return counts.select(
            "topic",
            "hour_start",
            "message_count",
            rejected_count.alias("dead_letter_count"),
            (rejected_count / col("message_count")).alias("dead_letter_rate"),
            (100 * rejected_count > self._alarm_percent * col("message_count")).alias(
                "alarm"
            ),
            when(rejected_count > 0, top_reason["name"]).alias("top_reason"),
        )


class ThroughputMonitor:
    """Aggregates (``topic``, ``ingest_ts``, ``bytes``) micro-batches into five-minute windows sliding every minute.

    A window's peak rate is not additive across batches, since one second may span two batches. Counts are
    therefore stored per second, and the windows affected by a batch are recomputed from them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        count_columns = {"line_count": "bigint", "byte_count": "bigint"}
        per_second_keys = {"second": "bigint", "topic": "string"}
        window_keys = {"topic": "string", "window_start": "timestamp"}
        rate_columns = {"lines_per_second": "double", "peak_per_second": "bigint"}
        self._seconds = KeyedTable(
            spark,
            f"{path}/seconds",
            per_second_keys | count_columns,
            per_second_keys,
            second="second",
        )
        self.windows = KeyedTable(
            spark,
            f"{path}/windows",
            window_keys | count_columns | rate_columns,
            window_keys,
        )

    @staticmethod
    def line_sizes(raw_lines: DataFrame) -> DataFrame:
        """Select the columns the monitor needs from raw lines, including each line's size in bytes."""
        return raw_lines.selectExpr(
            "seq", "ingest_ts", "topic", "coalesce(octet_length(raw_text), 0) AS bytes"
        )

    def __call__(self, batch: MicroBatch) -> None:
        by_second = batch.rows.groupBy(
            unix_seconds("ingest_ts").alias("second"), "topic"
        )
        counts = checkpoint(
            by_second.agg(
                count("*").alias("line_count"), F.sum("bytes").alias("byte_count")
            )
        )
        minute_start = period_number(col("second"), MINUTE) * MINUTE
        first_start, last_start = counts.agg(
            F.min(minute_start) - (WINDOW_SECONDS - MINUTE), F.max(minute_start)
        ).first()
        if last_start is None:
            return
        affected_range = first_start, last_start + WINDOW_SECONDS
        stored_counts = self._seconds.read_period(*affected_range)
        self._seconds.upsert(
            _add_stored_counts(counts, stored_counts, self._seconds.keys),
            batch.identity,
        )
        updated_windows = (
            self._seconds.read_period(*affected_range)
            .withColumn(
                "start",
                explode(
                    sequence(
                        minute_start - (WINDOW_SECONDS - MINUTE),
                        minute_start,
                        lit(MINUTE),
                    )
                ),
            )
            .filter(col("start").between(first_start, last_start))
            .groupBy("topic", timestamp_seconds("start").alias("window_start"))
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("byte_count").alias("byte_count"),
                (F.sum("line_count") / WINDOW_SECONDS).alias("lines_per_second"),
                F.max("line_count").alias("peak_per_second"),
            )
        )
        self.windows.upsert(updated_windows, batch.identity)


class FloodMonitor:
    """Detects transmitters that flood a topic (heavy hitters) from micro-batches of records.

    The state is a Misra-Gries summary of k counters per topic, merged with each batch as in "Mergeable Summaries"
    (Agarwal et al., 2012): sum the counts, then subtract the (k + 1)-th largest count from all the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, counters: int = COUNTERS
    ) -> None:
        summary_type = "array<struct<mmsi: bigint, count: bigint>>"
        columns = {
            "source_topic": "string",
            "topic_count": "bigint",
            "counters": summary_type,
        }
        self.summaries = KeyedTable(spark, path, columns, ["source_topic"])
        self._counters = counters

    def __call__(self, batch: MicroBatch) -> None:
        stored_summaries = self.summaries.read()
        counts = checkpoint(
            batch.rows.dropna(subset=["source_topic", "mmsi"])
            .groupBy("source_topic", "mmsi")
            .count()
        )
        totals = (
            counts.selectExpr("source_topic", "count AS topic_count")
            .unionByName(stored_summaries.drop("counters"))
            .groupBy("source_topic")
            .agg(F.sum("topic_count").alias("topic_count"))
        )
        topic_window = Window.partitionBy("source_topic")
        decrement = F.max(
            when(col("place") > self._counters, col("count")).otherwise(0)
        ).over(topic_window)
        counters = (
            counts.unionByName(
                stored_summaries.select("source_topic", inline("counters"))
            )
            .groupBy("source_topic", "mmsi")
            .agg(F.sum("count").alias("count"))
            .withColumn(
                "place", row_number().over(topic_window.orderBy(desc("count"), "mmsi"))
            )
            .filter(col("place") <= self._counters + 1)
            .withColumn("count", col("count") - decrement)
            .filter("count > 0")
            .groupBy("source_topic")
            .agg(collect_list(struct("mmsi", "count")).alias("counters"))
        )
        self.summaries.upsert(
            totals.join(counters, "source_topic", "left"), batch.identity
        )

    def heavy_transmitters(self, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
        """Return all transmitters that account for more than ``min_share`` of their topic's records.

        The result may include false positives that are below the threshold but within the summary's error bound.
        """
        return (
            self.summaries.read()
            .select("source_topic", inline("counters"), "topic_count")
            .filter(
                col("count")
                >= (min_share - 1 / (self._counters + 1)) * col("topic_count")
            )
            .withColumnRenamed("count", "estimated_count")
        )
