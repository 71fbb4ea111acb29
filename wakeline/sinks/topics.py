"""Directory and Kafka sinks for topic messages (``seq``, ``ingest_ts``, ``message_key``, ``body``)."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, to_json, unix_micros

from wakeline.operators.registry import VESSEL_DETAILS
from wakeline.runtime import checkpoint
from wakeline.schemas import TOPIC_MESSAGE, Columns
from wakeline.sinks.append_table import AppendTable

# Producer defaults for durable, ordered and batched sends; any of these can be overridden.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "lz4",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "262144",
}


class Topic(Protocol):
    """A sink for topic messages."""

    def append(self, rows: DataFrame, commit: str | None = None) -> None:
        """Write a commit's messages with at-least-once delivery."""

    def has_commit(self, commit: str) -> bool:
        """Return whether all messages in a commit are known to have been delivered."""


class FolderTopic(AppendTable):
    """A Parquet-backed topic with exactly-once writes, readable as a table or a stream."""

    lists_files = True

    def __init__(
        self, spark: SparkSession, path: str, extra_columns: Columns | None = None
    ) -> None:
        super().__init__(spark, path, TOPIC_MESSAGE | (extra_columns or {}))

    def append_missing(self, messages: DataFrame) -> None:
        """Append only messages that are not already stored, so batch jobs can be rerun safely."""
        self.recover()
        missing_df = checkpoint(
            messages.join(self.read(), ["seq", "ingest_ts"], "left_anti").hint(
                "rebalance"
            )
        )
        if not missing_df.isEmpty():
            self.append(missing_df)


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema. An optional ``route`` column sets each message's topic.

    The sink cannot set message timestamps, so the original line's arrival metadata is sent in headers. Any
    registry details are also sent in a header, as JSON, leaving the body unchanged.
    """
    headers = {"seq": col("seq"), "ingest_micros": unix_micros("ingest_ts")}
    if VESSEL_DETAILS.keys() <= set(messages.columns):
        headers["vessel"] = to_json(struct(*VESSEL_DETAILS))
    header_structs = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in headers.items()
    )
    topic = [col("route").alias("topic")] if "route" in messages.columns else []
    return messages.select(
        col("message_key").alias("key"),
        col("body").alias("value"),
        array(*header_structs).alias("headers"),
        *topic
    )


class KafkaTopic:
    """A Kafka sink that writes to topic ``name``, or to each message's route if unset. Replayed batches are resent."""

    def __init__(self, connection: Mapping[str, str], name: str | None = None) -> None:
        self.options = (
            PRODUCER_OPTIONS | dict(connection) | ({"topic": name} if name else {})
        )

    def append(self, rows: DataFrame, commit: str | None = None) -> None:
        """Send the messages. ``commit`` is ignored because Kafka does not track these commits."""
        to_kafka_rows(rows).write.format("kafka").options(**self.options).save()

    def has_commit(self, commit: str) -> bool:
        """Always return False, since Kafka does not track these commits."""
        return False
