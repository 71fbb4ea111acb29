"""Kafka source. Requires Spark's Kafka connector; security settings are passed through as ``kafka.*`` options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    shiftleft,
    timestamp_micros,
)

from wakeline.operators.registry import DETAIL_COLUMNS
from wakeline.schemas import to_ddl

MAX_ROWS_PER_BATCH = 20_000_000

_PARTITION_BITS = 14
_TOPIC_BITS = 6


def subscribe(
    spark: SparkSession, connection: Mapping[str, str], topics: Sequence[str]
) -> DataFrame:
    """Read ``topics`` as one stream, starting from the checkpointed offsets or else the earliest."""
    defaults = {
        "startingOffsets": "earliest",
        "includeHeaders": True,
        "maxOffsetsPerTrigger": MAX_ROWS_PER_BATCH,
    }
    return (
        spark.readStream.format("kafka")
        .options(**(defaults | dict(connection)), subscribe=",".join(topics))
        .load()
    )


def read_retained(
    spark: SparkSession, connection: Mapping[str, str], topics: Sequence[str]
) -> DataFrame:
    """Read all messages retained in ``topics`` as a batch DataFrame."""
    return (
        spark.read.format("kafka")
        .options(**connection, includeHeaders=True, subscribe=",".join(topics))
        .load()
    )


def _decode_utf8(binary: Column | str) -> Column:
    return make_valid_utf8(
        (col(binary) if isinstance(binary, str) else binary).cast("string")
    )


def _sequence_number(topics: Sequence[str]) -> Column:
    """Build a sequence number that is unique across ``topics`` and increases with the offset within each partition."""
    if len(topics) >= 2**_TOPIC_BITS:
        raise ValueError(f"one job reads fewer than {2**_TOPIC_BITS} topics")
    topic_index = array_position(lit(sorted(topics)), col("topic"))
    return shiftleft(
        shiftleft("offset", _TOPIC_BITS) + topic_index, _PARTITION_BITS
    ) + col("partition")


def as_raw_lines(kafka_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka rows to raw lines. Invalid UTF-8 bytes become replacement characters."""
    return kafka_df.select(
        _sequence_number(topics).alias("seq"),
        col("timestamp").alias("ingest_ts"),
        "topic",
        _decode_utf8("value").alias("raw_text"),
    )


def as_topic_messages(
    kafka_df: DataFrame, topics: Sequence[str], with_details: bool = False
) -> DataFrame:
    """Convert Kafka rows to topic messages, restoring the original arrival metadata from headers when present.

    For subject routes, ``with_details`` also adds the ``route`` and the vessel's registry details.
    """

    def get_header(name: str) -> Column:
        return _decode_utf8(
            get(F.filter("headers", lambda entry: entry["key"] == name), 0)["value"]
        )

    vessel = from_json(get_header("vessel"), to_ddl(DETAIL_COLUMNS))
    details = [
        *(vessel[name].alias(name) for name in DETAIL_COLUMNS),
        col("topic").alias("route"),
    ]
    return kafka_df.select(
        coalesce(get_header("seq").try_cast("bigint"), _sequence_number(topics)).alias(
            "seq"
        ),
        coalesce(
            timestamp_micros(get_header("ingest_micros").try_cast("bigint")),
            "timestamp",
        ).alias("ingest_ts"),
        _decode_utf8("key").alias("message_key"),
        _decode_utf8("value").alias("body"),
        *(details if with_details else []),
    )
