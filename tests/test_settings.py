"""Tests for settings, shared folder configuration, and row serialization to and from Kafka and archives."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, now

from tests.support import (
    assert_rows,
    timestamp_at,
    make_df,
    with_arrival_metadata,
    rows_of,
)
from wakeline.runtime import get_shared_folder
from wakeline.settings import Settings
from wakeline.sinks.topics import KafkaTopic, to_kafka_rows
from wakeline.sources import kafka
from wakeline.sources.archive import read_archive, write_archive
from wakeline.streaming.runner import Schedule

KAFKA_SOURCE_SCHEMA = {
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp",
    "value": "binary",
}


def test_blank_env_vars_fall_back_to_defaults():
    settings = Settings.from_environment(
        {"WAKELINE_SOURCE_TOPICS": " ", "WAKELINE_OUTPUT_FOLDER": "out"}
    )
    assert settings.source_topics == ("ais-terrestrial", "ais-satellite", "ais-roaming")
    assert (
        settings.fragment_limit_seconds,
        settings.pair_limit_seconds,
        settings.message_outputs,
    ) == (30, 300, True)
    assert settings.schedule == Schedule(
        interval_seconds=60, restart_attempts=3, restart_delay_seconds=10
    )
    assert settings.checkpoint("parse") == "out/checkpoints/parse"


def test_kafka_options_pass_through():
    env = {
        "WAKELINE_KAFKA_BROKERS": "broker.example:9092",
        "WAKELINE_KAFKA_OPTIONS": '{"kafka.acks": "1"}',
    }
    topic = KafkaTopic(Settings.from_environment(env).kafka, "records")
    assert (
        topic.options.items()
        >= {"kafka.bootstrap.servers": "broker.example:9092", "kafka.acks": "1"}.items()
    )


@pytest.mark.parametrize(
    "variable",
    ["WAKELINE_DRAIN", "WAKELINE_RESTART_ATTEMPTS", "WAKELINE_KAFKA_OPTIONS"],
)
def test_invalid_value_error_includes_env_var_name(variable):
    with pytest.raises(ValueError, match=variable):
        Settings.from_environment({variable: "perhaps"})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_kafka_lines_have_unique_seq_and_valid_utf8(spark):
    positions = [
        (topic, partition, offset)
        for topic in "ab"
        for partition in (0, 1)
        for offset in (0, 1, 10**12)
    ]
    rows = [
        dict(zip(KAFKA_SOURCE_SCHEMA, (*position, timestamp_at(0), b"!AI\xff")))
        for position in positions
    ]
    lines = rows_of(
        kafka.as_raw_lines(make_df(spark, KAFKA_SOURCE_SCHEMA, rows), ["b", "a"])
    )
    assert len({line["seq"] for line in lines}) == len(positions)
    assert {line["raw_text"] for line in lines} == {"!AI�"}


def test_kafka_round_trip_preserves_arrival_metadata(spark):
    messages = with_arrival_metadata(
        [
            {"message_key": "7", "body": "{}"},
            {"ingest_ts": timestamp_at(0.000001), "body": "é"},
        ]
    )
    broker_columns = {
        "topic": lit("a"),
        "partition": lit(0),
        "offset": expr("5L"),
        "timestamp": now(),
    }
    kafka_df = to_kafka_rows(make_df(spark, "ingest_feed", messages)).withColumns(
        broker_columns
    )
    assert_rows(kafka.as_topic_messages(kafka_df, ["a"]), messages)


def test_archive_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", '\0\r\n \\"🚢']
    lines = [
        {"topic": topic, "raw_text": text}
        for topic in ("007", "", "a/b=c")
        for text in texts
    ]
    rows = with_arrival_metadata(
        [line | {"ingest_ts": timestamp_at(0.000001)} for line in lines]
    )
    write_archive(make_df(spark, "raw_lines", rows), str(tmp_path))
    assert_rows(read_archive(spark, str(tmp_path)), rows)
