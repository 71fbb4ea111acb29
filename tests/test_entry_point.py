"""Test running jobs and queries by name through the command-line entry points."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.plain.sentences import encode
from tests.support import (
    VESSEL_MMSI,
    assert_rows,
    column,
    make_df,
    instant,
    with_arrival_metadata,
    rows_of,
)
from wakeline import jobs
from wakeline.operators.json_records import to_messages, with_camel_case_names
from wakeline.operators.registry import DETAIL_COLUMNS
from wakeline.operators.routing import POSITION_SUBJECTS
from wakeline.plans import catalog, vessels_sql
from wakeline.schemas import EXTRA_FIELDS, STORED_RECORD, TOPIC_MESSAGE
from wakeline.sinks.hourly import HourlyTable
from wakeline.sinks.topics import FolderTopic, to_kafka_rows
from wakeline.sources import kafka
from wakeline.sources.archive import write_archive
from wakeline.streaming.fleet import DarkGapJob, state_table
from wakeline.streaming.gold import position_table, static_table
from wakeline.streaming.lag import lag_table
from wakeline.streaming.monitors import (
    DeadLetterMonitor,
    FloodMonitor,
    ThroughputMonitor,
)
from wakeline.streaming.router import RouteFolders


@pytest.fixture
def run(spark, tmp_path):
    environment = {
        "WAKELINE_OUTPUT_FOLDER": str(tmp_path),
        "WAKELINE_INPUT_FOLDER": f"{tmp_path}/raw",
        "WAKELINE_REGISTRY": f"{tmp_path}/registry",
        "WAKELINE_DRAIN": "true",
        "WAKELINE_RESTART_ATTEMPTS": "0",
    }
    return lambda job, **overrides: jobs.main([job], environment | overrides, spark)


def test_maintenance_jobs_are_idempotent_and_do_not_reinsert_archived_records(
    spark, tmp_path, run
):
    # Synthetic lines: one valid, one with an unterminated tag block that only replay repairs, and one unparseable.
    (sentence,) = encode(f"{1:06b}00{VESSEL_MMSI:030b}".ljust(168, "0"))
    lines = [f"\\c:60\\{sentence}", f"\\c:61*5A{sentence}", "noise"]
    raw_rows = with_arrival_metadata(
        [
            {"topic": topic, "raw_text": text}
            for topic in ("ais-satellite", "unwanted")
            for text in lines
        ]
    )
    write_archive(make_df(spark, "raw_lines", raw_rows), f"{tmp_path}/raw")
    live_table = HourlyTable(spark, f"{tmp_path}/records")
    restate_range = {
        "WAKELINE_RESTATE_FROM": "2026-01-01",
        "WAKELINE_RESTATE_UNTIL": "2026-01-01T01:00:02+01:00",
    }
    steps = [
        ("backfill", [1]),
        ("replay", [1, 2]),
        ("restate", [1, 2]),
        ("compact", [1, 2]),
        ("archive", []),
    ]
    for job, expected_seqs in [
        *[step for step in steps for _ in range(2)],
        ("backfill", []),
        ("replay", []),
    ]:
        run(job, **restate_range)
        assert column(live_table.read(), "seq") == expected_seqs

    archive_table = HourlyTable(spark, f"{tmp_path}/archived_records")
    assert archive_table.data_files().count() == 1
    assert column(with_camel_case_names(archive_table.read()), "receivedTimestamp") == [
        60,
        61,
    ]
    assert column(with_camel_case_names(archive_table.read()), "serialNumber") == [
        None,
        None,
    ]
    assert column(FolderTopic(spark, f"{tmp_path}/ais.parse.dlq").read(), "seq") == [
        2,
        3,
    ]
    assert column(FolderTopic(spark, f"{tmp_path}/still_dead").read(), "seq") == [3]


def test_replay_deduplicates_kafka_dead_letters(spark, tmp_path, run, monkeypatch):
    # A synthetic dead letter, delivered twice by a stubbed Kafka source.
    dead_letter = {
        "topic": "coast",
        "lines": encode(f"{1:06b}00{VESSEL_MMSI:030b}".ljust(168, "0")),
    }
    produced_df = to_kafka_rows(
        make_df(
            spark,
            "ingest_feed",
            with_arrival_metadata([{"body": json.dumps(dead_letter)}]) * 2,
        )
    )
    consumed_df = produced_df.selectExpr(
        "*",
        "'ais.parse.dlq' AS topic",
        "0 AS partition",
        "0L AS offset",
        "now() AS timestamp",
    )
    monkeypatch.setattr(kafka, "read_retained", lambda *_: consumed_df)
    run("replay", WAKELINE_KAFKA_BROKERS="broker.invalid:9092")
    assert column(HourlyTable(spark, f"{tmp_path}/records").read(), "mmsi") == [
        VESSEL_MMSI
    ]


def test_static_reports_are_enriched_routed_and_upserted(spark, tmp_path, run):
    report = {"message_id": 5, "mmsi": VESSEL_MMSI, "received_timestamp": 60}
    rows = with_arrival_metadata(
        [report | {"vessel_name": name} for name in ("OLD", "NEW")]
    )
    records_df = make_df(spark, STORED_RECORD | EXTRA_FIELDS, rows)
    FolderTopic(spark, f"{tmp_path}/ais.ingest").append(to_messages(records_df))
    make_df(
        spark, "vessel_registry", [{"entry_id": 9, "mmsi": VESSEL_MMSI}]
    ).write.parquet(f"{tmp_path}/registry")
    for job in ("enrich", "route", "upsert_static", "compact_gold") * 2:
        run(job)
    enriched = rows_of(
        RouteFolders(spark, f"{tmp_path}/subjects", with_details=True).read()
    )
    assert [(row["route"], row["entry_id"]) for row in enriched] == [
        ("ais.voyage", 9)
    ] * 2
    assert column(
        static_table(spark, f"{tmp_path}/gold_static").read(), "vessel_name"
    ) == ["NEW"]
    assert column(spark.newSession().table("wakeline_gold_static"), "vessel_name") == [
        "NEW"
    ]
    run("expire_gold", WAKELINE_GOLD_TOTAL_DAYS="100000")
    assert spark.table("wakeline_gold_static").isEmpty()
    assert column(
        static_table(spark, f"{tmp_path}/archived_gold_static").read(), "vessel_name"
    ) == ["NEW"]


def test_downstream_jobs_process_parser_commits_incrementally_and_measure_lag(
    spark, tmp_path, run
):
    # Synthetic lines: the same report with two different receive timestamps.
    (sentence,) = encode(f"{1:06b}00{VESSEL_MMSI:030b}".ljust(168, "0"))
    for line in with_arrival_metadata(
        [
            {"topic": "ais-roaming", "raw_text": f"\\c:{second}\\{sentence}"}
            for second in (60, 61)
        ]
    ):
        make_df(spark, "raw_lines", [line]).coalesce(1).write.parquet(
            f"{tmp_path}/raw", mode="append"
        )
    batch_limits = {"WAKELINE_FILES_PER_BATCH": "1", "WAKELINE_COMMITS_PER_BATCH": "1"}
    for job in ("parse", "route", "upsert_positions", "watch_lag", "watch_lag"):
        run(
            job,
            WAKELINE_STAMP_PROCESSING_TIME="true",
            WAKELINE_MMSI_GROUPS="3",
            **batch_limits,
        )
    table = position_table(spark, f"{tmp_path}/gold_positions")
    assert [
        [row["event_ts"] for row in rows_of(table.changes(version))]
        for version in (0, 1)
    ] == [[instant(60)], [instant(61)]]
    assert (table.version().number, table.version().mmsi_groups) == (1, 3)
    lags_df = lag_table(spark, f"{tmp_path}/lags").read()
    assert {row["stage"]: row["measured_count"] for row in rows_of(lags_df)} == {
        "parse": 2,
        "deliver": 2,
        "total": 2,
    }


def test_kafka_round_trip_preserves_registry_details(spark):
    details = {
        "entry_id": 9,
        "registry_name": "GULL",
        "route": "ais.pos.class-a",
        "body": "{}",
    }
    rows = with_arrival_metadata([details, {"route": "ais.pos.class-b"}])
    produced_df = to_kafka_rows(
        make_df(spark, TOPIC_MESSAGE | DETAIL_COLUMNS | {"route": "string"}, rows)
    )
    consumed_df = produced_df.selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert_rows(
        kafka.as_topic_messages(consumed_df, POSITION_SUBJECTS, with_details=True), rows
    )


def test_streaming_jobs_build_live_views_from_json_topic(spark, tmp_path, run):
    report = {
        "message_id": 1,
        "mmsi": VESSEL_MMSI,
        "latitude": 1.0,
        "longitude": 2.0,
        "source_topic": "coast",
    }
    rows = with_arrival_metadata(
        [report | {"received_timestamp": second} for second in (60, 60, 9000)]
    )
    FolderTopic(spark, f"{tmp_path}/ais.ingest").append(
        to_messages(make_df(spark, STORED_RECORD | EXTRA_FIELDS, rows))
    )
    for job in ("filter_repeats", "track_fleet", "watch_silences", "watch_floods"):
        run(job)
    assert column(spark.read.parquet(f"{tmp_path}/unique_reports"), "seq") == [1, 3]
    (state,) = rows_of(state_table(spark, f"{tmp_path}/vessel_states").read())
    (gap,) = rows_of(DarkGapJob(spark, f"{tmp_path}/dark_gaps").gaps())
    (heavy_hitter,) = rows_of(
        FloodMonitor(spark, f"{tmp_path}/floods").heavy_transmitters()
    )
    assert (state["event_ts"], gap["gap_seconds"], heavy_hitter["estimated_count"]) == (
        instant(9000),
        8940,
        3,
    )


def test_raw_feed_monitors_use_parser_settings(spark, tmp_path, run, caplog):
    # Synthetic lines: one missing its checksum and one unparseable.
    (sentence,) = encode(f"{1:06b}00{VESSEL_MMSI:030b}".ljust(168, "0"))
    raw_rows = with_arrival_metadata(
        [
            {"topic": "ais-roaming", "raw_text": text}
            for text in (sentence[:-3], "noise")
        ]
    )
    make_df(spark, "raw_lines", raw_rows).write.parquet(f"{tmp_path}/raw")
    run("watch_throughput")
    run(
        "watch_rejections",
        WAKELINE_VERIFY_CHECKSUMS="false",
        WAKELINE_ALARM_PERCENT="49.5",
    )
    windows_df = ThroughputMonitor(spark, f"{tmp_path}/throughput").windows.read()
    assert_rows(windows_df.select("line_count"), [{"line_count": 2}] * 5)
    assert "ais-roaming have reached 50.0 %, mostly MALFORMED" in caplog.text
    (hourly_metrics,) = rows_of(
        DeadLetterMonitor(spark, f"{tmp_path}/rejections", alarm_percent=50).figures()
    )
    assert (hourly_metrics["dead_letter_count"], hourly_metrics["alarm"]) == (1, False)


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path, folder, sql):
    argv = ["imo_checksum_audit", folder, "--output", f"{tmp_path}/audit"]
    catalog.main(argv, spark)
    assert_rows(spark.read.parquet(f"{tmp_path}/audit"), sql(vessels_sql.IMO_AUDIT))
    with pytest.raises(AnalysisException, match="already exists"):
        catalog.main(argv, spark)


@pytest.mark.parametrize(
    ("main", "names"), [(catalog.main, catalog.QUERIES), (jobs.main, jobs.JOBS)]
)
def test_help_describes_every_query_and_job(capsys, main, names):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_missing_setting_error_includes_variable_name(spark):
    with pytest.raises(ValueError, match="WAKELINE_OUTPUT_FOLDER must be set"):
        jobs.main(["compact"], {}, spark)
