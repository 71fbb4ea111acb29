"""Streaming state tolerates bad timestamps and lagging topics, and is evicted on expiry. All lines are synthetic."""

import json

import pytest

from tests.plain.sentences import encode
from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_rows,
    assert_tuples,
    timestamp_at,
    column,
    make_df,
    with_arrival_metadata,
    rows_of,
)
from wakeline.functions.clock import DAY
from wakeline.operators import assembly, pairing
from wakeline.operators.code_lists import CodeLists
from wakeline.schemas import TABLES
from wakeline.sinks.append_table import AppendTable
from wakeline.sinks.hourly import HourlyTable
from wakeline.sources.commits import CommitFeed
from wakeline.streaming import gold, parser
from wakeline.streaming.runner import Schedule, run_batches

HALF_A, HALF_B = (
    f"{24:06b}00{VESSEL_MMSI:030b}{part:02b}".ljust(168, "0") for part in (0, 1)
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run each list of rows through a job as one micro-batch, in order, and return all input rows as a DataFrame."""

    def run(table_name, batches, job):
        feed = AppendTable(spark, f"{tmp_path}/feed", TABLES[table_name])
        feed.lists_files = True
        sequenced_rows = iter(
            with_arrival_metadata([row for rows in batches for row in rows])
        )
        for rows in batches:
            feed.append(
                make_df(spark, table_name, [next(sequenced_rows) for _ in rows])
            )
        run_batches(
            CommitFeed(feed, 1),
            job,
            f"{tmp_path}/checkpoint",
            Schedule(restart_attempts=0),
        )
        return feed.read()

    return run


@pytest.fixture
def remembered(spark, tmp_path):
    """Return a function that reads checkpointed state by name and batch ID."""
    return lambda state_name, batch_id: spark.read.parquet(
        f"{tmp_path}/checkpoint/carried/{state_name}/{batch_id}-*"
    )


def make_line(offset_seconds, raw_text, topic="coast"):
    return {
        "ingest_ts": timestamp_at(offset_seconds),
        "topic": topic,
        "raw_text": raw_text,
    }


def make_fragment(offset_seconds, fragment_number, sequence_id=0, topic="coast"):
    return make_line(
        offset_seconds,
        encode(HALF_A, per_line=14, sequence_id=sequence_id)[fragment_number - 1],
        topic,
    )


def make_type24_part(offset_seconds, part_number, mmsi=VESSEL_MMSI, topic="coast"):
    return {
        "ingest_ts": timestamp_at(offset_seconds),
        "mmsi": mmsi,
        "part_number": part_number,
        "source_topic": topic,
    }


@pytest.mark.parametrize(
    "start", [0, -2 * START_EPOCH_SECOND], ids=["now", "before 1970"]
)
def test_streaming_assembly_matches_batch_for_lagging_topic(
    spark, tmp_path, deliver, start
):
    batches = [
        [make_fragment(start + 1000, 1), make_fragment(start, 1, topic="orbit")],
        [make_fragment(start + 1001, 2)],
    ]
    batches += [
        [make_line(start + 1002, "noise")],
        [make_fragment(start + 1, 2, topic="orbit")],
    ]
    output = AppendTable(spark, f"{tmp_path}/messages", assembly.MESSAGE_FIELDS)
    raw_df = deliver(
        "raw_lines",
        batches,
        lambda batch: batch.append(output, parser.assemble_batch(batch)),
    )
    assert column(output.read(), "line_seqs") == [[1, 3], [4], [2, 5]]
    assert_rows(output.read(), rows_of(assembly.assemble(raw_df)))


@pytest.mark.parametrize(
    "start", [0, -2 * START_EPOCH_SECOND], ids=["now", "before 1970"]
)
def test_streaming_type24_pairing_matches_batch_for_lagging_topic(
    spark, tmp_path, deliver, start
):
    batches = [
        [make_type24_part(start + 1000, 0), make_type24_part(start, 0, 7, "orbit")],
        [make_type24_part(start + 1001, 1)],
    ]
    batches += [
        [make_type24_part(start + 1002, None)],
        [make_type24_part(start + 1, 1, 7, "orbit")],
    ]
    output = AppendTable(
        spark,
        f"{tmp_path}/paired",
        TABLES["ais_records"] | {"type24_joined": "boolean"},
    )
    records_df = deliver(
        "ais_records",
        batches,
        lambda batch: batch.append(output, parser.pair_batch(batch)),
    )
    assert column(output.read().filter("type24_joined"), "seq") == [3, 5]
    assert_rows(output.read(), rows_of(pairing.pair_type24_records(records_df)))


def test_future_dated_line_does_not_evict_parser_state(spark, tmp_path, deliver):
    batches = [
        [make_fragment(0, 1), make_line(0, *encode(HALF_B))],
        [make_fragment(DAY, 1, sequence_id=5)],
    ]
    batches += [
        [make_fragment(DAY, 1, sequence_id=6), make_line(1, "noise")],
        [make_fragment(2, 2)],
    ]
    table = HourlyTable(spark, f"{tmp_path}/records")
    deliver(
        "raw_lines",
        batches,
        parser.ParserJob(parser.ParserRules(CodeLists.standard(spark)), table),
    )
    assert_tuples(
        table.read().select("seq", "type24_joined"), [(2, False), (6, False), (6, True)]
    )


def test_parser_batch_checkpoints_twice_and_leaves_nothing_cached(
    spark, tmp_path, deliver, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    job = parser.ParserJob(
        parser.ParserRules(CodeLists.standard(spark)),
        HourlyTable(spark, f"{tmp_path}/records"),
    )
    spark.catalog.clearCache()
    deliver(
        "raw_lines",
        [[make_fragment(0, 1), make_fragment(1, 2), make_line(2, *encode(HALF_B))]],
        job,
    )
    assert len(checkpointed_dfs) == 2
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_expired_fragments_are_evicted_despite_stuck_timestamp(deliver, remembered):
    def make_noise_batch(offset_seconds):
        return [
            make_line(-START_EPOCH_SECOND, "noise"),
            make_line(offset_seconds, "noise"),
            make_line(offset_seconds, "noise"),
        ]

    deliver(
        "raw_lines",
        [
            [make_fragment(0, 1), make_fragment(100, 1, 5)],
            make_noise_batch(630),
            make_noise_batch(631),
        ],
        parser.assemble_batch,
    )
    assert column(remembered("fragments", 1), "overdue") == [True, False]
    assert column(remembered("fragments", 2), "seq") == [2]


def test_future_dated_report_does_not_evict_gold_job_state(
    spark, tmp_path, deliver, remembered
):
    def make_report_batch(offset_seconds, latitude, event_time=1000):
        report = {
            "messageId": 1,
            "mmsi": VESSEL_MMSI,
            "receivedTimestamp": event_time,
            "latitude": latitude,
            "longitude": 1,
        }
        return [{"ingest_ts": timestamp_at(offset_seconds), "body": json.dumps(report)}]

    table = gold.position_table(spark, f"{tmp_path}/gold")
    skipped_table = gold.skipped_records_table(spark, f"{tmp_path}/skipped")
    batches = [
        make_report_batch(0, 10),
        make_report_batch(DAY, 20, 2),
        make_report_batch(1, 11),
        make_report_batch(700, 30, 3),
        make_report_batch(701, 40, 4),
    ]
    deliver(
        "ingest_feed", batches, gold.PositionJob(table, skipped_table, threshold=0.2)
    )
    assert_tuples(
        table.read().select("updated_ts", "latitude").filter("latitude < 20"),
        [(timestamp_at(0), 10.0)],
    )
    assert column(remembered("reports", 4), "seq") == [2, 4, 5]


def test_future_dated_report_does_not_evict_deduplication_state(
    spark, tmp_path, deliver, remembered
):
    report_times = [(0, 1), (DAY, 2), (1, 1), (1200, 3), (1201, 4)]
    batches = [
        [
            {
                "ingest_ts": timestamp_at(offset_seconds),
                "mmsi": VESSEL_MMSI,
                "received_timestamp": event_time,
            }
        ]
        for offset_seconds, event_time in report_times
    ]
    output = AppendTable(spark, f"{tmp_path}/passed", TABLES["ais_records"])
    deliver("ais_records", batches, gold.DeduplicationJob(output))
    assert column(output.read(), "seq") == [1, 2, 4, 5]
    assert_tuples(
        remembered("reports", 4).select("received_timestamp"), [(2,), (3,), (4,)]
    )
