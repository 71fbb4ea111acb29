"""Jobs read their input once and do not recompute output that is already written. All lines are synthetic."""

import pytest
from pyspark.sql.functions import udf

from tests.plain.sentences import encode
from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_tuples,
    timestamp_at,
    column,
    make_df,
    with_arrival_metadata,
)
from wakeline.operators.code_lists import CodeLists
from wakeline.schemas import ARRIVAL, RAW_LINE
from wakeline.sinks.hourly import HourlyTable
from wakeline.sinks.topics import FolderTopic, KafkaTopic
from wakeline.sources.replay import FileFeed
from wakeline.streaming import parser
from wakeline.streaming.runner import MicroBatch, Schedule, run_batches

RECORD_SCHEMA = ARRIVAL | {
    "received_timestamp": "bigint",
    "type24_joined": "boolean",
    "mmsi": "bigint",
}

HALF_A, HALF_B = (
    f"{24:06b}00{VESSEL_MMSI:030b}{part:02b}".ljust(168, "0") for part in (0, 1)
)
TEXTS = [*encode(HALF_A, per_line=14), "noise", None, " ", *encode(HALF_B)]
LINES = with_arrival_metadata([{"topic": "coast", "raw_text": text} for text in TEXTS])
STORED_KEYS = [(2, False), (6, False), (6, True)]


@pytest.fixture
def rules(spark):
    return parser.ParserRules(CodeLists.standard(spark))


@pytest.fixture
def deliver(spark, tmp_path):
    """Append lines to the feed and run them through a handler as one micro-batch, retrying once on failure."""

    def run(lines, handler):
        make_df(spark, RAW_LINE, lines).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        schedule = Schedule(restart_attempts=1, restart_delay_seconds=0)
        run_batches(
            FileFeed(f"{tmp_path}/feed", RAW_LINE).stream(spark),
            handler,
            f"{tmp_path}/checkpoint",
            schedule,
        )

    return run


def make_fail_once_handler(job):
    """Return a handler that fails once after writing the job's first batch, and the lines-read count per attempt."""
    read_counts = []

    def handle_batch(batch):
        batch.rows, eval_counter = with_evaluation_counter(batch.rows, "seq")
        job(batch)
        batch.finish()
        read_counts.append(eval_counter.value)
        if len(read_counts) == 1:
            raise RuntimeError("deliberate")

    return handle_batch, read_counts


def with_evaluation_counter(df, column_name):
    """Wrap a bigint column in a UDF that counts evaluations, and return the DataFrame and its accumulator."""
    eval_counter = df.sparkSession.sparkContext.accumulator(0)

    @udf("bigint")
    def count_evaluation(value):
        eval_counter.add(1)
        return value

    return (
        df.withColumn(column_name, count_evaluation.asNondeterministic()(column_name)),
        eval_counter,
    )


def records(spark, keys):
    common_fields = {
        "ingest_ts": timestamp_at(0),
        "received_timestamp": START_EPOCH_SECOND,
        "mmsi": VESSEL_MMSI,
    }
    return make_df(
        spark,
        RECORD_SCHEMA,
        [common_fields | {"seq": seq, "type24_joined": joined} for seq, joined in keys],
    )


def test_backfill_reads_each_line_once_and_leaves_nothing_cached(
    spark, tmp_path, rules
):
    table = HourlyTable(spark, f"{tmp_path}/records")
    dead_letter_topic = FolderTopic(spark, f"{tmp_path}/letters")
    raw_df, eval_counter = with_evaluation_counter(
        make_df(spark, RAW_LINE, LINES), "seq"
    )
    spark.catalog.clearCache()
    parser.backfill(raw_df, rules, table, dead_letter_topic)
    assert_tuples(table.read().select("seq", "type24_joined"), STORED_KEYS)
    assert column(dead_letter_topic.read(), "seq") == [3]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert eval_counter.value == len(LINES)


def test_append_missing_detects_existing_records_by_key_only(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append(records(spark, STORED_KEYS))
    replayed_df, eval_counter = with_evaluation_counter(
        records(spark, STORED_KEYS), "mmsi"
    )
    table.append_missing(replayed_df)
    assert_tuples(table.read().select("seq", "type24_joined"), STORED_KEYS)
    assert eval_counter.value == 0


@pytest.mark.parametrize(
    "offered, added",
    [
        pytest.param([], [], id="no records"),
        pytest.param([(1, False), (1, False)], [], id="a stored key twice"),
        pytest.param(
            [(2, False), (2, False)], [(2, False), (2, False)], id="a new key twice"
        ),
        pytest.param(
            [(1, False), (1, True), (1, True)],
            [(1, True), (1, True)],
            id="stored and new keys",
        ),
        pytest.param(
            [(1, False), (None, False), (3, None)],
            [(None, False), (3, None)],
            id="keys with nulls",
        ),
    ],
)
def test_append_missing_preserves_duplicates_among_new_records(
    spark, tmp_path, offered, added
):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    existing_keys = [(1, False), (None, False), (3, None)]
    table.append(records(spark, existing_keys))
    table.append_missing(records(spark, offered))
    assert_tuples(table.read().select("seq", "type24_joined"), existing_keys + added)


def test_replay_of_fully_written_batch_does_not_reread_input(
    spark, tmp_path, rules, deliver
):
    table = HourlyTable(spark, f"{tmp_path}/records")
    dead_letter_topic = FolderTopic(spark, f"{tmp_path}/letters")
    job = parser.ParserJob(rules, table, dead_letter_output=dead_letter_topic)
    handler, read_counts = make_fail_once_handler(job)
    first_fragment, last_fragment, noise_line, *other_lines = LINES
    deliver([first_fragment, noise_line, noise_line, *other_lines], handler)
    deliver([last_fragment | {"seq": 7, "ingest_ts": timestamp_at(7)}], job)
    assert_tuples(
        table.read().select("seq", "type24_joined"), [(6, False), (7, False), (7, True)]
    )
    assert column(dead_letter_topic.read(), "seq") == [3, 3]
    assert read_counts == [6, 0]


@pytest.mark.parametrize("lost", ["records", "letters", "fragments", "halves"])
def test_replayed_batch_writes_missing_output_and_state(
    spark, tmp_path, rules, deliver, monkeypatch, lost
):
    table = HourlyTable(spark, f"{tmp_path}/records")
    dead_letter_topic = FolderTopic(spark, f"{tmp_path}/letters")
    handler, attempts = make_fail_once_handler(
        parser.ParserJob(rules, table, dead_letter_output=dead_letter_topic)
    )
    method_name, skipped_target = {
        "records": ("append", table),
        "letters": ("append", dead_letter_topic),
    }.get(lost, ("carry", lost))
    original_write = getattr(MicroBatch, method_name)

    def skip_target_on_first_attempt(batch, target, df):
        if attempts or target != skipped_target:
            original_write(batch, target, df)

    monkeypatch.setattr(MicroBatch, method_name, skip_target_on_first_attempt)
    deliver(LINES, handler)
    assert_tuples(table.read().select("seq", "type24_joined"), STORED_KEYS)
    assert column(dead_letter_topic.read(), "seq") == [3]
    assert len(list(tmp_path.glob("checkpoint/carried/*/0-*/_SUCCESS"))) == 2


def test_replayed_batch_is_republished_to_kafka(
    spark, tmp_path, rules, deliver, monkeypatch
):
    published_seqs = []
    monkeypatch.setattr(
        KafkaTopic,
        "append",
        lambda topic, df, commit: published_seqs.append(column(df, "seq")),
    )
    job = parser.ParserJob(
        rules, HourlyTable(spark, f"{tmp_path}/records"), KafkaTopic({}, "records")
    )
    deliver(LINES, make_fail_once_handler(job)[0])
    assert published_seqs == [[2, 6, 6]] * 2


def test_type24_pairing_is_materialized_before_sink_writes(
    spark, tmp_path, rules, deliver, monkeypatch
):
    table = HourlyTable(spark, f"{tmp_path}/records")
    json_topic = FolderTopic(spark, f"{tmp_path}/json")
    original_append = MicroBatch.append
    cache_loaded_flags = []

    def record_cache_state_and_append(batch, output, df):
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        cached_relations = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName() == "InMemoryRelation"
        )
        cache_loaded_flags.extend(
            relation.cacheBuilder().isCachedColumnBuffersLoaded()
            for relation in cached_relations
        )
        original_append(batch, output, df)

    monkeypatch.setattr(MicroBatch, "append", record_cache_state_and_append)
    deliver(LINES, parser.ParserJob(rules, table, json_topic))
    assert_tuples(table.read().select("seq", "type24_joined"), STORED_KEYS)
    assert column(json_topic.read(), "seq") == [2, 6, 6]
    assert cache_loaded_flags == [True, True]
