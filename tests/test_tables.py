"""Tests for output tables: commit recovery, hourly partitioning, compaction, archiving and keyed table versioning."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    START_EPOCH_SECOND,
    assert_rows,
    timestamp_at,
    column,
    make_df,
    with_arrival_metadata,
    rows_of,
)
from wakeline.files import Files
from wakeline.schemas import ARRIVAL
from wakeline.sinks import hourly, keyed_table
from wakeline.sinks.hourly import HourlyTable, hour_path, filter_time_range
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.topics import FolderTopic

RECORD_SCHEMA = ARRIVAL | {"received_timestamp": "bigint", "type24_joined": "boolean"}
STATE_SCHEMA = {"mmsi": "bigint", "rank": "int", "name": "string"}


def records(spark, epoch_seconds, first_seq=1):
    numbered_timestamps = enumerate(epoch_seconds, first_seq)
    rows = [
        {"seq": seq, "received_timestamp": ts, "type24_joined": False}
        for seq, ts in numbered_timestamps
    ]
    return make_df(
        spark, RECORD_SCHEMA, [row | {"ingest_ts": timestamp_at(0)} for row in rows]
    )


def data_files(path):
    return sorted(path.glob("year=*/month=*/day=*/hour=*/*.parquet"))


def test_rows_are_partitioned_by_utc_hour_in_any_year(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append(
        records(
            spark,
            [
                -1,
                -62135596800,
                253402300799,
                -12219724800,
                None,
                253402300800,
                -(2**63),
            ],
        )
    )
    assert column(table.read().select("seq", hour_path()), "hour_path") == [
        "year=1969/month=12/day=31/hour=23",
        "year=0001/month=01/day=01/hour=00",
        "year=9999/month=12/day=31/hour=23",
        "year=1582/month=10/day=10/hour=00",
        *["year=2026/month=01/day=01/hour=00"] * 3,
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in data_files(tmp_path)
    } == {"SNAPPY"}


@pytest.mark.parametrize("at_move", [1, 2, 3, 4])
def test_retried_commit_is_idempotent(spark, tmp_path, crash, at_move):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    batch_df = records(spark, [0, START_EPOCH_SECOND])
    crash(lambda: table.append(batch_df, "batch-0"), at_move)
    for _ in range(2):
        HourlyTable(spark, str(tmp_path), RECORD_SCHEMA).append(batch_df, "batch-0")
    assert column(table.read(), "seq") == [1, 2]


def test_append_missing_skips_existing_records(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append_missing(records(spark, [0, START_EPOCH_SECOND]))
    files_before = data_files(tmp_path)
    table.append_missing(records(spark, [0, START_EPOCH_SECOND]))
    assert data_files(tmp_path) == files_before
    table.append_missing(records(spark, [0, START_EPOCH_SECOND, START_EPOCH_SECOND]))
    assert column(table.read(), "seq") == [1, 2, 3]


def test_append_missing_prunes_unrelated_partitions(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append(records(spark, [START_EPOCH_SECOND, START_EPOCH_SECOND + 3600]))
    data_files(tmp_path)[1].write_bytes(b"deliberately not Parquet")
    table.append_missing(records(spark, [START_EPOCH_SECOND]))
    assert len(data_files(tmp_path)) == 2


def test_time_range_filter_prunes_partitions_across_year_boundary(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append(
        records(
            spark,
            [
                START_EPOCH_SECOND + offset
                for offset in (-3601, -601, -600, 0, 3599, 3600)
            ],
        )
    )
    table.register("hours")
    for out_of_range_file in (data_files(tmp_path)[0], data_files(tmp_path)[-1]):
        out_of_range_file.write_bytes(b"not Parquet")
    for source_df in (table.read(), spark.table("hours")):
        assert column(
            filter_time_range(source_df, timestamp_at(-600), timestamp_at(3600)), "seq"
        ) == [3, 4, 5]


@pytest.mark.parametrize("at_move", range(1, 7))
def test_interrupted_compaction_keeps_rows_visible_and_can_be_retried(
    spark, tmp_path, crash, at_move
):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append(records(spark, [0, START_EPOCH_SECOND]))
    table.append(records(spark, [START_EPOCH_SECOND], first_seq=3))
    unaffected_file = data_files(tmp_path)[0]
    crash(table.compact, at_move)
    assert column(HourlyTable(spark, str(tmp_path), RECORD_SCHEMA).read(), "seq") == [
        1,
        2,
        3,
    ]
    table.compact()
    assert column(table.read(), "seq") == [1, 2, 3]
    assert len(data_files(tmp_path)) == 2
    assert unaffected_file.exists()


def test_compaction_batches_partitions_per_commit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hourly, "HOURS_PER_COMMIT", 2)
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    hour_starts = [START_EPOCH_SECOND + 3600 * hour for hour in range(5)]
    table.append(records(spark, hour_starts))
    table.append(records(spark, hour_starts, first_seq=6))
    table.compact()
    replaced_file_counts = [
        len(list(commit_dir.glob("*.parquet")))
        for commit_dir in tmp_path.glob("_replaced/*")
    ]
    assert (sorted(replaced_file_counts), column(table.read(), "seq")) == (
        [2, 4, 4],
        list(range(1, 11)),
    )


@pytest.mark.parametrize("at_move", [1, 2, 4, 7])
def test_replace_where_preserves_unmatched_records_and_is_idempotent(
    spark, tmp_path, crash, at_move
):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    table.append(
        records(
            spark,
            [0, START_EPOCH_SECOND, START_EPOCH_SECOND + 1, START_EPOCH_SECOND + 2],
        )
    )
    unaffected_file = data_files(tmp_path)[0]
    replacement_df = records(
        spark, [START_EPOCH_SECOND + 9, START_EPOCH_SECOND + 7200], first_seq=4
    )
    crash(lambda: table.replace_where(col("seq") > 2, replacement_df), at_move)
    for _ in range(2):
        table.replace_where(col("seq") > 2, replacement_df)
        assert column(table.read(), "received_timestamp") == [
            0,
            START_EPOCH_SECOND,
            START_EPOCH_SECOND + 9,
            START_EPOCH_SECOND + 7200,
        ]
    assert unaffected_file.exists()


def test_reprocessing_does_not_duplicate_archived_records(spark, tmp_path):
    archive_table = HourlyTable(spark, f"{tmp_path}/cold", RECORD_SCHEMA)
    for _ in range(2):
        live_table = HourlyTable(spark, f"{tmp_path}/live", RECORD_SCHEMA)
        live_table.append_missing(records(spark, [0, 1, START_EPOCH_SECOND]))
        live_table.replace_where(col("seq") < 3, records(spark, [0, 1]))
        live_table.archive(archive_table, timestamp_at(0))
    assert (column(archive_table.read(), "seq"), column(live_table.read(), "seq")) == (
        [1, 2],
        [3],
    )


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), RECORD_SCHEMA)
    target_bytes = 20_000
    table.write(
        table.arrange(records(spark, [START_EPOCH_SECOND] * 12_000)).repartition(40)
    )
    table.compact(target_bytes)
    file_sizes = [file.stat().st_size for file in data_files(tmp_path)]
    assert 1 < len(file_sizes) <= -(-sum(file_sizes) // target_bytes)
    assert max(file_sizes) < 1.5 * target_bytes
    assert column(table.read(), "seq") == list(range(1, 12_001))


def test_archive_moves_fully_expired_partitions_and_late_records(spark, tmp_path):
    live_table, archive_table = (
        HourlyTable(spark, f"{tmp_path}/{name}", RECORD_SCHEMA)
        for name in ("live", "cold")
    )
    now = timestamp_at(5400) + timedelta(days=90)
    live_table.append(
        records(
            spark,
            [
                0,
                START_EPOCH_SECOND - 1,
                START_EPOCH_SECOND + 3599,
                START_EPOCH_SECOND + 3600,
                2 * START_EPOCH_SECOND,
            ],
        )
    )
    live_table.archive(archive_table, now)
    live_table.append(records(spark, [START_EPOCH_SECOND], first_seq=6))
    for _ in range(2):
        live_table.archive(archive_table, now)
        assert (
            column(archive_table.read(), "seq"),
            column(live_table.read(), "seq"),
        ) == ([1, 2, 3, 6], [4, 5])


def make_states_df(spark, *rows):
    schema = STATE_SCHEMA | {"deleted": "boolean", "flag": "string"}
    return make_df(
        spark, schema, with_arrival_metadata([dict(zip(schema, row)) for row in rows])
    )


def names(df):
    return {row["mmsi"]: row["name"] for row in rows_of(df)}


def test_upsert_replaces_entire_row_unless_stored_row_is_newer(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), STATE_SCHEMA, ["mmsi"], ["rank"], mmsi_groups=2
    )
    table.register("states")
    table.create(make_states_df(spark, (1, 5, "a"), (2, 5, "b"), (3, 5, "c")))
    before_upsert_ts = datetime.now(timezone.utc)
    table.upsert(
        make_states_df(
            spark, (1, 4, "older"), (2, 5, None), (4, 2, "new"), (4, 1, "superseded")
        )
    )
    assert names(spark.table("states")) == {1: "a", 2: None, 3: "c", 4: "new"}
    assert (
        names(table.read(0))
        == names(table.read(as_of=before_upsert_ts))
        == {1: "a", 2: "b", 3: "c"}
    )
    assert names(table.read(as_of=timestamp_at(0))) == {}
    reopened_table = KeyedTable(
        spark, str(tmp_path), STATE_SCHEMA, ["mmsi"], ["rank"], mmsi_groups=1000
    )
    assert names(reopened_table.read_vessel(4)) == {4: "new"}
    assert {row["mmsi"]: row["change_type"] for row in rows_of(table.changes(1))} == {
        2: "update",
        4: "insert",
    }


def test_change_feed_semi_joins_small_commit_keys_before_shuffle(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), STATE_SCHEMA, ["mmsi"])
    table.create(make_states_df(spark, (1, 0, "a"), (2, 0, "b"), (3, 0, "c")))
    table.upsert(make_states_df(spark, (1, 0, "a"), (2, 0, "renamed")))
    table.add_columns({"flag": "string"})
    table.compact()
    assert [len(names(table.changes(version))) for version in range(4)] == [3, 1, 0, 0]
    table.changes(1).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Union")[1]
    assert "LeftSemi" in pre_shuffle_plan.split("FileScan")[0]


def test_incomplete_and_replayed_commits_are_ignored(spark, tmp_path, crash):
    table = KeyedTable(spark, str(tmp_path), STATE_SCHEMA, ["mmsi"])
    crash(
        lambda: table.upsert(
            make_states_df(spark, (9, 0, "unfinished")), ("stream", 0)
        ),
        at_move=1,
    )
    table.upsert(make_states_df(spark, (1, 0, "first")), ("stream", 0))
    table.upsert(make_states_df(spark, (1, 0, "replayed")), ("stream", 0))
    assert (names(table.read()), table.version().number) == ({1: "first"}, 0)


def test_add_columns_does_not_rewrite_data_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STATE_SCHEMA, ["mmsi"])
    table.create(make_states_df(spark, (1, 0, "old", False, "not kept yet")))
    table.add_columns({"flag": "string"})
    assert table.version(1).layers == table.version(0).layers
    table.upsert(make_states_df(spark, (2, 0, "new", False, "kept")))
    assert_rows(
        table.read().select("mmsi", "flag"), [{"mmsi": 1}, {"mmsi": 2, "flag": "kept"}]
    )
    with pytest.raises(ValueError, match="cannot change"):
        table.add_columns({"flag": "int"})


def test_merging_layers_preserves_deletes_and_version_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), STATE_SCHEMA, ["mmsi"])
    table.create(make_states_df(spark, *((mmsi, 0, "base") for mmsi in range(5000))))
    table.upsert(make_states_df(spark, (0, 0, None, True)))
    table.upsert(make_states_df(spark, (1, 0, "renamed")))
    assert len(table.version().layers) == 2
    assert table.version().layers.items() > table.version(0).layers.items()
    assert names(table.read().filter("mmsi < 3")) == {1: "renamed", 2: "base"}
    table.compact()
    assert len(table.version().layers) == 1
    assert names(table.read().filter("mmsi < 3")) == {1: "renamed", 2: "base"}
    assert names(table.read(1).filter("mmsi < 3")) == {1: "base", 2: "base"}


def test_discard_deletes_only_own_scratch_folders(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    for name in ("given", files.scratch_name("own-")):
        files.make_folder(name)
        files.discard(name)
    assert files.names() == ["given"]


def test_large_message_file_has_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    body_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS body"
    messages_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS seq", "timestamp_seconds(id) AS ingest_ts", body_expr
    )
    FolderTopic(spark, str(tmp_path)).append(messages_df)
    (file_metadata,) = map(pq.read_metadata, tmp_path.glob("*.parquet"))
    assert file_metadata.num_rows == 60_000
    assert file_metadata.num_row_groups >= 3
