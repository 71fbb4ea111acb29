"""Test day-partitioned gold tables: partition pruning, shuffles, cross-session visibility and retention."""

import re
from datetime import timedelta

import pytest

from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_rows,
    assert_tuples,
    timestamp_at,
    make_df,
    rows_of,
)
from wakeline.functions.clock import DAY
from wakeline.schemas import GOLD_POSITION
from wakeline.streaming.gold import Lifecycle, position_table

LIFECYCLE = Lifecycle(hot=timedelta(days=1), total=timedelta(days=3))
NOW = timestamp_at(3 * DAY + 100)


def make_positions_df(spark, speeds: dict, **overrides):
    """Build a positions DataFrame for one vessel from a {second: speed} mapping."""
    rows = [
        {
            "mmsi": VESSEL_MMSI,
            "event_ts": timestamp_at(second),
            "sog": sog,
            "updated_ts": timestamp_at(0),
        }
        for second, sog in speeds.items()
    ]
    return make_df(
        spark,
        GOLD_POSITION | {"flag": "string", "deleted": "boolean"},
        [row | overrides for row in rows],
    )


def speeds_by_second(df) -> dict:
    rows = rows_of(df)
    by_second = {
        int(row["event_ts"].timestamp()) - START_EPOCH_SECOND: row["sog"]
        for row in rows
    }
    assert len(by_second) == len(rows)
    return by_second


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with rows on both sides of each retention cutoff, then update two of them."""
    hot_table = position_table(spark, f"{tmp_path}/hot", mmsi_groups=2)
    hot_table.create(
        make_positions_df(
            spark,
            dict.fromkeys(
                [99, 100, 2 * DAY + 99, 2 * DAY + 100, 3 * DAY, 4 * DAY], 1.0
            ),
        )
    )
    hot_table.upsert(make_positions_df(spark, {100: 2.0, 3 * DAY: 2.0}))
    return hot_table


def test_read_shuffles_only_day_partitions_present_in_multiple_layers(
    spark, table, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    table.register("by_day")
    for df in (table.read(), spark.table("by_day")):
        df.explain()
        plan_lines = capsys.readouterr().out.splitlines()
        (exchange_indent,) = [
            line.index("Exchange") for line in plan_lines if "Exchange" in line
        ]
        shuffled_scan_filters = "".join(
            line.partition("PartitionFilters")[2]
            for line in plan_lines
            if line.find("FileScan") > exchange_indent
        )
        assert {
            int(day) - START_EPOCH_SECOND // DAY
            for day in re.findall(r"[ (,](\d{5})\b", shuffled_scan_filters)
        } == {0, 3}


def test_read_period_prunes_day_partitions(tmp_path, table):
    for file in tmp_path.glob(
        f"hot/layers/*/epoch_day={START_EPOCH_SECOND // DAY}/*/*.parquet"
    ):
        file.write_bytes(b"deliberately not Parquet")
    assert speeds_by_second(
        table.read_period(
            START_EPOCH_SECOND + 2 * DAY + 100, START_EPOCH_SECOND + 4 * DAY
        )
    ) == {2 * DAY + 100: 1.0, 3 * DAY: 2.0}


def test_registered_table_and_commits_are_visible_to_other_sessions(spark, tmp_path):
    reader_session = spark.newSession()
    table = position_table(spark, f"{tmp_path}/it's a table")
    table.register("shared_positions")
    assert "shared_positions" in [
        entry.name for entry in reader_session.catalog.listTables()
    ]
    assert reader_session.sql("SELECT * FROM shared_positions").dtypes == list(
        GOLD_POSITION.items()
    )
    table.upsert(make_positions_df(spark, {0: 1.0, 1: 1.0, DAY: 1.0}))
    table.add_columns({"flag": "string"})
    table.upsert(make_positions_df(spark, {0: None}, flag="new"))
    table.upsert(make_positions_df(spark, {1: None}, deleted=True))
    result = reader_session.sql("SELECT event_ts, sog, flag FROM shared_positions")
    assert_tuples(
        result, [(timestamp_at(0), None, "new"), (timestamp_at(DAY), 1, None)]
    )
    assert_rows(reader_session.table("shared_positions"), rows_of(table.read()))


def test_compaction_is_idempotent_and_allows_further_upserts(spark, table):
    table.compact()
    compacted_version = table.version()
    table.compact()
    assert (table.version(), table.stored_keys(compacted_version.number).count()) == (
        compacted_version,
        6,
    )
    table.upsert(make_positions_df(spark, {99: 3.0}))
    assert speeds_by_second(table.read()) == speeds_by_second(table.read(1)) | {99: 3.0}


@pytest.mark.parametrize("at_move", [1, 2, 3])
def test_retention_can_be_retried_after_crash(spark, tmp_path, table, crash, at_move):
    archive_table = position_table(spark, f"{tmp_path}/cold")
    crash(lambda: LIFECYCLE.apply(table, archive_table, NOW), at_move)
    assert (
        len(
            speeds_by_second(table.read()).keys() - {99}
            | speeds_by_second(archive_table.read()).keys()
        )
        == 5
    )
    LIFECYCLE.apply(table, archive_table, NOW)
    assert (table.stored_keys().count(), archive_table.stored_keys().count()) == (3, 2)


def test_expire_versions_reports_files_from_earlier_run_without_deleting_them(
    spark, tmp_path, table
):
    reopened_table = position_table(spark, f"{tmp_path}/hot")
    layer_paths = sorted(map(str, tmp_path.glob("hot/layers/*")))
    reopened_table.compact()
    assert reopened_table.expire_versions(keep=2) == []
    assert reopened_table.expire_versions(keep=1) == layer_paths
    assert len(list(tmp_path.glob("hot/layers/*"))) == 3
