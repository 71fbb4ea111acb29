"""Tests for reading tables and the JSON topic. The corrupt messages are synthetic."""

import pyarrow.parquet as pq

from tests.support import (
    run_checked_query,
    assert_rows,
    assert_tuples,
    make_df,
    with_arrival_metadata,
)
from wakeline.plans import records
from wakeline.sinks.topics import FolderTopic
from wakeline.sources import tables


def test_corrupt_messages_are_quarantined_and_no_json_key_is_reserved(spark, tmp_path):
    valid_bodies = [
        '{"mmsi":7,"end mark":"x"}',
        '{"mmsi":7,"end mark":[1],"unparsed":2,"enclosed values":3}',
    ]
    corrupt_bodies = ['{"mmsi":7},{"end mark":1}', '{"mmsi":"7"}', '{"mmsi":7', None]
    messages = with_arrival_metadata(
        [{"body": body, "message_key": "7"} for body in valid_bodies + corrupt_bodies]
    )
    pq.write_table(
        make_df(spark, "ingest_feed", messages).toArrow(),
        tmp_path / "ingest_feed.parquet",
    )
    parsed_df = run_checked_query(
        records.read_ingest_json,
        spark,
        str(tmp_path),
        quarantine=f"{tmp_path}/quarantine",
    )
    assert_tuples(
        parsed_df.select("corrupt", "mmsi"), [(False, 7)] * 2 + [(True, None)] * 4
    )
    assert_rows(FolderTopic(spark, f"{tmp_path}/quarantine").read(), messages[2:])


def test_parallel_read_repartitions_only_small_tables_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    lines = with_arrival_metadata(
        [{"topic": "coast", "raw_text": text} for text in ["same", None] * 50]
    )
    pq.write_table(
        make_df(spark, "raw_lines", lines).toArrow(), tmp_path / "raw_lines.parquet"
    )
    monkeypatch.setattr(tables, "_BYTES_WORTH_A_TASK", 1)
    for unsplit_bytes, expected_partitions in [
        (10**9, spark.sparkContext.defaultParallelism),
        (1, 1),
    ]:
        monkeypatch.setattr(tables, "_UNSPLIT_BYTES", unsplit_bytes)
        df = tables.read_table_parallel(spark, str(tmp_path), "raw_lines")
        assert df.rdd.getNumPartitions() == expected_partitions
        assert_rows(df, lines)
