"""Test that assembly and pairing do not depend on how a hot key is split into slices, blocks or batches."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from tests.plain.sentences import arrival, fill
from tests.support import assert_tuples, timestamp_at, make_df
from wakeline.operators import pairing
from wakeline.operators.buffers import BufferRule, fill_buffers, seams
from wakeline.operators.buffers.filling import compute_fill_levels
from wakeline.schemas import ARRIVAL

COLUMNS = ARRIVAL | {"mmsi": "bigint", "total": "int", "part_number": "int"}


def make_buffer_rule():
    return BufferRule(col("mmsi"), col("total"), 30)


def random_rows(seed, totals=(2,), parts=(0, 1), pauses=(0, 0, 1, 1, 2, 29.999999, 30)):
    """Generate skewed rows (about two thirds share one key) with tied timestamps and out-of-order ``seq`` values."""
    rng = random.Random(seed)
    elapsed_seconds = 0
    rows = []
    for seq in rng.sample(range(10_000), 600):
        elapsed_seconds += rng.choice(pauses)
        buffer_fields = {
            "mmsi": rng.choice([1, 1, 1, 1, 2, 3]),
            "total": rng.choice(totals),
        }
        rows.append(
            {
                "seq": seq,
                "ingest_ts": timestamp_at(elapsed_seconds),
                "part_number": rng.choice(parts),
            }
            | buffer_fields
        )
    return sorted(rows, key=arrival)


def as_alternating_parts(rows):
    """Assign all rows to one vessel with alternating part numbers, breaking the pattern every 202nd row."""
    return [
        row | {"mmsi": 1, "part_number": n % 2 if n % 202 else 1}
        for n, row in enumerate(rows)
    ]


def assert_buffers(buffers, rows):
    complete, incomplete = fill(
        rows, lambda row: row["mmsi"], lambda row: row["total"], 30
    )
    assert_tuples(
        buffers.complete.select("rows.seq"),
        [([row["seq"] for row in buffer],) for buffer in complete],
    )
    incomplete_df = buffers.unfinished.groupBy("buffer", "last_ts").agg(
        sort_array(collect_list("seq"))
    )
    expected = [
        (buffer[-1]["ingest_ts"], sorted(row["seq"] for row in buffer))
        for buffer in incomplete
    ]
    assert_tuples(incomplete_df.drop("buffer"), expected)


@pytest.mark.parametrize("slices", [1, 13])
@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(random_rows(1, [2, 2, 2, 3, 3, 9, 0, -1]), id="mixed totals"),
        pytest.param(random_rows(2, pauses=[0]), id="one instant"),
        pytest.param(
            random_rows(3, [9, 9, 0], pauses=[0, 1]), id="totals that complete at once"
        ),
        pytest.param(
            random_rows(4, [70, 2**31 - 1], pauses=[0, 0.1]),
            id="buffers longer than slices",
        ),
    ],
)
def test_sliced_buffering_matches_sequential_reference(spark, configure, rows, slices):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    assert_buffers(
        fill_buffers(make_df(spark, COLUMNS, rows), make_buffer_rule(), slices), rows
    )


@given(
    st.lists(st.tuples(st.integers(-1, 6), st.booleans()), min_size=1, max_size=40),
    st.integers(0, 7),
)
@settings(deadline=None, database=None, max_examples=500)
def test_fill_levels_match_sequential_count(rows, pending_count):
    levels, remaining_count = compute_fill_levels(
        *map(np.array, zip(*rows)), pending_count
    )
    for level, (capacity, is_linked) in zip(levels, rows, strict=True):
        assert level == (pending_count + 1 if is_linked else 1)
        pending_count = level if level < capacity else 0
    assert remaining_count == pending_count


def test_more_slices_than_rows(spark):
    rows = random_rows(5)[:3]
    assert_buffers(
        fill_buffers(make_df(spark, COLUMNS, rows), make_buffer_rule(), 8), rows
    )


def test_incomplete_buffer_stays_unaggregated_and_needs_no_extra_pass(
    spark, monkeypatch
):
    calls, original_summaries = [], seams._summaries
    monkeypatch.setattr(
        seams, "_summaries", lambda *args: calls.append(1) or original_summaries(*args)
    )
    df = spark.range(300_000).selectExpr(
        "id seq", "timestamp_millis(id) ingest_ts", "1 mmsi", "999999999 total"
    )
    buffers = fill_buffers(df, make_buffer_rule(), 6)
    assert buffers.complete.isEmpty()
    assert_tuples(
        buffers.unfinished.groupBy("buffer").count().drop("buffer"), [(300_000,)]
    )
    assert len(calls) == 1


def test_pairing_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts_df = spark.range(80_000).selectExpr(
        "id seq", "timestamp_seconds(id) ingest_ts", "1 mmsi", "id % 2 part_number"
    )
    partition_counts_df = (
        pairing.link_parts(parts_df)
        .filter("completes")
        .groupBy(spark_partition_id())
        .count()
    )
    pair_counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(pair_counts) == 40_000 and max(pair_counts) < 6000


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(random_rows(6, parts=(0, 0, 1, 3)), id="random halves"),
        pytest.param(random_rows(7, pauses=[0]), id="one instant"),
        pytest.param(
            as_alternating_parts(random_rows(8, pauses=[3])),
            id="chains over many blocks",
        ),
    ],
)
def test_window_pairing_matches_sequential_reference(spark, rows):
    def is_same_part(previous, current):
        return (previous["part_number"] == 0) == (current["part_number"] == 0)

    pairs, unpaired = fill(
        rows, lambda row: row["mmsi"], lambda row: 2, 30, is_same_part
    )
    linked_df = pairing.link_parts(make_df(spark, COLUMNS, rows), 30)
    paired_df = linked_df.filter("completes").selectExpr(
        "previous.seq AS first", "half.seq"
    )
    assert_tuples(paired_df, [(first["seq"], second["seq"]) for first, second in pairs])
    assert_tuples(
        linked_df.filter("alone").select("half.seq"),
        [(part["seq"],) for (part,) in unpaired],
    )
    latest_parts = {row["mmsi"]: row for row in rows}.values()
    assert_tuples(
        pairing.get_pending_parts(linked_df).select("seq"),
        [(part["seq"],) for (part,) in unpaired if part in latest_parts],
    )
