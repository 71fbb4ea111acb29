"""Tests for skew-handling operators, using low thresholds to force hot-key splitting."""

import random

import pytest

from tests.plain import records as plain_records
from tests.plain import tracks as plain
from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    assert_rows,
    timestamp_at,
    make_df,
    with_arrival_metadata,
)
from wakeline.operators.dedup import deduplicate_with_ttl
from wakeline.operators.graphs import EDGES_PER_TASK, connected_components, page_rank
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.registry import RegistryLookup, reception_time
from wakeline.operators.timeline import assign_run_numbers, with_previous
from wakeline.runtime import rebalance_small_output, lookup_table

EDGE_SCHEMA = {"source": "bigint", "target": "bigint", "weight": "bigint"}


def make_edges_df(spark, edges):
    return make_df(
        spark,
        EDGE_SCHEMA,
        [{"source": source, "target": target, "weight": 1} for source, target in edges],
    )


def test_run_numbers_and_previous_rows_span_day_boundaries(spark):
    rng, rows = random.Random(1), []
    for mmsi in (1, 2):
        previous, run_number = None, 0
        for second in sorted(rng.sample(range(0, 20 * 86400, 3600), 60)):
            state = rng.choice([None, "a", "a", "a"])
            run_number += previous is None or previous["state"] != state
            rows.append(
                {
                    "mmsi": mmsi,
                    "second": second,
                    "state": state,
                    "previous": previous,
                    "run": run_number,
                }
            )
            previous = {"second": second, "state": state}
    df = make_df(spark, {"mmsi": "bigint", "second": "bigint", "state": "string"}, rows)
    assert_rows(with_previous(df), rows)
    runs_df = assign_run_numbers(
        df, lambda a, b: ~a["state"].eqNullSafe(b["state"]), "run"
    )
    assert_rows(runs_df.drop("starts_run"), rows)


@pytest.mark.parametrize("long_history", [1000, 5], ids=["plain", "filed"])
def test_registry_lookup_joins_as_of_reception_time(spark, long_history):
    rng = random.Random(2)

    def sample_offset():
        return rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 9))

    offsets_by_mmsi = {
        1: [sample_offset() for _ in range(200)],
        2: [None, None, 5, 5],
        3: [None, *range(9)],
        None: [None],
    }
    registry = [
        (mmsi, valid_from)
        for mmsi, offsets in offsets_by_mmsi.items()
        for valid_from in offsets
    ]
    entries = [
        {
            "entry_id": entry_id,
            "mmsi": mmsi,
            "valid_from": None if valid_from is None else timestamp_at(valid_from),
        }
        for entry_id, (mmsi, valid_from) in enumerate(registry)
    ]
    lookup_offsets = [
        4,
        5,
        *offsets_by_mmsi[1][:20],
        *(sample_offset() for _ in range(80)),
    ]
    timestamps = [
        None,
        -(2**63),
        2**63 - 1,
        *(START_EPOCH_SECOND + offset for offset in lookup_offsets),
    ]
    records = with_arrival_metadata(
        [
            {"mmsi": mmsi, "received_timestamp": ts}
            for mmsi in (1, 2, 3, 4, None)
            for ts in timestamps
        ]
    )
    for record in records:
        as_of = (
            record["seq"]
            if record["received_timestamp"] is None
            else record["received_timestamp"] - START_EPOCH_SECOND
        )
        history = (
            (valid_from, entry_id)
            for entry_id, (mmsi, valid_from) in enumerate(registry)
            if mmsi == record["mmsi"]
        )
        history = [
            (-1e30 if valid_from is None else valid_from, entry_id)
            for valid_from, entry_id in history
        ]
        record["entry_id"] = (
            record["mmsi"]
            and max(
                (entry for entry in history if entry[0] <= as_of), default=[0, None]
            )[1]
        )
    lookup = RegistryLookup(
        make_df(spark, "vessel_registry", entries * 2),
        {"entry_id": "entry_id"},
        2 * long_history,
    )
    assert_rows(
        lookup.enrich(make_df(spark, "ais_records", records), reception_time()), records
    )


@pytest.mark.parametrize("values_per_task", [1000, 2])
def test_exact_quantiles(spark, values_per_task):
    rng = random.Random(3)
    groups = {
        "spread": [rng.randint(-(10**12), 10**12) for _ in range(501)],
        "one bin": [10**9 + rng.randrange(50) for _ in range(200)],
        "even": [-2, -1, 0, 1],
        "single": [7],
    }
    rows = [
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in [*values, None]
    ]
    percentiles = {"least": 1, "median": 50, "high": 95, "greatest": 100}
    expected = [
        {"name": name}
        | {
            key: sorted(values)[-(-len(values) * percentile // 100) - 1]
            for key, percentile in percentiles.items()
        }
        for name, values in groups.items()
    ]
    df = make_df(spark, {"name": "string", "value": "bigint"}, rows)
    assert_rows(
        exact_quantiles(df, ["name"], "value", percentiles, values_per_task), expected
    )


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 200])
def test_connected_components_on_path_and_star_graphs(spark, edges_per_task):
    shuffled_nodes = random.Random(4).sample(range(1000, 9000), 600)
    path_edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(200)),
    ]
    edges = [*path_edges, *((10**12, -n) for n in range(1, 300)), (777, 777)]
    result_df = connected_components(make_edges_df(spark, edges), edges_per_task)
    assert_rows(
        result_df,
        [
            {"node": node, "component": component_id}
            for node, component_id in plain.components(edges).items()
        ],
    )


@pytest.mark.parametrize(
    "edges_per_task", [EDGES_PER_TASK, 1], ids=["one task", "joins"]
)
def test_page_rank_with_parallel_edges_and_dangling_nodes(spark, edges_per_task):
    nodes = list(range(30))
    edges = [(0, 1), (0, 1), (0, 2), (1, 2), (3, 2)]
    nodes_df = make_df(spark, {"node": "bigint"}, [{"node": node} for node in nodes])
    result_df = page_rank(
        nodes_df, make_edges_df(spark, edges), edges_per_task=edges_per_task
    )
    assert_rows(
        result_df,
        [
            {"node": node, "score": score}
            for node, score in plain.page_rank(nodes, edges).items()
        ],
    )


@pytest.mark.parametrize("copies_per_period", [256, 4], ids=["one walk", "resumed"])
def test_ttl_deduplication_emits_repeated_report_every_ten_minutes(
    spark, configure, copies_per_period
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    rng = random.Random(5)
    rows = [
        {
            "mmsi": rng.choice([VESSEL_MMSI] * 6 + [2, None]),
            "received_timestamp": rng.choice([0, 0, 0, 1, None]),
        }
        | {
            "ingest_ts": timestamp_at(
                rng.randrange(0, 20_000, 50) + rng.choice([0, 0, -0.000001, 7.5])
            )
        }
        for _ in range(900)
    ]
    reports_df = make_df(spark, "ais_records", with_arrival_metadata(rows)).select(
        "seq", "ingest_ts", "mmsi", "received_timestamp"
    )
    deduplicated_df = deduplicate_with_ttl(
        reports_df, copies_per_period=copies_per_period
    )
    assert_rows(
        deduplicated_df, plain_records.deduplicate_reports(with_arrival_metadata(rows))
    )


@pytest.mark.parametrize(("limit_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_lookup_tables_are_broadcast_only_below_size_threshold(
    spark, configure, capsys, limit_bytes, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.range(1000).join(lookup_table(spark.range(100), limit_bytes), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_rebalance_coalesces_small_output_and_splits_large_output(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    small_output_partitions, large_output_partitions = (
        rebalance_small_output(spark.range(0, row_count, 1, 8)).rdd.getNumPartitions()
        for row_count in (100, 400_000)
    )
    assert small_output_partitions == 1 and large_output_partitions >= 8
