"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.support import run_checked_query
from wakeline.plans import parsing, records, vessels


@pytest.fixture
def executed_plan(spark, folder, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def run_and_explain(query):
        result_df = run_checked_query(query, spark, folder)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "query",
    [
        parsing.verify_sentences,
        records.validate_records,
        records.validate_range_rules,
        records.decode_application_payloads,
        records.gold_quality_filter,
        records.enrich_as_of,
    ],
)
def test_row_level_queries_avoid_keyed_shuffles_and_python_udfs(executed_plan, query):
    assert not re.search(
        "hashpartitioning|rangepartitioning|Python|Arrow", executed_plan(query)
    )


@pytest.mark.parametrize(
    "query", [vessels.position_jumps, vessels.track_segments, vessels.harbour_calls]
)
def test_track_queries_scan_once_and_partially_deduplicate_before_shuffle(
    executed_plan, query
):
    plan = executed_plan(query)
    (scan,) = re.findall("FileScan parquet.*", plan)
    assert "vessel_name" not in scan
    assert "In(message_id" in scan.split("PushedFilters")[1]
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_type24_pairing_avoids_python_and_reuses_vessel_block_exchange(executed_plan):
    plan = executed_plan(records.pair_type24)
    assert not re.search("Python|Arrow|ExistingRDD", plan)
    assert re.search(r"ReusedExchange.*hashpartitioning\(vessel#\w+, block#", plan)


def test_json_parsing_is_not_duplicated_in_filters(executed_plan):
    assert executed_plan(records.gold_quality_filter).count("from_json(") == 1
