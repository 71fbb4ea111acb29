"""Compare the raw-line queries with a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests.plain import sentences
from tests.support import run_checked_query, assert_rows
from wakeline.plans import monitoring, parsing

LINE_QUERIES = (
    parsing.normalize_lines,
    parsing.parse_sentence_headers,
    parsing.extract_tag_blocks,
    parsing.verify_sentences,
)
DECODERS = {
    parsing.decode_message_headers: range(1, 28),
    parsing.decode_class_a_positions: (1, 2, 3),
    parsing.decode_class_b_positions: (18, 19),
    parsing.decode_long_range_positions: (27,),
    parsing.decode_shore_and_aircraft: (4, 9, 17),
    parsing.decode_static_voyage: (5,),
    parsing.decode_class_b_static: (24,),
    parsing.decode_aids_to_navigation: (21,),
    parsing.decode_safety_texts: (12, 14),
    parsing.decode_binary_messages: (6, 8),
}


def topic_hour_key(row):
    return row["topic"], row["ingest_ts"].replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("query", LINE_QUERIES)
def test_line_queries_match_reference(spark, folder, plain, query):
    assert_rows(run_checked_query(query, spark, folder), plain.lines)


@pytest.mark.parametrize(
    "query",
    [
        parsing.assemble_fragments,
        parsing.assemble_fragments_stream,
        parsing.screen_messages,
    ],
)
def test_message_queries_match_reference(spark, folder, plain, query):
    assert_rows(run_checked_query(query, spark, folder), plain.messages)


@pytest.mark.parametrize("query", DECODERS)
def test_decoded_fields_match_reference(spark, folder, plain, query):
    expected = [
        record for record in plain.decoded if record["message_id"] in DECODERS[query]
    ]
    assert_rows(run_checked_query(query, spark, folder), expected)


def test_assembly_by_station_matches_reference(spark, folder, plain):
    messages, _ = sentences.assemble_messages(
        plain.lines, key=lambda row: (row["assembly_key"], row["source_station"])
    )
    default_line_seqs = {message["line_seqs"] for message in plain.messages}
    expected = [
        row | {"same_as_default": row["line_seqs"] in default_line_seqs}
        for row in messages
        if row["needs_assembly"]
    ]
    assert_rows(
        run_checked_query(parsing.assemble_fragments_by_station, spark, folder),
        expected,
    )


def test_expired_fragments_match_reference(spark, folder, plain):
    max_ingest_ts = max(row["ingest_ts"] for row in plain["raw_lines"])
    expected = [
        buffer[0]
        | {
            "first_seq": buffer[0]["seq"],
            "first_ts": buffer[0]["ingest_ts"],
            "last_ts": buffer[-1]["ingest_ts"],
            "line_count": len(buffer),
            "expected_total": buffer[-1]["fragment_total"],
            "line_seqs": ",".join(str(row["seq"]) for row in buffer),
            "fate": (
                "EXPIRED"
                if (max_ingest_ts - buffer[-1]["ingest_ts"]).total_seconds() >= 30
                else "PENDING"
            ),
        }
        for buffer in sentences.assemble_messages(plain.lines)[1]
    ]
    assert_rows(run_checked_query(parsing.expired_fragments, spark, folder), expected)


def test_reconciliation_accounts_for_every_line(spark, folder, plain):
    counts = defaultdict(Counter)
    outcome_by_seq = {row["seq"]: "unassembled" for row in plain.lines}
    for message in plain.messages:
        outcome = "rejected" if message["drop_reason"] else "accepted"
        outcome_by_seq |= {part["seq"]: outcome for part in message["parts"]}
        counts[topic_hour_key(message)][f"{outcome}_messages"] += 1
    for row in plain["raw_lines"]:
        counts[topic_hour_key(row)].update(
            ["line_count", f"{outcome_by_seq.get(row['seq'], 'blank')}_lines"]
        )
    result_df = run_checked_query(monitoring.ingest_reconciliation, spark, folder)
    zero_counts = dict.fromkeys(result_df.columns, 0)
    assert_rows(
        result_df,
        [
            zero_counts | group_counts | {"topic": key[0], "hour_start": key[1]}
            for key, group_counts in counts.items()
        ],
    )


def test_dead_letter_alarm_matches_reference(spark, folder, plain):
    outcomes_by_topic_hour = defaultdict(list)
    expected = []
    for message in plain.messages:
        outcomes_by_topic_hour[topic_hour_key(message)].append(message["drop_reason"])
    for (topic, hour), outcomes in outcomes_by_topic_hour.items():
        reasons = sorted(filter(None, outcomes))
        expected.append(
            {
                "topic": topic,
                "hour_start": hour,
                "message_count": len(outcomes),
                "dead_letter_count": len(reasons),
                "dead_letter_rate": len(reasons) / len(outcomes),
                "alarm": 100 * len(reasons) > len(outcomes),
                "top_reason": max(reasons, key=reasons.count, default=None),
            }
        )
    assert_rows(
        run_checked_query(monitoring.dead_letter_rate_alarm_stream, spark, folder),
        expected,
    )


def test_streaming_assembly_handles_multi_partition_batches(
    spark, folder, plain, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows(
        run_checked_query(parsing.assemble_fragments_stream, spark, folder),
        plain.messages,
    )
