"""Test audit and tuning reports against the pure-Python reference and hand-built cases."""

import json
from collections import Counter, defaultdict

from tests.plain import records, sentences
from tests.support import (
    START_EPOCH_SECOND,
    VESSEL_MMSI,
    run_checked_query,
    assert_rows,
    timestamp_at,
    make_df,
    instant,
    with_arrival_metadata,
)
from wakeline.analytics.audits import reconcile_gold, detect_schema_drift
from wakeline.analytics.tuning import (
    FRAGMENT_TIMEOUTS,
    simulate_fragment_timeouts,
    simulate_watermark_drops,
)
from wakeline.operators.screening import DROP_REASONS
from wakeline.plans import monitoring

GOLD_OUTCOMES = [
    "corrupt",
    "other_type",
    "copy",
    "skipped",
    "superseded",
    "inserted",
    "corrected",
]


def parse_json_members(body):
    """Return the key-value pairs of the body's leading JSON object. Objects are parsed as tuples of pairs."""
    try:
        value, _ = json.JSONDecoder(
            object_pairs_hook=tuple, parse_constant=int
        ).raw_decode((body or "").lstrip())
    except ValueError:
        return ()
    return value if isinstance(value, tuple) else ()


def json_type_of(value):
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "number"
    return {
        float: "number",
        str: "text",
        bool: "boolean",
        list: "list",
        tuple: "object",
    }.get(type(value), "null")


def test_schema_drift_keys_and_types_match_reference(spark, folder, plain):
    ingest_times = defaultdict(list)
    for message in plain["ingest_feed"]:
        for key, value in parse_json_members(message["body"]):
            ingest_times[key, json_type_of(value)].append(message["ingest_ts"])
    expected = [
        {
            "json_key": key,
            "value_kind": json_type,
            "value_count": len(times),
            "first_ts": min(times),
            "last_ts": max(times),
        }
        for (key, json_type), times in ingest_times.items()
    ]
    assert_rows(
        run_checked_query(monitoring.ingest_schema_drift, spark, folder).drop(
            "finding"
        ),
        expected,
    )


def test_schema_drift_flags_type_mismatches_and_unknown_keys(spark):
    # Synthetic payloads; the last four are deliberately invalid.
    bodies = [
        '{"sog": 1, "mmsi": 1.5, "Mmsi": 1}',
        '{"sog": "1", "mmsi": null, "asmData": {}}',
        None,
        "[{}]",
        "7",
        "{",
    ]
    findings = [
        ("sog", "integer", "DECLARED"),
        ("sog", "text", "WRONG_KIND"),
        ("mmsi", "number", "WRONG_KIND"),
        ("mmsi", "null", "DECLARED"),
        ("Mmsi", "integer", "UNKNOWN_KEY"),
        ("asmData", "object", "DECLARED"),
    ]
    columns = ["json_key", "value_kind", "finding"]
    result = detect_schema_drift(
        make_df(
            spark,
            "ingest_feed",
            with_arrival_metadata([{"body": body} for body in bodies]),
        )
    )
    assert_rows(
        result.select(*columns), [dict(zip(columns, finding)) for finding in findings]
    )


def expected_gold_outcomes(feed, existing_rows):
    """Yield each message with its expected gold reconciliation outcome."""
    existing_keys = {(row["mmsi"], row["event_ts"]) for row in existing_rows}
    final_key_by_seq = {
        row["seq"]: key
        for key, row in records.upsert_positions(existing_rows, feed).items()
        if "seq" in row
    }
    seen = set()
    for message in sorted(feed, key=sentences.arrival):
        if message.get("message_id") not in records.POSITION_TYPES:
            yield message, "corrupt" if message["corrupt"] else "other_type"
            continue
        dedup_key = (
            message["mmsi"],
            message["received_timestamp"],
            message["ingest_ts"].timestamp() // 30,
        )
        if dedup_key in seen and None not in dedup_key:
            yield message, "copy"
        elif message["seq"] in final_key_by_seq:
            yield message, (
                "corrected"
                if final_key_by_seq[message["seq"]] in existing_keys
                else "inserted"
            )
        else:
            yield message, (
                "superseded"
                if records.judge(message)["verdict"] == "KEEP"
                else "skipped"
            )
        seen.add(dedup_key)


def test_every_message_has_one_gold_outcome(spark, folder, plain):
    counts_by_hour = defaultdict(Counter)
    for message, outcome in expected_gold_outcomes(plain.feed, plain["gold_positions"]):
        counts_by_hour[instant(message["ingest_ts"].timestamp() // 3600 * 3600)].update(
            ["message", outcome]
        )
    expected = [
        {"hour_start": hour}
        | {f"{name}_count": counts[name] for name in ("message", *GOLD_OUTCOMES)}
        for hour, counts in counts_by_hour.items()
    ]
    assert_rows(
        run_checked_query(monitoring.gold_reconciliation, spark, folder), expected
    )


def test_existing_row_supersedes_only_earlier_messages(spark):
    report = {"messageId": 1, "mmsi": VESSEL_MMSI, "latitude": 1, "longitude": 1}
    messages = with_arrival_metadata(
        [
            {
                "body": json.dumps(
                    report | {"receivedTimestamp": START_EPOCH_SECOND + second}
                )
            }
            for second in (1, 2, 3)
        ]
    )
    existing_rows = [
        {
            "mmsi": VESSEL_MMSI,
            "event_ts": timestamp_at(second),
            "updated_ts": timestamp_at(2),
        }
        for second in (1, 2)
    ]
    result = reconcile_gold(
        make_df(spark, "ingest_feed", messages),
        make_df(spark, "gold_positions", existing_rows),
        threshold=0,
    )
    expected = {"superseded_count": 1, "corrected_count": 1, "inserted_count": 1}
    assert_rows(result.select(*expected), [expected])


def test_rejections_by_station_match_reference(spark, folder, plain):
    reasons_by_station = defaultdict(Counter)
    for message in plain.messages:
        station = sentences.parse_tag_block(
            message["lines"][0], message["ingest_ts"]
        ).get("source_station")
        reasons_by_station[message["topic"], station][message["drop_reason"]] += 1
    expected = [
        {
            "topic": topic,
            "source_station": station,
            "message_count": reason_counts.total(),
        }
        | {f"{reason.lower()}_count": reason_counts[reason] for reason in DROP_REASONS}
        | {"rejection_rate": 1 - reason_counts[None] / reason_counts.total()}
        for (topic, station), reason_counts in reasons_by_station.items()
    ]
    assert_rows(
        run_checked_query(monitoring.station_rejection_causes, spark, folder), expected
    )


def test_fragment_timeout_sweep_matches_reference(spark, folder, plain):
    fragments_by_topic = defaultdict(list)
    expected = []
    for line in plain.lines:
        if line["needs_assembly"]:
            fragments_by_topic[line["topic"]].append(line)
    for topic, fragments in fragments_by_topic.items():
        for timeout in FRAGMENT_TIMEOUTS:
            messages, incomplete = sentences.assemble_messages(fragments, timeout)
            rejected_count = sum(
                bool(sentences.validate_message(message["lines"])["drop_reason"])
                for message in messages
            )
            fragment_counts = {
                "fragment_count": len(fragments),
                "lost_fragments": sum(map(len, incomplete)),
            }
            message_counts = {
                "accepted_messages": len(messages) - rejected_count,
                "rejected_messages": rejected_count,
            }
            expected.append(
                {"topic": topic, "limit_seconds": timeout}
                | fragment_counts
                | message_counts
            )
    assert_rows(
        run_checked_query(monitoring.fragment_limit_sweep, spark, folder), expected
    )


def test_short_timeout_drops_fragments_and_long_timeout_misassembles_them(spark):
    # Synthetic lines: an orphaned first fragment, then a minute later a message with fragments five seconds apart.
    first, second = sentences.encode(
        f"{1:06b}00{VESSEL_MMSI:030b}".ljust(168, "0"), per_line=14
    )
    arrivals = [(0, first), (60, first), (65, second)]
    raw_rows = with_arrival_metadata(
        [
            {
                "topic": "coast",
                "ingest_ts": timestamp_at(ingest_second),
                "raw_text": text,
            }
            for ingest_second, text in arrivals
        ]
    )
    result = simulate_fragment_timeouts(
        make_df(spark, "raw_lines", raw_rows), [5, 6, 61]
    ).drop("topic", "fragment_count")
    assert_rows(
        result,
        [
            dict(zip(result.columns, row))
            for row in [(5, 3, 0, 0), (6, 1, 1, 0), (61, 1, 0, 1)]
        ],
    )


def test_future_event_time_does_not_make_other_records_late(spark):
    arrivals = [(0, 10**6), (59, -500), (60, -30), (60, -31)]
    rows = [
        {
            "ingest_ts": timestamp_at(ingest_second),
            "received_timestamp": START_EPOCH_SECOND + event_second,
        }
        for ingest_second, event_second in arrivals
    ]
    records_df = make_df(
        spark,
        "ais_records",
        with_arrival_metadata([row | {"source_topic": "coast"} for row in [*rows, {}]]),
    )
    expected = {
        "source_topic": "coast",
        "delay_seconds": 30,
        "late_count": 1,
        "record_count": 4,
        "late_share": 0.25,
    }
    assert_rows(simulate_watermark_drops(records_df, [30]), [expected])
