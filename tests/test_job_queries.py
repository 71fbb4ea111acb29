"""Test the parser, router and gold jobs end to end against the pure-Python reference."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.plain import records, sentences
from tests.support import run_checked_query, assert_rows, instant, rows_of
from wakeline.plans import ingest, monitoring, storage, storage_sql


def summarise(rows, group_keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in group_keys)].append(row)
    return [
        group_rows[0]
        | {
            "record_count": len(group_rows),
            "merged_count": sum(row["type24_joined"] for row in group_rows),
            "mmsi_count": len({row["mmsi"] for row in group_rows}),
        }
        for group_rows in groups.values()
    ]


def test_parser_stream(spark, folder, plain):
    assert_rows(
        run_checked_query(ingest.bronze_ingest_stream, spark, folder), plain.bronze
    )


def test_parser_batch(spark, folder, plain):
    assert_rows(run_checked_query(ingest.parse_raw_lines, spark, folder), plain.bronze)


def test_parser_writes_each_record_exactly_once_after_restart(spark, folder, plain):
    assert_rows(
        run_checked_query(ingest.bronze_restart_recovery, spark, folder),
        [record | {"copies": 1} for record in plain.bronze],
    )


def test_backfill_matches_streaming_output(spark, folder, plain):
    expected = summarise(
        plain.bronze, ["hour_path", "source_topic", "message_id", "record_quality"]
    )
    assert_rows(
        run_checked_query(ingest.bronze_backfill_from_files, spark, folder), expected
    )


def test_parser_applies_configured_topics_and_timeouts(spark, folder, plain):
    lines = [
        line
        for line in plain.lines
        if line["topic"] in ("ais-terrestrial", "ais-satellite")
    ]
    validated = (
        message | sentences.validate_message(message["lines"])
        for message in sentences.assemble_messages(lines, limit=60)[0]
    )
    decoded = [
        sentences.decode(message) for message in validated if not message["drop_reason"]
    ]
    bronze_records = records.finish(decoded, plain.codes, pair_limit=600)
    expected = summarise(
        bronze_records,
        ["source_topic", "message_id", "type24_joined", "record_quality"],
    )
    assert_rows(
        run_checked_query(ingest.bronze_configured_run, spark, folder), expected
    )


def test_raw_to_gold_pipeline(spark, folder, plain):
    expected = records.upsert_positions([], plain.bronze)
    assert_rows(
        run_checked_query(ingest.raw_to_gold_end_to_end, spark, folder),
        list(expected.values()),
    )


def test_published_dead_letters(spark, folder, plain):
    expected = {
        row["seq"]: row
        | {
            "ts": (row["ingest_ts"] - instant(0)) // timedelta(milliseconds=1),
            "error": row["drop_reason"],
        }
        for row in plain.messages
        if row["drop_reason"]
    }
    result = run_checked_query(ingest.publish_dead_letters, spark, folder)
    assert_rows(result.drop("body"), list(expected.values()))
    for dead_letter in rows_of(result):
        expected_items = [
            (key, expected[dead_letter["seq"]][key])
            for key in ("ts", "topic", "error", "lines")
        ]
        assert list(json.loads(dead_letter["body"]).items()) == expected_items


def test_replayed_dead_letters(spark, folder, plain):
    expected, seen = [], set()
    for row in sorted(plain["dead_letters"], key=sentences.arrival):
        dead_letter = records.parse_json_object(row["body"]) or {}
        topic, lines = dead_letter.get("topic"), dead_letter.get("lines")
        if not (
            type(topic) is str
            and type(lines) is list
            and {type(line) for line in lines} == {str}
        ):
            expected.append(row | {"outcome": "UNREADABLE"})
            continue
        lines = [
            sentences.normalize_line(line, checksum="[0-9A-F]{1,2}") for line in lines
        ]
        message = (
            row | {"topic": topic, "lines": lines} | sentences.validate_message(lines)
        )
        outcome = (
            "REPEAT" if row["body"] in seen else message["drop_reason"] or "RECOVERED"
        )
        record = sentences.decode(message) if outcome == "RECOVERED" else {}
        expected.append(row | {"outcome": outcome, "source_topic": topic} | record)
        seen.add(row["body"])
    assert_rows(run_checked_query(ingest.dead_letter_replay, spark, folder), expected)


def test_routes_by_type(spark, folder, plain):
    def assign_route(row):
        if route_type := {1: 1, 2: 1, 3: 1, 5: 5, 18: 18, 19: 18, 24: 24, 27: 27}.get(
            row.get("message_id")
        ):
            return row | {"route": f"ais.type{route_type}"}
        reason = (
            "CORRUPT"
            if row["corrupt"]
            else "NO_TYPE" if row["message_id"] is None else "UNKNOWN_TYPE"
        )
        return row | {"route": "ais.router.dlq", "reason": reason}

    assert_rows(
        run_checked_query(ingest.silver_route_stream, spark, folder),
        [assign_route(row) for row in plain.feed],
    )


@pytest.fixture(scope="module")
def enriched(plain):
    types_by_subject = {
        "pos.class-a": (1, 2, 3, 27),
        "pos.class-b": (18, 19),
        "static": (24,),
        "voyage": (5,),
        "binary": (6, 8),
    }
    min_ts = datetime.min.replace(tzinfo=timezone.utc)
    registry = sorted(
        plain["vessel_registry"],
        key=lambda entry: (entry["valid_from"] or min_ts, entry["entry_id"]),
    )
    expected = []
    for row in plain.feed:
        subject = next(
            (
                name
                for name, types in types_by_subject.items()
                if row.get("message_id") in types
            ),
            None,
        )
        matching_entries = [
            entry
            for entry in registry
            if subject and entry["mmsi"] is not None and entry["mmsi"] == row["mmsi"]
        ]
        entry = [
            {},
            *(
                entry
                for entry in matching_entries
                if (entry["valid_from"] or min_ts) <= row["ingest_ts"]
            ),
        ][-1]
        route = f"ais.{subject or 'router.dlq'}"
        expected.append(
            row | entry | {"route": route, "registry_name": entry.get("vessel_name")}
        )
    return expected


def test_routes_by_subject_with_registry_details(spark, folder, enriched):
    assert_rows(run_checked_query(ingest.silver_enrich_stream, spark, folder), enriched)


def test_enriched_gold_pipeline_applies_registry_updates(spark, folder, enriched):
    valid_positions = [
        row
        for row in enriched
        if ".pos." in row["route"] and records.judge(row)["verdict"] == "KEEP"
    ]
    rows_by_key = {
        (row["mmsi"], row["received_timestamp"]): row
        for row in records.deduplicate_reports(valid_positions)
    }
    expected = [
        row | {"event_ts": instant(key[1]), "updated_ts": row["ingest_ts"]}
        for key, row in rows_by_key.items()
    ]
    assert_rows(
        run_checked_query(ingest.enriched_gold_chain_stream, spark, folder), expected
    )


def test_restatement_applies_new_rules_only_within_range(spark, folder, plain):
    start, end = (
        datetime(*components, tzinfo=timezone.utc)
        for components in [(2025, 12, 31, 18, 30), (2026, 1, 1, 6, 15)]
    )
    proposed = records.finish(
        plain.decoded, records.build_code_sets(plain["rule_enums"], "proposed")
    )
    expected = [
        new if start <= old["ingest_ts"] < end else old
        for old, new in zip(plain.bronze, proposed)
    ]
    assert_rows(
        run_checked_query(ingest.restate_arrival_range, spark, folder),
        [record | {"copies": 1} for record in expected],
    )


def test_gold_position_streaming_upsert(spark, folder, plain):
    expected = records.upsert_positions(plain["gold_positions"], plain.feed)
    assert_rows(
        run_checked_query(storage.gold_position_upsert_stream, spark, folder),
        list(expected.values()),
    )


def test_gold_position_schema_evolution(spark, folder, plain):
    expected = records.upsert_positions(plain["gold_positions"], plain.feed)
    assert_rows(
        run_checked_query(storage.gold_schema_evolution, spark, folder),
        list(expected.values()),
    )


def test_gold_time_travel_reports_changes_between_versions(spark, folder, plain):
    noon = datetime(2025, 12, 30, 12, tzinfo=timezone.utc)
    existing_rows = plain["gold_positions"]
    morning_feed = [row for row in plain.feed if row["ingest_ts"] < noon]
    snapshots = [
        records.upsert_positions(existing_rows, feed)
        for feed in ([], morning_feed, plain.feed)
    ]
    expected = []
    for version in (1, 2):
        for key, row in snapshots[version].items():
            old_row = snapshots[version - 1].get(key, {})
            if any(old_row.get(name) != row[name] for name in existing_rows[0]):
                change = {
                    "table_version": version,
                    "change_type": "update" if old_row else "insert",
                }
                expected.append(
                    row
                    | change
                    | {f"old_{name}": value for name, value in old_row.items()}
                )
    assert_rows(run_checked_query(storage.gold_time_travel, spark, folder), expected)


def expected_static_reports(feed):
    rows_by_key = {}
    for row in sorted(feed, key=sentences.arrival):
        is_complete = row.get("message_id") == 5 or (
            row.get("message_id") == 24 and row["type24_joined"]
        )
        if (
            is_complete
            and row["record_quality"] != "ERROR"
            and records.in_range(row["mmsi"], 10**8, 10**9 - 1)
        ):
            if records.in_range(
                epoch_second := row["received_timestamp"], 1, records.MAX_EPOCH_SECOND
            ):
                rows_by_key[row["mmsi"], epoch_second] = row | {
                    "event_ts": instant(epoch_second),
                    "updated_ts": row["ingest_ts"],
                }
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def arrived_before(feed, hour):
    return [
        row
        for row in feed
        if row["ingest_ts"] < datetime(2025, 12, 30, hour, tzinfo=timezone.utc)
    ]


def test_gold_static_reports(spark, folder, plain):
    assert_rows(
        run_checked_query(storage.gold_static_upsert, spark, folder),
        expected_static_reports(plain.feed),
    )


def test_catalog_report_reflects_each_load_from_another_session(spark, folder, plain):
    expected = []
    for load_no, feed in enumerate([arrived_before(plain.feed, 12), plain.feed], 1):
        daily_positions, static_reports = defaultdict(list), expected_static_reports(
            feed
        )
        for (mmsi, event_ts), row in sorted(
            records.upsert_positions(plain["gold_positions"], feed).items()
        ):
            daily_positions[mmsi, event_ts.date()].append(row)
        for (mmsi, day), (
            *earlier_positions,
            latest_position,
        ) in daily_positions.items():
            latest_static = [
                {},
                *(
                    row
                    for row in static_reports
                    if row["mmsi"] == mmsi
                    and row["event_ts"] <= latest_position["event_ts"]
                ),
            ][-1]
            summary = {
                "load_no": load_no,
                "event_date": day,
                "position_count": len(earlier_positions) + 1,
            }
            details = {
                name: latest_static.get(name)
                for name in ("vessel_name", "ship_type", "destination")
            }
            expected.append(
                latest_position
                | {"last_ts": latest_position["event_ts"]}
                | summary
                | details
            )
    assert_rows(run_checked_query(storage.gold_catalog_report, spark, folder), expected)


def test_gold_compaction_preserves_all_versions(spark, folder, plain):
    feeds = [
        [],
        *(arrived_before(plain.feed, hour) for hour in (6, 12, 18)),
        plain.feed,
        plain.feed,
    ]
    expected = [
        row | {"table_version": version, "stored_copies": 1 if version == 5 else None}
        for version, feed in enumerate(feeds)
        for row in records.upsert_positions(plain["gold_positions"], feed).values()
    ]
    assert_rows(
        run_checked_query(storage.gold_layer_compaction, spark, folder), expected
    )


def test_gold_retention_keeps_one_copy_of_each_unexpired_row(spark, folder, plain):
    now = datetime(2026, 12, 29, 12, tzinfo=timezone.utc)
    expected = [
        row
        | {
            "tier": "archive" if now - event_ts > timedelta(days=365) else "hot",
            "stored_copies": 1,
        }
        for (_, event_ts), row in records.upsert_positions(
            plain["gold_positions"], plain.feed
        ).items()
        if now - event_ts <= timedelta(days=3650)
    ]
    assert_rows(
        run_checked_query(storage.gold_retention_expiry, spark, folder), expected
    )


def test_lags_by_stage(spark, folder, plain):
    lags_by_group = defaultdict(list)
    for row in (row for row in plain.feed if not row["corrupt"]):
        epoch_seconds = row["received_timestamp"], row["processed_timestamp"]
        epoch_millis = [
            (
                1000 * second
                if records.in_range(second, 1, records.MAX_EPOCH_SECOND)
                else None
            )
            for second in epoch_seconds
        ]
        epoch_millis.append(
            (row["ingest_ts"] - instant(0)) // timedelta(milliseconds=1)
        )
        hour = row["ingest_ts"].replace(minute=0, second=0, microsecond=0)
        for stage, (start, end) in {
            "parse": epoch_millis[:2],
            "deliver": epoch_millis[1:],
            "total": epoch_millis[::2],
        }.items():
            lags_by_group[row["source_topic"], hour, stage].append(
                None if None in (start, end) else end - start
            )
    result = rows_of(run_checked_query(monitoring.stage_lag_stream, spark, folder))
    assert len(result) == len(lags_by_group)
    for row in result:
        nullable_lags = lags_by_group.pop(
            (row["source_topic"], row["hour_start"], row["stage"])
        )
        lags = sorted(lag for lag in nullable_lags if lag is not None)
        counts = row["measured_count"], row["unmeasured_count"]
        assert (*counts, row["max_lag_ms"]) == (
            len(lags),
            nullable_lags.count(None),
            max(lags, default=None),
        )
        for quantile, actual in ((0.5, row["p50_lag_ms"]), (0.95, row["p95_lag_ms"])):
            within_tolerance = [
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - quantile * len(lags)) <= len(lags) / 100 + 1
            ]
            assert actual in (within_tolerance or [None])


def test_compaction_keeps_all_rows_in_one_file_per_hour(spark, folder, sql):
    result = run_checked_query(storage.compact_hour_partitions, spark, folder)
    aggregates = "count(*) AS record_count, count(DISTINCT mmsi) AS mmsi_count, min(seq) AS min_seq, max(seq) AS max_seq"
    expected = sql(
        f"SELECT hour_path, {aggregates}, 1 AS files_after FROM ({storage_sql.RECORD_PARTITIONS}) GROUP BY 1"
    )
    assert_rows(result.drop("files_before"), expected)
    assert not result.filter("files_before > 1").isEmpty()
