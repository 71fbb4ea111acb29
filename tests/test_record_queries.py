"""Compare decoded-record and JSON queries that have no reference SQL with a pure-Python reference implementation."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

from tests.plain import records as plain_records
from tests.support import run_checked_query, assert_rows, instant, rows_of
from wakeline.plans import monitoring, records


def hour_of(row):
    return row["ingest_ts"].replace(minute=0, second=0, microsecond=0)


def filter_position_reports(rows):
    return [
        row for row in rows if row.get("message_id") in plain_records.POSITION_TYPES
    ]


def test_application_payloads_match_reference(spark, folder, plain):
    expected = [
        row | plain_records.decode_application_payload(row)
        for row in plain["ais_records"]
    ]
    assert_rows(
        run_checked_query(records.decode_application_payloads, spark, folder), expected
    )


def test_published_json_round_trips(spark, folder, plain):
    excluded_fields = ("seq", "ingest_ts", "hour_path", "asm_type", "route_type")
    expected = {}
    for row in plain_records.finish(plain["ais_records"], plain.codes):
        values = row | {
            "violations": row["violations"].split(",") if row["violations"] else []
        }
        values["type24_joined"] = row["type24_joined"] or None
        body = {
            plain_records.json_key(k): v
            for k, v in values.items()
            if v is not None and k not in excluded_fields
        }
        key = None if row["mmsi"] is None else str(row["mmsi"])
        message = {
            "body": body,
            "json_keys": ",".join(sorted(body)),
            "message_key": key,
        }
        expected[row["seq"], row["type24_joined"]] = row | message
    result_df = run_checked_query(records.publish_json_records, spark, folder)
    assert_rows(result_df.drop("body"), list(expected.values()))
    for message in rows_of(result_df):
        assert (
            json.loads(message["body"])
            == expected[message["seq"], message["type24_joined"]]["body"]
        )


def test_typed_json_records_match_reference(spark, folder, plain):
    assert_rows(run_checked_query(records.read_ingest_json, spark, folder), plain.feed)


def test_quality_filter_matches_reference(spark, folder, plain):
    expected = [
        row | plain_records.judge(row) for row in filter_position_reports(plain.feed)
    ]
    assert_rows(run_checked_query(records.gold_quality_filter, spark, folder), expected)


def test_streaming_deduplication_matches_reference(spark, folder, plain):
    expected = plain_records.deduplicate_reports(
        filter_position_reports(plain["ais_records"])
    )
    assert_rows(
        run_checked_query(records.dedup_reports_stream, spark, folder), expected
    )


def test_range_validation_matches_reference(spark, folder, plain):
    def get_failure_reason(rule, value):
        if value is None:
            return "MISSING" if rule["allow_null"] is False else None
        if value in (rule["reserved_values"] or []):
            return None
        if rule["min_value"] is not None and value < rule["min_value"]:
            return "BELOW"
        return (
            "ABOVE"
            if rule["max_value"] is not None and not value <= rule["max_value"]
            else None
        )

    rows, expected = plain["ais_records"], []
    for rule in (
        rule for rule in plain["rule_ranges"] if rule["field_name"] in rows[0]
    ):
        for row in rows:
            rule_applies = rule["message_ids"] is None or row["message_id"] in set(
                rule["message_ids"]
            ) - {None}
            if rule_applies and (
                reason := get_failure_reason(rule, value := row[rule["field_name"]])
            ):
                expected.append(
                    rule | {"seq": row["seq"], "field_value": value, "failure": reason}
                )
    assert_rows(
        run_checked_query(records.validate_range_rules, spark, folder), expected
    )


def test_approx_distinct_vessel_counts_are_within_five_percent(spark, folder, plain):
    mmsis_by_topic_period = defaultdict(list)
    first_hour_by_topic = {}
    for row in sorted(plain["ais_records"], key=hour_of):
        if row["mmsi"] is not None and (topic := row["source_topic"]) is not None:
            hour = hour_of(row)
            for period in (
                ("hour", hour),
                ("day", hour.replace(hour=0)),
                ("all", first_hour_by_topic.setdefault(topic, hour)),
            ):
                mmsis_by_topic_period[topic, period].append(row["mmsi"])
    result_rows = rows_of(
        run_checked_query(monitoring.approx_distinct_vessels, spark, folder)
    )
    assert len(result_rows) == len(mmsis_by_topic_period)
    for row in result_rows:
        mmsis = mmsis_by_topic_period[
            row["source_topic"], (row["grain"], row["period_start"])
        ]
        assert row["record_count"] == len(mmsis)
        assert abs(row["vessel_estimate"] - len(set(mmsis))) <= max(
            2, 0.05 * len(set(mmsis))
        )


def test_lag_percentiles_are_within_rank_tolerance(spark, folder, plain):
    lags_by_topic_hour = defaultdict(list)
    for row in plain["ais_records"]:
        has_valid_timestamp = plain_records.in_range(
            row["received_timestamp"], 1, plain_records.MAX_EPOCH_SECOND
        )
        if row["source_topic"] is not None and has_valid_timestamp:
            lag = (row["ingest_ts"] - instant(row["received_timestamp"])) // timedelta(
                milliseconds=1
            )
            lags_by_topic_hour[row["source_topic"], hour_of(row)].append(lag)
    result_rows = rows_of(
        run_checked_query(monitoring.ingest_lag_percentiles, spark, folder)
    )
    assert len(result_rows) == len(lags_by_topic_hour)
    for row in result_rows:
        lags = sorted(lags_by_topic_hour[row["source_topic"], row["hour_start"]])
        assert (row["record_count"], row["max_lag_ms"]) == (len(lags), lags[-1])
        assert row["late_count"] == sum(lag > 600_000 for lag in lags)
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, lag in enumerate(lags, 1)
                if lag == row[f"p{percentile}_lag_ms"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(lags)) for rank in ranks)
                <= 0.002 * len(lags) + 1
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_transmitters(
    spark, folder, plain
):
    transmitter_keys = [
        key
        for row in plain["ais_records"]
        if None not in (key := (row["source_topic"], row["mmsi"]))
    ]
    exact_counts = Counter(transmitter_keys)
    topic_totals = Counter(topic for topic, _ in transmitter_keys)
    result_rows = rows_of(
        run_checked_query(monitoring.heavy_transmitters_stream, spark, folder)
    )
    rows_by_key = {(row["source_topic"], row["mmsi"]): row for row in result_rows}
    assert rows_by_key.keys() >= {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * topic_totals[key[0]]
    }
    for key, row in rows_by_key.items():
        assert row["topic_count"] == topic_totals[key[0]]
        assert exact_counts[key] >= 0.005 * row["topic_count"]
        assert abs(row["estimated_count"] - exact_counts[key]) <= math.ceil(
            0.0025 * row["topic_count"]
        )
