"""Tests for validation boundary values, code lists, range rules and strict JSON parsing."""

import logging
import math

import pytest
from pyspark.sql.functions import col, to_json

from tests.plain import records as plain
from tests.support import (
    VESSEL_MMSI,
    assert_rows,
    column,
    make_df,
    with_arrival_metadata,
    rows_of,
)
from wakeline.operators.code_lists import (
    MAX_INLINE_ENTRIES,
    CodeLists,
    expand_code_ranges,
    label_codes,
    read_rule_file,
)
from wakeline.operators.json_records import (
    PARSED_FIELDS,
    fields_from_messages,
    from_messages,
)
from wakeline.operators.plain_json import parse_plain_json
from wakeline.operators.validation import find_range_violations, validate
from wakeline.plans.shapes import join_array

BOUNDARY_VALUES = {
    "mmsi": [None, -100_000_000, 99_999_999, 100_000_000, 999_999_999, 10**9],
    "latitude": [-90.1, -90, 90, 91, math.nan, math.inf],
    "longitude": [-180.1, -180, 180, 181, math.nan],
    "sog": [-0.1, 0, 102.2, 102.25, 102.3, 102.4, math.nan],
    "cog": [-0.1, 0, 359.9, 359.95, 360, 360.1, math.nan],
    "true_heading": [-1, 0, 359, 360, 511, 512],
    "rate_of_turn_raw": [-129, -128, 127, 128],
    "nav_status": [-1, 0, 15, 16],
    "maneuver_indicator": [2, 3],
    "utc_second": [-1, 0, 63, 64],
    "imo_number": [-(2**63), -1, 0, 12, 13, 1234567, 1234568, 12345674, 2**63 - 1],
    "draught": [-0.1, 0, 25.5, 25.6, math.nan],
    "ship_type": [0, 99, 100],
}
CODE_LIST_ENTRIES = [
    ("nav_status", "0-15"),
    ("maneuver_indicator", "0-2"),
    ("ship_type", "0-99"),
]


def entries(code_ranges):
    return [
        {
            "entry_no": entry_no,
            "rule_set": "current",
            "enum_key": key,
            "code_text": text,
            "code_label": text,
        }
        for entry_no, (key, text) in enumerate(code_ranges)
    ]


@pytest.mark.parametrize(
    "inline_entries", [MAX_INLINE_ENTRIES, 0], ids=["inlined", "joined"]
)
def test_validation_rules_at_boundary_values(spark, inline_entries):
    message_types = [
        {"message_id": message_id} for message_id in (None, 1, 3, 4, 5, 18, 19, 27)
    ]
    message_types += [
        {"message_id": 24, "part_number": part} for part in (None, 0, 1, 2)
    ]
    cases = [
        {name: value} for name, values in BOUNDARY_VALUES.items() for value in values
    ]
    cases.append({name: values[-1] for name, values in BOUNDARY_VALUES.items()})
    rows = with_arrival_metadata(
        [
            {"mmsi": VESSEL_MMSI} | message_type | case
            for message_type in message_types
            for case in cases
        ]
    )
    code_lists = CodeLists(
        make_df(spark, "rule_enums", entries(CODE_LIST_ENTRIES)),
        inline_entries=inline_entries,
    )
    validated_df = validate(make_df(spark, "ais_records", rows), code_lists)
    result_df = validated_df.select("seq", join_array("violations"), "record_quality")
    assert_rows(
        result_df,
        [
            row | plain.validate(row, plain.build_code_sets(entries(CODE_LIST_ENTRIES)))
            for row in rows
        ],
    )


def test_stored_records_can_be_revalidated(spark):
    record_df = make_df(
        spark,
        "ais_records",
        with_arrival_metadata(
            [{"mmsi": VESSEL_MMSI, "message_id": 19, "ship_type": 70}]
        ),
    )
    stored_df = validate(record_df, CodeLists(make_df(spark, "rule_enums", [])))
    assert column(stored_df, "record_quality") == ["WARN"]
    assert column(validate(stored_df, CodeLists.standard(spark)), "record_quality") == [
        "GOOD"
    ]


def test_expands_code_ranges_and_skips_invalid_entries(spark):
    code_texts = ["1-3", "+2", "-1", "007", "2147483646-2147483647"]
    code_texts += ["9-8", "4 - 5", " 6", "3.0", "0x10", "2147483648", "5\n"]
    expanded_rows = rows_of(
        expand_code_ranges(
            make_df(
                spark, "rule_enums", entries([("list", text) for text in code_texts])
            )
        )
    )
    max_int_labels = dict.fromkeys([2147483646, 2147483647], "2147483646-2147483647")
    labels = {row["code"]: row["code_label"] for row in expanded_rows}
    assert labels == {1: "1-3", 2: "+2", 3: "1-3", -1: "-1", 7: "007"} | max_int_labels


def test_large_code_range_is_fully_expanded(spark):
    assert (
        expand_code_ranges(
            make_df(spark, "rule_enums", entries([("list", "1-200000")]))
        ).count()
        == 200_000
    )


def test_rule_file_preserves_keys_and_labels_verbatim(spark, tmp_path):
    (tmp_path / "rules.yml").write_text(
        'enums:\n  nav_status:\n    "0-9": any\n    010: no\n    default: other\n'
    )
    code_lists = CodeLists(read_rule_file(spark, f"{tmp_path}/rules.yml"))
    records_df = make_df(
        spark,
        "ais_records",
        with_arrival_metadata([{"nav_status": code} for code in (8, 10, 11, None)]),
    )
    labelled_df = label_codes(records_df, code_lists)
    assert column(labelled_df, "nav_status_label") == ["any", "no", None, None]
    assert column(labelled_df, "unknown_codes") == [0, 0, 1, 0]


@pytest.mark.parametrize(
    "content", [None, b"enums: [unclosed", b"ranges: {}", b"\xff\xfe"]
)
def test_missing_or_invalid_rule_file_warns_and_returns_empty_code_lists(
    spark, tmp_path, caplog, content
):
    if content:
        (tmp_path / "rules.yml").write_bytes(content)
    with caplog.at_level(logging.WARNING):
        code_lists = CodeLists(read_rule_file(spark, f"{tmp_path}/rules.yml"))
    assert "cannot be read" in caplog.text
    record_df = make_df(
        spark,
        "ais_records",
        with_arrival_metadata(
            [{"mmsi": VESSEL_MMSI, "message_id": 27, "nav_status": 0}]
        ),
    )
    assert column(validate(record_df, code_lists), "violations") == [
        ["NAV_STATUS_ENUM"]
    ]


def test_standard_code_lists_cover_standard_codes(spark):
    rows = with_arrival_metadata(
        [
            {"ship_type": code, "nav_status": code % 16, "maneuver_indicator": code % 3}
            for code in range(101)
        ]
    )
    labelled_df = label_codes(
        make_df(spark, "ais_records", rows), CodeLists.standard(spark)
    )
    assert column(labelled_df, "unknown_codes") == [0] * 100 + [1]


def test_range_rules_handle_edge_cases(spark):
    base_rule = {"field_name": "sog", "min_value": 1.0, "max_value": 2.0}
    rules = [
        base_rule | {"rule_id": 1, "reserved_values": [None, 9.0], "allow_null": False},
        base_rule | {"rule_id": 2, "message_ids": []},
        base_rule | {"rule_id": 3, "message_ids": [None, 5]},
        base_rule | {"rule_id": 4, "field_name": "SOG"},
        base_rule | {"rule_id": 5, "field_name": "vessel_name", "allow_null": False},
    ]
    records_df = make_df(
        spark,
        "ais_records",
        with_arrival_metadata(
            [{"sog": sog} for sog in (None, 0, 1, 2, 3, 9, math.nan)]
        ),
    )
    violations_df = find_range_violations(
        records_df, make_df(spark, "rule_ranges", rules)
    )
    actual = sorted(
        (row["seq"], row["rule_id"], row["failure"]) for row in rows_of(violations_df)
    )
    assert actual == [
        (1, 1, "MISSING"),
        (2, 1, "BELOW"),
        (5, 1, "ABOVE"),
        (7, 1, "ABOVE"),
    ]


def test_json_is_parsed_strictly(spark):
    # Synthetic message bodies, most of them intentionally malformed.
    valid_body = '{"mmsi": 7}'
    structure_cases = [
        None,
        "",
        " ",
        "{}",
        " {\n} ",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{valid_body}]",
    ]
    structure_cases += [valid_body[:-1], "{'mmsi': 7}", "{mmsi: 7}"]
    structure_cases += [
        valid_body + suffix
        for suffix in (
            "x",
            "}",
            ",",
            valid_body,
            f",{valid_body}",
            "]}",
            ',{"end mark": 0}]}',
            "\r\n",
        )
    ]
    structure_cases += [
        '{"MMSI": "x", "other": {"mmsi": []}}',
        '{"mmsi": 1, "mmsi": 2}',
    ]
    structure_cases += ['{"unparsed": 1, "callSign": "a\\u0000é"}']
    values = ["1", "-0.5", "1.0", "1e2", "01", "2147483648", "9223372036854775808"]
    values += ["null", "true", "NaN", '"NaN"', '"1"', '""']
    values += [
        '"true"',
        "[]",
        "[1]",
        '["a", "b"]',
        '["a", null]',
        '["a", 1]',
        "[null]",
        '[["a"]]',
        "{}",
    ]
    values += [
        "false",
        "1e999",
        "-1e999",
        '"9V1"',
        '"a\\n1"',
        '["1", "true"]',
        '["a", false]',
        '"null"',
    ]
    values += ['{"asm_type": "meteo"}', '{"asm_type": 1}', '{"asm_type": null}']
    keys = [
        "messageId",
        "mmsi",
        "sog",
        "raimFlag",
        "vesselName",
        "violations",
        "asmData",
        "unknownKey",
    ]
    type_cases = [f'{{"{key}": {value}, "cog": 3}}' for key in keys for value in values]
    rows = with_arrival_metadata(
        [{"body": body} for body in structure_cases + type_cases]
    )
    parsed_df = from_messages(make_df(spark, "ingest_feed", rows)).withColumn(
        "violations", join_array("violations")
    )
    assert_rows(
        parsed_df,
        [row | plain.parse_record(row["body"], PARSED_FIELDS) for row in rows],
    )


def test_fast_path_accepts_only_simple_valid_json(spark):
    # Synthetic message bodies, some of them intentionally malformed.
    bodies = [
        '{"a":1,"b":"x"}',
        '{"a":1,"b":2}',
        None,
        '{"b":null}',
        '{"a":1}x',
        '{"a":1,"c":1}',
        '{"a": -5}',
    ]
    messages_df = make_df(
        spark, "ingest_feed", with_arrival_metadata([{"body": body} for body in bodies])
    ).coalesce(1)
    parsed_rows = messages_df.select(
        to_json(parse_plain_json(col("body"), {"a": "int", "b": "string"}, ["a"]))
    ).collect()
    assert [row[0] for row in parsed_rows] == [
        '{"a":1}',
        None,
        None,
        "{}",
        None,
        None,
        '{"a":-5}',
    ]


@pytest.mark.parametrize(
    "last", ['{"mmsi":1}', '{"mmsi":1,"mmsi":2}', '{"mmsi":1,"mmsi":null}']
)
def test_parsing_selected_fields_matches_full_parse(spark, last):
    # Synthetic message bodies, most of them intentionally malformed.
    structure_cases = [
        None,
        "",
        "{}",
        "[]",
        '{"mmsi":7,}',
        '{"mmsi":7}{"mmsi":8}',
        '{"mmsi":7}\n',
        '{"cog":"x","cog":1}',
    ]
    values = [
        "1",
        "-0",
        "-0.0",
        "1.0",
        "1.5E-4",
        "0.30000000000000004",
        "01",
        "1.",
        "2147483648",
        "9" * 19,
        "1e999",
    ]
    values += [
        "null",
        "true",
        "NaN",
        '"1"',
        '""',
        '"é"',
        '"a\\"b"',
        '"a\tb"',
        '"2025-12-31"',
    ]
    values += [
        "[]",
        '["a","b"]',
        '["a",null]',
        "[1]",
        "{}",
        '{"asm_type":"meteo"}',
        '{"asm_type":1}',
    ]
    keys = [
        "messageId",
        "mmsi",
        "sog",
        "raimFlag",
        "vesselName",
        "violations",
        "asmData",
    ]
    keys += ["shipType", "imoNumber", "draught", "dteFlag", "callSign", "unknownKey"]
    bodies = [
        *structure_cases,
        *(f'{{"{key}":{value},"latitude":3}}' for key in keys for value in values),
        last,
    ]
    messages_df = make_df(
        spark, "ingest_feed", with_arrival_metadata([{"body": body} for body in bodies])
    ).coalesce(1)
    fields = [
        "message_id",
        "mmsi",
        "sog",
        "latitude",
        "raim_flag",
        "vessel_name",
        "violations",
        "asm_type",
    ]
    projected_df = fields_from_messages(messages_df, fields)
    assert list(map(repr, projected_df.collect())) == list(
        map(repr, from_messages(messages_df)[projected_df.columns].collect())
    )
