"""Reference implementations of payload decoding, type 24 pairing, validation, JSON parsing and gold table upserts."""

import json
import math
import re

from tests.plain.sentences import arrival, fill, read_fields
from tests.support import instant

POSITION_TYPES = (1, 2, 3, 18, 19, 27)
MAX_EPOCH_SECOND = 253402300799

_WEATHER_LAYOUT = """wind_speed 65 71 u; wind_gust 72 78 u; wind_direction 79 87 u; wind_gust_direction 88 96 u;
    air_temp 97 107 s10; humidity 108 114 u; dew_point 115 124 s10; air_pressure 125 133 u;
    air_pressure_tendency 134 135 u; wave_height 216 223 u; wave_period 224 229 u; wave_direction 230 238 u;
    swell_height 239 246 u; swell_period 247 252 u; swell_direction 253 261 u; sea_state 262 265 u;
    water_temp 266 275 u10; precipitation 276 278 u; salinity 279 287 u10; ice 288 289 u"""
_WEATHER_SENTINELS = (
    127,
    127,
    360,
    360,
    -102.4,
    101,
    None,
    511,
    3,
    255,
    63,
    360,
    255,
    63,
    360,
    13,
    60.1,
    7,
    51.1,
    3,
)


def in_range(value, low, high):
    return value is not None and low <= value <= high


def decode_application_payload(record):
    dac, fid, bits = (record.get(name) for name in ("dac", "fid", "data_bits"))
    if None in (dac, fid, bits):
        return {}
    asm_data = None
    if (dac, fid) == (1, 11) and re.fullmatch("[01]{290,}", bits):
        fields_with_sentinels = zip(
            read_fields(bits, _WEATHER_LAYOUT).items(), _WEATHER_SENTINELS
        )
        asm_data = {"asm_type": "meteo"}
        asm_data |= {
            name: None if value == sentinel else value
            for (name, value), sentinel in fields_with_sentinels
        }
        if asm_data["air_pressure"] is not None:
            asm_data["air_pressure"] += 799
    elif (dac, fid) == (1, 28) and re.fullmatch("[01]{10,}", bits):
        asm_data = {"asm_type": "route_suggestion", "route_type": int(bits[:10], 2)}
    decoded = asm_data and {
        "asm_type": asm_data["asm_type"],
        "route_type": asm_data.get("route_type"),
        "asm_data": asm_data,
        "asm_data_json": json.dumps(asm_data, separators=(",", ":")),
    }
    return {"asm_dac": dac, "asm_fid": fid} | (decoded or {})


def pair_type24_records(records, limit=300):
    def is_same_part(previous, current):
        return (previous["part_number"] == 0) == (current["part_number"] == 0)

    parts = sorted(
        (record for record in records if record.get("part_number") is not None),
        key=arrival,
    )
    merged = []
    for earlier, later in fill(
        parts, lambda part: part["mmsi"] or 0, lambda part: 2, limit, is_same_part
    )[0]:
        part_a, part_b = (
            (earlier, later) if earlier["part_number"] == 0 else (later, earlier)
        )
        row = {
            "seq": later["seq"],
            "ingest_ts": later["ingest_ts"],
            "message_id": 24,
            "type24_joined": True,
        }
        row |= {
            name: part_a.get(name)
            for name in ("mmsi", "repeat_indicator", "vessel_name")
        }
        row |= {
            name: part_b[name]
            for name in part_b
            if name in ("ship_type", "call_sign", "vendor_id") or "dimension" in name
        }
        for name in ("source_topic", "source_station", "received_timestamp"):
            row[name] = part_b[name] if part_a[name] is None else part_a[name]
        merged.append(row)
    return [record | {"type24_joined": False} for record in records] + merged


def build_code_sets(entries, rule_set="current"):
    codes = set()
    for entry in (entry for entry in entries if entry["rule_set"] == rule_set):
        if bounds := re.fullmatch("([0-9]+)-([0-9]+)", entry["code_text"]):
            codes |= {
                (entry["enum_key"], code)
                for code in range(int(bounds[1]), int(bounds[2]) + 1)
            }
        elif re.fullmatch("[+-]?[0-9]+", entry["code_text"]):
            codes.add((entry["enum_key"], int(entry["code_text"])))
    return codes


def validate(record, codes):
    def is_out_of_range(name, low, high, *sentinels):
        return record.get(name) not in (None, *sentinels) and not in_range(
            record[name], low, high
        )

    def is_unknown_code(name):
        return record.get(name) is not None and (name, record[name]) not in codes

    imo = f"{max(record.get('imo_number') or 0, 0):07d}"
    invalid_imo = len(imo) > 7 or sum(
        int(digit) * (7 - index) for index, digit in enumerate(imo[:6])
    ) % 10 != int(imo[6])
    speed_check = ("SOG_RANGE", is_out_of_range("sog", 0, 102.2, 102.3))
    timestamp_check = ("TIMESTAMP_RANGE", is_out_of_range("utc_second", 0, 63))
    status_check = ("NAV_STATUS_ENUM", is_unknown_code("nav_status"))
    ship_type_check = ("SHIP_TYPE_ENUM", is_unknown_code("ship_type"))
    invalid_turn_rate = is_out_of_range("rate_of_turn_raw", -128, 127)
    invalid_maneuver = is_unknown_code("maneuver_indicator")
    checks_by_type = dict.fromkeys(
        (1, 2, 3),
        [
            ("ROT_RAW_RANGE", invalid_turn_rate),
            status_check,
            ("MANEUVER_ENUM", invalid_maneuver),
            timestamp_check,
        ],
    ) | {
        5: [
            ("IMO_CHECKSUM", invalid_imo),
            ("DRAUGHT_RANGE", is_out_of_range("draught", 0, 25.5)),
            ship_type_check,
        ],
        18: [speed_check, timestamp_check],
        19: [ship_type_check],
        24: [ship_type_check] if record.get("part_number") == 1 else [],
        27: [status_check],
    }
    error_checks = [
        ("MMSI_FORMAT", not in_range(record.get("mmsi"), 10**8, 10**9 - 1)),
        ("LAT_RANGE", abs(record.get("latitude") or 0) > 90),
        ("LON_RANGE", abs(record.get("longitude") or 0) > 180),
    ]
    common_checks = [
        speed_check,
        ("COG_RANGE", is_out_of_range("cog", 0, 359.9, 360)),
        ("HDG_RANGE", is_out_of_range("true_heading", 0, 359, 511)),
    ]
    violations = [
        name
        for name, failed in error_checks
        + common_checks
        + checks_by_type.get(record.get("message_id"), [])
        if failed
    ]
    quality = (
        "ERROR"
        if any(failed for _, failed in error_checks)
        else "WARN" if violations else "GOOD"
    )
    return {"violations": ",".join(violations), "record_quality": quality}


def hour_path(record):
    received = record.get("received_timestamp")
    ts = (
        instant(received)
        if in_range(received, -62135596800, MAX_EPOCH_SECOND)
        else record["ingest_ts"]
    )
    return (
        f"year={ts.year:04d}/month={ts.month:02d}/day={ts.day:02d}/hour={ts.hour:02d}"
    )


def finish(records, codes, pair_limit=300):
    """Build the parser job's output: decode payloads, pair type 24 parts, validate and add partition paths."""
    paired = pair_type24_records(
        [record | decode_application_payload(record) for record in records], pair_limit
    )
    return [
        record | validate(record, codes) | {"hour_path": hour_path(record)}
        for record in paired
    ]


def json_key(name):
    snake_case_keys = {
        key: key for key in ("safety_text", "type_of_aids_to_nav", "off_position")
    }
    camel_case = re.sub("_(.)", lambda match: match[1].upper(), name)
    return (snake_case_keys | {"utc_second": "timestamp", "data_bits": "data"}).get(
        name, camel_case
    )


def parse_json_object(body):
    """Parse ``body`` as a JSON object. Return None if it is malformed or not an object."""
    try:
        value = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_record(body, schema):
    type_checks = {
        "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
        "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) in (int, float),
        "string": lambda value: type(value) is str,
        "boolean": lambda value: type(value) is bool,
        "array<string>": lambda value: type(value) is list
        and all(type(item) is str for item in value),
    }
    parsed = parse_json_object(body)
    if parsed is None or not isinstance(parsed.get("asmData"), (dict, type(None))):
        return {"corrupt": True}
    record = {name: parsed.get(json_key(name)) for name in schema}
    record["asm_type"] = (parsed.get("asmData") or {}).get("asm_type")
    if any(
        value is not None and not type_checks[schema[name]](value)
        for name, value in record.items()
    ):
        return {"corrupt": True}
    violations = record["violations"]
    return record | {
        "corrupt": False,
        "violations": None if violations is None else ",".join(violations),
    }


def judge(report):
    scored_fields = """latitude longitude sog cog true_heading nav_status rate_of_turn_raw position_accuracy utc_second
        source_station"""
    sentinels = {"sog": 102.3, "cog": 360, "true_heading": 511}
    populated_count = sum(
        report.get(name) not in (None, sentinels.get(name))
        for name in scored_fields.split()
    )
    verdicts = {
        "TAGGED_ERROR": report.get("record_quality") == "ERROR",
        "BAD_MMSI": not in_range(report["mmsi"], 10**8, 10**9 - 1),
        "BAD_POSITION": not (
            in_range(report["latitude"], -90, 90)
            and in_range(report["longitude"], -180, 180)
        ),
        "BAD_SPEED": report["sog"] not in (None, 102.3)
        and not in_range(report["sog"], 0, 102.2),
        "NO_TIME": not in_range(report["received_timestamp"], 1, MAX_EPOCH_SECOND),
        "INCOMPLETE": populated_count < 7,
        "KEEP": True,
    }
    return {
        "completeness": populated_count / 10,
        "verdict": next(name for name, applies in verdicts.items() if applies),
    }


def upsert_positions(existing_rows, records):
    """Upsert valid position reports into the existing rows and return the gold table keyed by (mmsi, event_ts)."""
    table = {(row["mmsi"], row["event_ts"]): row for row in existing_rows}
    seen = set()
    for report in sorted(
        (record for record in records if record.get("message_id") in POSITION_TYPES),
        key=arrival,
    ):
        dedup_key = (
            report["mmsi"],
            report["received_timestamp"],
            math.floor(report["ingest_ts"].timestamp()) // 30,
        )
        if dedup_key not in seen and judge(report)["verdict"] == "KEEP":
            key = report["mmsi"], instant(report["received_timestamp"])
            if key not in table or table[key]["updated_ts"] <= report["ingest_ts"]:
                table[key] = (
                    report
                    | judge(report)
                    | {"event_ts": key[1], "updated_ts": report["ingest_ts"]}
                )
        seen.add(dedup_key)
    return table


def deduplicate_reports(reports, memory=600):
    deduplicated, last_emitted_ts = [], {}
    for report in sorted(reports, key=arrival):
        key = report["mmsi"], report["received_timestamp"]
        if (
            None in key
            or key not in last_emitted_ts
            or (report["ingest_ts"] - last_emitted_ts[key]).total_seconds() >= memory
        ):
            last_emitted_ts[key] = report["ingest_ts"]
            deduplicated.append(report)
    return deduplicated
