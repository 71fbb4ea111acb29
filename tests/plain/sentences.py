"""Reference implementations for decoding raw NMEA lines into records and encoding payloads as sentences."""

import math
import re
import unicodedata
from functools import reduce
from operator import xor

WHITESPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f" + "".join(
    chr(code)
    for code in range(0x10000)
    if unicodedata.category(chr(code))[0] == "Z" and code not in (0xA0, 0x2007, 0x202F)
)
CONTROL_CHARS = "".join(map(chr, range(33)))

# Fields per message type: name, first bit, last bit and field type. A numeric suffix on the type is a scale divisor.
_CLASS_A_LAYOUT = """nav_status 38 41 u; rate_of_turn_raw 42 49 s; sog 50 59 u10; position_accuracy 60 60 u;
    longitude 61 88 s600000; latitude 89 115 s600000; cog 116 127 u10; true_heading 128 136 u; utc_second 137 142 u;
    maneuver_indicator 143 144 u; raim_flag 148 148 flag"""
_CLASS_B_LAYOUT = """sog 46 55 u10; position_accuracy 56 56 u; longitude 57 84 s600000; latitude 85 111 s600000;
    cog 112 123 u10; true_heading 124 132 u;"""
FIELD_LAYOUTS = {
    1: _CLASS_A_LAYOUT,
    2: _CLASS_A_LAYOUT,
    3: _CLASS_A_LAYOUT,
    4: "longitude 79 106 s600000; latitude 107 133 s600000",
    5: """imo_number 40 69 u; call_sign 70 111 text; vessel_name 112 231 text; ship_type 232 239 u;
        dimension_to_bow 240 248 u; dimension_to_stern 249 257 u; dimension_to_port 258 263 u;
        dimension_to_starboard 264 269 u; position_fix_type 270 273 u; eta_month 274 277 u; eta_day 278 282 u;
        eta_hour 283 287 u; eta_minute 288 293 u; draught 294 301 u10; destination 302 421 text;
        dte_flag 422 422 unset""",
    6: "dac 72 81 u; fid 82 87 u",
    8: "dac 40 49 u; fid 50 55 u",
    9: "sog 50 59 u1; longitude 61 88 s600000; latitude 89 115 s600000; cog 116 127 u10",
    17: "longitude 40 57 s600000; latitude 58 74 s600000",
    18: _CLASS_B_LAYOUT
    + """utc_second 133 138 u; cs_unit 141 141 flag; display_flag 142 142 flag; dsc_flag 143 143 flag;
        band_flag 144 144 flag; message22_flag 145 145 flag; assigned_mode 146 146 flag; raim_flag 147 147 flag""",
    19: _CLASS_B_LAYOUT + "vessel_name 143 262 text; ship_type 263 270 u",
    21: """type_of_aids_to_nav 38 42 u; vessel_name 43 162 text; position_accuracy 163 163 u; longitude 164 191 s600000;
        latitude 192 218 s600000; off_position 259 259 flag""",
    24: "part_number 38 39 u",
    27: """position_accuracy 38 38 u; raim_flag 39 39 flag; nav_status 40 43 u;
        longitude 44 61 s600; latitude 62 78 s600;
        sog 79 84 u1; cog 85 93 u1; gnss_position_status 94 94 flag""",
}
_TYPE24_PART_B_LAYOUT = """ship_type 40 47 u; vendor_id 48 89 padded; call_sign 90 131 text; dimension_to_bow 132 140 u;
    dimension_to_stern 141 149 u; dimension_to_port 150 155 u; dimension_to_starboard 156 161 u"""


def arrival(row):
    return row["ingest_ts"], row["seq"]


def normalize_line(raw, checksum="[0-9A-F]"):
    line = (raw or "").replace("\0", "").strip(WHITESPACE).replace("\\\\", "\\")
    if line.startswith("\\r:") and "\\c:" in line:
        line = line[line.index("\\c:") :]
    return re.sub(rf"(\*{checksum})!AIV", r"\1\\!AIV", line) + "\r\n" if line else None


def extract_sentence(line):
    return re.sub(r"^\\[^\\]*\\", "", line.strip(WHITESPACE)).strip(WHITESPACE)


def parse_header(line, topic):
    fields = [field.strip(CONTROL_CHARS) for field in extract_sentence(line).split(",")]
    numbers = [
        int(text)
        for text in fields[1:3]
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    ]
    if len(fields) < 5 or len(numbers) < 2:
        return {"needs_assembly": False}
    return {
        "fragment_total": numbers[0],
        "fragment_number": numbers[1],
        "sequence_id": fields[3],
        "channel": fields[4],
        "assembly_key": f"{topic}:{fields[4]}:{fields[3]}",
        "needs_assembly": numbers[0] != 1,
    }


def parse_tag_block(line, ingest_ts):
    if not line.startswith("\\"):
        return {"received_timestamp": None, "source_station": None}
    time_match = re.search(r"(?<!\w)c:(-?[0-9]+)", line)
    station_match = re.search(r"(?<!\w)s:([^*,\\]+)", line)
    has_valid_time = time_match and -(2**63) <= int(time_match[1]) < 2**63
    return {
        "received_timestamp": (
            int(time_match[1]) if has_valid_time else math.floor(ingest_ts.timestamp())
        ),
        "source_station": station_match and station_match[1].strip(CONTROL_CHARS),
    }


def verify_checksum(sentence):
    match = re.fullmatch(
        r"!([A-Z]{2}VD[MO],[0-9],[0-9],[^,*]*,[^,*]*,[^,*]*,[0-5])(?:\*([0-9a-fA-F]{2}))?",
        sentence,
    )
    if not match:
        return {"well_formed": False, "checksum_ok": False}
    stated = match[2] and int(match[2], 16)
    computed = reduce(xor, match[1].encode())
    checksums = {"stated_checksum": stated, "computed_checksum": computed}
    return checksums | {"well_formed": True, "checksum_ok": stated == computed}


def parse_lines(raw_rows):
    """Parse the header, tag block and checksum of each non-empty line and return the rows in arrival order."""
    normalized = (
        row | {"line": line, "sentence": extract_sentence(line)}
        for row in raw_rows
        if (line := normalize_line(row["raw_text"]))
    )
    return [
        row
        | parse_header(row["line"], row["topic"])
        | parse_tag_block(row["line"], row["ingest_ts"])
        | verify_checksum(row["sentence"])
        for row in sorted(normalized, key=arrival)
    ]


def fill(rows, key, expected_size, limit, conflicts=lambda previous, current: False):
    """Buffer rows by key and return the complete and incomplete buffers. Rows must be in arrival order."""
    pending, complete, incomplete = {}, [], []
    for row in rows:
        buffer = pending.pop(key(row), [])
        if buffer and (
            (row["ingest_ts"] - buffer[-1]["ingest_ts"]).total_seconds() >= limit
            or conflicts(buffer[-1], row)
        ):
            incomplete.append(buffer)
            buffer = []
        if len(buffer) + 1 >= expected_size(row):
            complete.append([*buffer, row])
        else:
            pending[key(row)] = [*buffer, row]
    return complete, incomplete + list(pending.values())


def build_message(buffer):
    parts = sorted(buffer, key=lambda row: row.get("fragment_number"))
    return buffer[-1] | {
        "parts": parts,
        "lines": [row["line"] for row in parts],
        "line_count": len(parts),
        "line_seqs": ",".join(str(row["seq"]) for row in parts),
        "message_text": "".join(row["line"] for row in parts),
    }


def assemble_messages(lines, limit=30, key=lambda row: row["assembly_key"]):
    """Return the assembled messages and the incomplete fragment buffers."""
    fragments = [row for row in lines if row["needs_assembly"]]
    complete, incomplete = fill(
        fragments, key, lambda row: row["fragment_total"], limit
    )
    return [
        build_message(buffer)
        for buffer in complete + [[row] for row in lines if not row["needs_assembly"]]
    ], incomplete


def validate_message(lines):
    sentences = [extract_sentence(line or "") for line in lines]
    if not all(verify_checksum(sentence)["well_formed"] for sentence in sentences):
        return {"drop_reason": "MALFORMED"}
    if not all(verify_checksum(sentence)["checksum_ok"] for sentence in sentences):
        return {"drop_reason": "BAD_CHECKSUM"}
    fragments = [sentence.split(",") for sentence in sentences]
    if [(int(fields[1]), int(fields[2])) for fields in fragments] != [
        (len(sentences), n + 1) for n in range(len(sentences))
    ]:
        return {"drop_reason": "BAD_FRAGMENTS"}
    codes = [ord(character) for fields in fragments for character in fields[5]]
    bit_count = 6 * len(codes) - int(fragments[-1][6][0])
    if bit_count < 38 or not all(
        48 <= code <= 87 or 96 <= code <= 119 for code in codes
    ):
        return {"drop_reason": "BAD_PAYLOAD"}
    bits = "".join(f"{code - (56 if code > 87 else 48):06b}" for code in codes)[
        :bit_count
    ]
    if not 1 <= int(bits[:6], 2) <= 27:
        return {"drop_reason": "UNKNOWN_TYPE"}
    return {"drop_reason": None, "payload_bits": bits}


def _decode_six_bit_text(bits):
    values = (int(bits[start : start + 6], 2) for start in range(0, len(bits) - 5, 6))
    return "".join(chr(value + 64 if value < 32 else value) for value in values).split(
        "@"
    )[0]


def read_fields(bits, layout):
    record = {}
    for name, first_bit, last_bit, field_type in (
        entry.split() for entry in layout.split(";") if entry
    ):
        field_bits = bits[int(first_bit) : int(last_bit) + 1]
        if len(bits) <= int(last_bit):
            record[name] = None
        elif field_type in ("text", "padded"):
            record[name] = (
                _decode_six_bit_text(field_bits).strip(" ")
                if field_type == "text"
                else _decode_six_bit_text(field_bits)
            )
        elif field_type in ("flag", "unset"):
            record[name] = (field_bits == "1") == (field_type == "flag")
        else:
            raw_value = int(field_bits, 2) - (
                2 ** len(field_bits)
                if field_type[0] == "s" and field_bits[0] == "1"
                else 0
            )
            record[name] = (
                raw_value / int(field_type[1:]) if field_type[1:] else raw_value
            )
    return record


def decode(message):
    bits = message["payload_bits"]
    record = read_fields(bits, "message_id 0 5 u; repeat_indicator 6 7 u; mmsi 8 37 u")
    message_type = record["message_id"]
    record |= read_fields(bits, FIELD_LAYOUTS.get(message_type, ""))
    if record.get("part_number") is not None:
        record |= read_fields(
            bits,
            (
                _TYPE24_PART_B_LAYOUT
                if record["part_number"]
                else "vessel_name 40 159 text"
            ),
        )
    if record.get("fid") is not None:
        record["data_bits"] = bits[88 if message_type == 6 else 56 :]
    if message_type in (12, 14) and len(bits) >= (
        start := 72 if message_type == 12 else 40
    ):
        record["safety_text"] = _decode_six_bit_text(bits[start:])
    if message_type == 9 and (
        record["latitude"] is None
        or abs(record["latitude"]) > 90
        or abs(record["longitude"]) > 180
    ):
        record |= {"latitude": None, "longitude": None}
    metadata = {
        "seq": message["seq"],
        "ingest_ts": message["ingest_ts"],
        "source_topic": message["topic"],
    }
    return (
        record | metadata | parse_tag_block(message["lines"][0], message["ingest_ts"])
    )


def with_checksum(body):
    return f"!{body}*{reduce(xor, body.encode()):02X}"


def encode(bits, per_line=60, sequence_id=0):
    """Encode a bit string as AIVDM sentences."""
    fill_bits = -len(bits) % 6
    values = (
        int((bits + "0" * fill_bits)[start : start + 6], 2)
        for start in range(0, len(bits), 6)
    )
    payload = "".join(chr(value + (56 if value > 39 else 48)) for value in values)
    fragments = [
        payload[start : start + per_line] for start in range(0, len(payload), per_line)
    ]
    return [
        with_checksum(
            f"AIVDM,{len(fragments)},{n},{sequence_id},A,{fragment},{fill_bits if n == len(fragments) else 0}"
        )
        for n, fragment in enumerate(fragments, 1)
    ]
