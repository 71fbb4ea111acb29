"""Edge-case tests for line normalization, validation and decoding. All lines are synthetic, and many are intentionally corrupted."""

import random

import pytest
from pyspark.sql.functions import col

from tests.plain import records as plain_records
from tests.plain import sentences as plain
from tests.support import (
    assert_rows,
    timestamp_at,
    column,
    make_df,
    with_arrival_metadata,
    rows_of,
)
from wakeline.operators import lines
from wakeline.operators.assembly import assemble
from wakeline.operators.dead_letters import revalidate_dead_letters
from wakeline.operators.decoding import (
    COARSE_UNITS_PER_DEGREE,
    decode,
    standard_layouts,
)
from wakeline.operators.payloads import with_application_data
from wakeline.operators.screening import message_type_prefilter, payload_bits, screen

# Type 1 from MMSI 211000001 at 12.3 knots, 1.5 degrees west and 54.25 degrees north.
POSITION_BITS = f"{1:06b}00{211000001:030b}{0:012b}{123:010b}0{2**28 - 900_000:028b}{32_550_000:027b}".ljust(
    168, "0"
)
(POSITION,) = plain.encode(POSITION_BITS)

SNIPPETS = [
    *("\\", "\\\\", "\\r:9", "\\c:17", "c:-4", "c:99999999999999999999"),
    *("s:", "s: Quay ", "és:x", "𝐀c:8", "_c:1", "*", "*5", "*5A"),
    *(",", ",,", "!AIV", "\0", " ", "\t", "\r\n", "\x1f", "\x7f"),
    *("\x85", "\xa0", "\u2003", "\u2007", "\u2028", "\u3000"),
    *("2", "+2", "-1", "2147483648", "٢", "1.0", "é", "🚢", "x" * 300),
]


def raw_lines(texts):
    return with_arrival_metadata(
        [{"topic": "coast", "raw_text": text} for text in texts]
    )


def generate_corrupted_lines(message_count):
    rng = random.Random(11)
    tag_prefixes = [
        "",
        "\\c:1767225600,s:QUAY\\",
        "\\\\s:QUAY\\\\",
        "\\r:1\\c:5\\",
        "\\r:1\\",
        "\\s:QUAY*5",
        "\\s:QUAY*5A",
    ]
    for _ in range(message_count):
        for text in plain.encode(
            POSITION_BITS, rng.choice([10, 20, 60, 60]), rng.randrange(2)
        ):
            text = rng.choice(tag_prefixes) + text
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                offset = rng.choice(
                    [0, len(text), rng.randrange(len(text) + 1), text.find("VDM,") + 4]
                )
                text = (
                    text[:offset]
                    + rng.choice(SNIPPETS)
                    + text[offset + rng.randrange(2) :]
                )
            yield text


def expected_validated_messages(raw_rows):
    return [
        message | plain.validate_message(message["lines"])
        for message in plain.assemble_messages(plain.parse_lines(raw_rows))[0]
    ]


def test_position_report_decodes_to_known_values(spark):
    (record,) = rows_of(
        decode(
            screen(
                assemble(
                    make_df(
                        spark, "raw_lines", raw_lines([f"\\s:QUAY,c:99\\{POSITION}"])
                    )
                )
            )
        )
    )
    expected = {
        "mmsi": 211000001,
        "sog": 12.3,
        "longitude": -1.5,
        "latitude": 54.25,
        "vessel_name": None,
    }
    assert (
        record.items()
        >= (expected | {"received_timestamp": 99, "source_station": "QUAY"}).items()
    )


def test_corrupted_lines_do_not_fail_the_job(spark):
    raw_rows = raw_lines(
        [None, "", " \0\u3000", "\xa0", "\\", "\\s:", *generate_corrupted_lines(2500)]
    )
    raw_df = make_df(spark, "raw_lines", raw_rows)
    expected = plain.parse_lines(raw_rows)
    normalized_df = lines.normalize(raw_df)
    assert_rows(
        lines.with_tags(lines.with_headers(normalized_df), col("line")), expected
    )
    assert_rows(lines.verify_lines(normalized_df), expected)
    result_df = screen(assemble(raw_df)).select(
        "seq", "lines", "drop_reason", payload_bits().alias("payload_bits")
    )
    assert_rows(result_df, expected_validated_messages(raw_rows))


def test_decodes_random_payloads_across_types_and_lengths(spark):
    rng, sentences = random.Random(5), []
    for message_type in range(30):
        for bit_count in [
            *range(36, 170),
            *range(170, 430, 7),
            262,
            263,
            421,
            422,
            423,
            424,
            1008,
            3000,
        ]:
            bits = (
                f"{message_type:06b}{rng.getrandbits(bit_count - 6):0{bit_count - 6}b}"
            )
            sentences += plain.encode(bits, sequence_id=bit_count % 10)
    raw_rows = raw_lines(sentences)
    expected = [
        plain.decode(message)
        for message in expected_validated_messages(raw_rows)
        if not message["drop_reason"]
    ]
    assert_rows(
        decode(screen(assemble(make_df(spark, "raw_lines", raw_rows)))), expected
    )


def test_first_failed_check_sets_drop_reason(spark):
    payload = POSITION.split(",")[5]
    cases = [
        ([POSITION], None),
        (
            [
                plain.with_checksum("AIVDM,2,1,0,A,,0"),
                plain.with_checksum(f"AIVDM,2,2,0,A,{payload},0"),
            ],
            None,
        ),
        ([], "MALFORMED"),
        (None, "MALFORMED"),
        (["$" + POSITION[1:]], "MALFORMED"),
        ([POSITION[:-3]], "BAD_CHECKSUM"),
        ([POSITION, POSITION], "BAD_FRAGMENTS"),
        ([plain.with_checksum(f"AIVDM,1,1,,A,{payload}é,0")], "BAD_PAYLOAD"),
        (plain.encode(POSITION_BITS[:37]), "BAD_PAYLOAD"),
        (plain.encode("011100" + POSITION_BITS[6:]), "UNKNOWN_TYPE"),
    ]
    messages_df = make_df(
        spark,
        {"seq": "bigint", "lines": "array<string>"},
        with_arrival_metadata([{"lines": sentences} for sentences, _ in cases]),
    )
    assert column(screen(messages_df), "drop_reason") == [reason for _, reason in cases]
    assert column(screen(messages_df, verify_checksums=False), "drop_reason")[5] is None
    assert column(messages_df.filter(message_type_prefilter([1])), "seq")[:2] == [1, 2]


@pytest.mark.parametrize(("pause", "messages"), [(29.999999, 1), (30, 0)])
def test_fragments_expire_exactly_at_timeout(spark, pause, messages):
    first, second = raw_lines(reversed(plain.encode(POSITION_BITS, per_line=14)))
    raw_df = make_df(
        spark,
        "raw_lines",
        [
            first | {"ingest_ts": timestamp_at(0)},
            second | {"ingest_ts": timestamp_at(pause)},
        ],
    )
    assert column(assemble(raw_df), "line_seqs") == [[2, 1]] * messages


def test_type_17_coordinate_scale_is_configurable(spark):
    raw_rows = raw_lines(plain.encode(f"{17:06b}{0:034b}{6000:018b}{30_000:017b}"))
    validated_df = screen(assemble(make_df(spark, "raw_lines", raw_rows)))
    assert column(decode(validated_df), "latitude") == [0.05]
    assert column(
        decode(validated_df, layouts=standard_layouts(COARSE_UNITS_PER_DEGREE)),
        "latitude",
    ) == [50]


def test_weather_json_formats_temperatures_with_one_decimal(spark):
    rng = random.Random(3)
    valid_payloads = [
        f"{rng.getrandbits(97):097b}{raw_temperature:011b}{rng.getrandbits(182):0182b}"
        for raw_temperature in range(2048)
    ]
    edge_cases = [
        None,
        "",
        "1" * 9,
        "1" * 10,
        "1" * 289,
        "1" * 290,
        "0" * 290 + "2",
        "0" * 290 + "\n",
    ]
    rows = with_arrival_metadata(
        [
            {"dac": 1, "fid": fid, "data_bits": bits}
            for bits in valid_payloads + edge_cases
            for fid in (11, 28, None)
        ]
    )
    result_df = with_application_data(make_df(spark, "ais_records", rows))
    assert_rows(
        result_df, [row | plain_records.decode_application_payload(row) for row in rows]
    )


def test_dead_letter_replay_outcomes(spark):
    def make_dead_letter(*json_values, topic='"coast"'):
        return f'{{"topic": {topic}, "error": 7, "lines": [{", ".join(json_values)}]}}'

    recoverable_body = make_dead_letter(f'"\\\\s:QUAY*5A{POSITION}"')
    cases = [
        (recoverable_body, "RECOVERED"),
        (recoverable_body, "REPEAT"),
        (make_dead_letter('" "'), "MALFORMED"),
        *(
            (body, "UNREADABLE")
            for body in (
                None,
                None,
                recoverable_body + "}",
                make_dead_letter(),
                make_dead_letter("null"),
                make_dead_letter("1"),
            )
        ),
        (make_dead_letter(f'"{POSITION}"', topic="5"), "UNREADABLE"),
    ]
    revalidated_df = revalidate_dead_letters(
        make_df(
            spark,
            "dead_letters",
            with_arrival_metadata([{"body": body} for body, _ in cases]),
        )
    )
    assert column(revalidated_df, "outcome") == [outcome for _, outcome in cases]
