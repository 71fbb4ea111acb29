"""Decode accepted messages into the wide record schema using a table of bit layouts (ITU-R M.1371)."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, substring

from wakeline.functions import bits
from wakeline.functions.bits import BitField, BooleanField, NumericField, TextField
from wakeline.operators.lines import with_tags
from wakeline.schemas import EXTRA_FIELDS, RECORD_FIELDS, build_typed_projection

# Raw coordinate units per degree: ten-thousandths of a minute (fine) and tenths of a minute (coarse).
FINE_UNITS_PER_DEGREE = 600_000
COARSE_UNITS_PER_DEGREE = 600


@dataclass(frozen=True)
class Layout:
    """Fields present in the given message ``types`` if the ``when`` predicate holds. String fields are raw SQL."""

    types: tuple[int, ...]
    fields: dict[str, BitField | str]
    when: str = "true"


def _position_fields(
    start_bit: int, longitude_bits: int = 28, units: int = FINE_UNITS_PER_DEGREE
) -> dict[str, BitField]:
    """Define a longitude field at ``start_bit``, followed by a latitude field that is one bit shorter."""
    latitude_start = start_bit + longitude_bits
    return {
        "longitude": NumericField(
            start_bit, latitude_start - 1, signed=True, divisor=units
        ),
        "latitude": NumericField(
            latitude_start,
            latitude_start + longitude_bits - 2,
            signed=True,
            divisor=units,
        ),
    }


def _dimension_fields(start_bit: int) -> dict[str, BitField]:
    return {
        "dimension_to_bow": NumericField(start_bit, start_bit + 8),
        "dimension_to_stern": NumericField(start_bit + 9, start_bit + 17),
        "dimension_to_port": NumericField(start_bit + 18, start_bit + 23),
        "dimension_to_starboard": NumericField(start_bit + 24, start_bit + 29),
    }


HEADER = {
    "message_id": NumericField(0, 5),
    "repeat_indicator": NumericField(6, 7),
    "mmsi": NumericField(8, 37),
}

_CLASS_A = {
    "nav_status": NumericField(38, 41),
    "rate_of_turn_raw": NumericField(42, 49, signed=True),
    "sog": NumericField(50, 59, divisor=10),
    "position_accuracy": NumericField(60, 60),
    **_position_fields(61),
    "cog": NumericField(116, 127, divisor=10),
    "true_heading": NumericField(128, 136),
    "utc_second": NumericField(137, 142),
    "maneuver_indicator": NumericField(143, 144),
    "raim_flag": BooleanField(148, 148),
}
_STATIC_VOYAGE = {
    "imo_number": NumericField(40, 69),
    "call_sign": TextField(70, 111),
    "vessel_name": TextField(112, 231),
    "ship_type": NumericField(232, 239),
    **_dimension_fields(240),
    "position_fix_type": NumericField(270, 273),
    "eta_month": NumericField(274, 277),
    "eta_day": NumericField(278, 282),
    "eta_hour": NumericField(283, 287),
    "eta_minute": NumericField(288, 293),
    "draught": NumericField(294, 301, divisor=10),
    "destination": TextField(302, 421),
    "dte_flag": BooleanField(422, 422, true_bit=0),
}
_CLASS_B = {
    "sog": NumericField(46, 55, divisor=10),
    "position_accuracy": NumericField(56, 56),
    **_position_fields(57),
    "cog": NumericField(112, 123, divisor=10),
    "true_heading": NumericField(124, 132),
}
_CLASS_B_EQUIPMENT = {
    "utc_second": NumericField(133, 138),
    "cs_unit": BooleanField(141, 141),
    "display_flag": BooleanField(142, 142),
    "dsc_flag": BooleanField(143, 143),
    "band_flag": BooleanField(144, 144),
    "message22_flag": BooleanField(145, 145),
    "assigned_mode": BooleanField(146, 146),
    "raim_flag": BooleanField(147, 147),
}
_AID_TO_NAVIGATION = {
    "type_of_aids_to_nav": NumericField(38, 42),
    "vessel_name": TextField(43, 162),
    "position_accuracy": NumericField(163, 163),
    **_position_fields(164),
    "off_position": BooleanField(259, 259),
}
_PART_NUMBER = NumericField(38, 39)
_STATIC_PART_B = {
    "ship_type": NumericField(40, 47),
    "vendor_id": TextField(48, 89, trimmed=False),
    "call_sign": TextField(90, 131),
    **_dimension_fields(132),
}
_LONG_RANGE = {
    "position_accuracy": NumericField(38, 38),
    "raim_flag": BooleanField(39, 39),
    "nav_status": NumericField(40, 43),
    **_position_fields(44, longitude_bits=18, units=COARSE_UNITS_PER_DEGREE),
    "sog": NumericField(79, 84),
    "cog": NumericField(85, 93),
    "gnss_position_status": BooleanField(94, 94),
}


def standard_layouts(beacon_units: int = FINE_UNITS_PER_DEGREE) -> list[Layout]:
    """Return the layouts of all message types that have fields beyond the header.

    Correction beacons (type 17) send coarse coordinates, but existing record tables store them divided by
    ``FINE_UNITS_PER_DEGREE``, so that remains the default. Pass ``COARSE_UNITS_PER_DEGREE`` for true degrees.
    """
    aircraft_position = _position_fields(61)
    has_valid_position = f"abs({aircraft_position['longitude'].sql()}) <= 180 AND abs({aircraft_position['latitude'].sql()}) <= 90"
    return [
        Layout((1, 2, 3), _CLASS_A),
        Layout((4,), _position_fields(79)),
        Layout((5,), _STATIC_VOYAGE),
        Layout(
            (6,),
            {
                "dac": NumericField(72, 81),
                "fid": NumericField(82, 87),
                "data_bits": bits.bits_to_end("digits", 88),
            },
        ),
        Layout(
            (8,),
            {
                "dac": NumericField(40, 49),
                "fid": NumericField(50, 55),
                "data_bits": bits.bits_to_end("digits", 56),
            },
        ),
        Layout(
            (9,),
            {"sog": NumericField(50, 59), "cog": NumericField(116, 127, divisor=10)},
        ),
        Layout((9,), aircraft_position, when=has_valid_position),
        Layout((12,), {"safety_text": bits.text_to_end("digits", 72)}),
        Layout((14,), {"safety_text": bits.text_to_end("digits", 40)}),
        Layout((17,), _position_fields(40, longitude_bits=18, units=beacon_units)),
        Layout((18, 19), _CLASS_B),
        Layout((18,), _CLASS_B_EQUIPMENT),
        Layout(
            (19,),
            {"vessel_name": TextField(143, 262), "ship_type": NumericField(263, 270)},
        ),
        Layout((21,), _AID_TO_NAVIGATION),
        Layout((24,), {"part_number": _PART_NUMBER}),
        Layout(
            (24,), {"vessel_name": TextField(40, 159)}, when=f"{_PART_NUMBER.sql()} = 0"
        ),
        Layout((24,), _STATIC_PART_B, when=f"{_PART_NUMBER.sql()} != 0"),
        Layout((27,), _LONG_RANGE),
    ]


LAYOUTS = standard_layouts()


def decode(
    screened_df: DataFrame,
    message_types: Collection[int] | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Decode accepted messages into records, optionally filtered by ``message_types``. Supports batch and streaming.

    Values are kept as sent, including "unavailable" sentinels; they are checked later, during validation.
    """
    accepted_df = screened_df.filter("drop_reason IS NULL")
    if message_types is not None:
        accepted_df = accepted_df.filter(
            substring("payload", 1, 1).isin(
                *(bits.ARMOUR_ALPHABET[type_id] for type_id in message_types)
            )
        )
        layouts = [
            layout for layout in layouts if set(layout.types) & set(message_types)
        ]
    return decode_fields(accepted_df, ["seq", "ingest_ts"], layouts)


def decode_fields(
    screened_df: DataFrame,
    passthrough_columns: Sequence[str],
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Select ``passthrough_columns`` and the decoded record fields. Payload fields are null for rejected messages."""
    fields = [
        *HEADER.values(),
        *(field for layout in layouts for field in layout.fields.values()),
    ]
    last_bit = max(field.last for field in fields if isinstance(field, BitField))
    field_exprs = {
        name: field.sql() for name, field in HEADER.items()
    } | _build_field_expressions(layouts)
    field_exprs |= {
        "received_timestamp": "received_timestamp",
        "source_station": "source_station",
        "source_topic": "topic",
    }
    return (
        with_tags(screened_df, get("lines", 0))
        .selectExpr("*", f"{bits.payload_to_hex('payload')} AS digits")
        .selectExpr("*", *bits.word_columns("digits", last_bit))
        .selectExpr("*", f"{HEADER['message_id'].value()} AS message_type")
        .selectExpr(
            *passthrough_columns,
            *build_typed_projection(RECORD_FIELDS | EXTRA_FIELDS, field_exprs),
        )
    )


def _build_field_expressions(layouts: Sequence[Layout]) -> dict[str, str]:
    """Build one CASE expression per field that decodes it according to the message type's layout."""
    branches: dict[str, list[str]] = {}
    for layout in layouts:
        condition = (
            f"message_type IN ({', '.join(map(str, layout.types))}) AND {layout.when}"
        )
        for name, field in layout.fields.items():
            value_sql = field.sql() if isinstance(field, BitField) else field
            branches.setdefault(name, []).append(f"WHEN {condition} THEN {value_sql}")
    return {name: f"CASE {' '.join(cases)} END" for name, cases in branches.items()}
