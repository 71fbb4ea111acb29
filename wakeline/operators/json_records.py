"""Serialize and deserialize records as JSON messages keyed by vessel, the interchange format between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wakeline.operators.strict_json import StrictJsonSchema
from wakeline.schemas import DERIVED_FIELDS, EXTRA_FIELDS, RECORD_FIELDS, Columns

# The JSON keys that are not simply the column name in camel case.
_SPECIAL_KEYS = {
    "utc_second": "timestamp",
    "data_bits": "data",
    "safety_text": "safety_text",
    "type_of_aids_to_nav": "type_of_aids_to_nav",
    "off_position": "off_position",
    "asm_type": "asmData.asm_type",
}

# Fields declared in consumer schemas but never populated by the decoder.
_RESERVED_FIELDS = ("communication_state", "unit_model_code", "serial_number")

_PUBLISHED_FIELDS = RECORD_FIELDS | EXTRA_FIELDS | DERIVED_FIELDS

PARSED_FIELDS: Columns = (
    RECORD_FIELDS
    | {
        name: data_type
        for name, data_type in DERIVED_FIELDS.items()
        if name != "asm_data_json"
    }
    | {"asm_type": "string", "processed_timestamp": "bigint"}
)


def json_key(column: str) -> str:
    """Return the JSON key for a record column."""
    head, *rest = column.split("_")
    return _SPECIAL_KEYS.get(column, head + "".join(word.capitalize() for word in rest))


# Every top-level key that a producer may send, with its type.
DECLARED_KEYS: Columns = {
    json_key(name): data_type
    for name, data_type in (
        _PUBLISHED_FIELDS | {"asm_data": "variant", "processed_timestamp": "bigint"}
    ).items()
}

_RECORD = StrictJsonSchema(
    {json_key(name): data_type for name, data_type in PARSED_FIELDS.items()}
)


def with_camel_case_names(records: DataFrame) -> DataFrame:
    """Rename stored record columns to their JSON keys, for SQL that was written against those names."""
    renamed_df = records.withColumnsRenamed(
        {name: json_key(name) for name in RECORD_FIELDS | DERIVED_FIELDS}
    )
    return renamed_df.selectExpr(
        "*", *(f"CAST(NULL AS INT) AS {json_key(name)}" for name in _RESERVED_FIELDS)
    )


def to_messages(
    records: DataFrame, processed_timestamp: int | None = None
) -> DataFrame:
    """Serialize each paired and validated record as a topic message, adding ``processed_timestamp`` (seconds) if given.

    Null fields are omitted, but nulls inside ``asmData`` are preserved so that every weather report has all keys.
    """
    field_exprs = {name: name for name in _PUBLISHED_FIELDS}
    field_exprs |= {
        "type24_joined": "IF(type24_joined, true, NULL)",
        "asm_data": "parse_json(asm_data_json)",
    }
    if processed_timestamp is not None:
        field_exprs["processed_timestamp"] = f"{processed_timestamp}L"
    struct_args = ", ".join(
        f"'{json_key(name)}', {expr}" for name, expr in field_exprs.items()
    )
    return records.selectExpr(
        "seq",
        "ingest_ts",
        "CAST(mmsi AS STRING) AS message_key",
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true')) AS body",
    )


def from_messages(messages: DataFrame) -> DataFrame:
    """Add typed record columns parsed from each message's ``body``. All are null if the body is ``corrupt``."""
    field_exprs = (
        f"{_RECORD.value(json_key(name))} AS {name}" for name in PARSED_FIELDS
    )
    return _RECORD.parse(messages).selectExpr(
        *messages.columns, "parsed IS NULL AS corrupt", *field_exprs
    )


def fields_from_messages(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse a few ``fields``, faster than ``from_messages``. A type mismatch elsewhere still marks the body corrupt."""
    return _RECORD.pick(messages, {name: json_key(name) for name in fields})
