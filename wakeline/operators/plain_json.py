"""A quick way through the JSON objects that are *plain*: compact and flat, with declared keys and no escapes.

One pattern proves such a body sound in all its keys, so Arrow's reader need only convert the few that are wanted.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.json import ParseOptions, ReadOptions, read_json
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length, when
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.schemas import Columns

_MAX_BODY_BYTES = 65_536
_STRING_PATTERN = r'"[ !#-\[\]-~]*"'

# For each type, its Arrow type and the values that are sure to fit it.
_TYPES = {
    "int": (pa.int32(), r"0|-?[1-9]\d{0,8}"),
    "bigint": (pa.int64(), r"0|-?[1-9]\d{0,17}"),
    "double": (
        pa.float64(),
        r"0|-?[1-9]\d{0,8}|-?(?:0|[1-9]\d{0,8})\.\d{1,20}(?:[eE]-?\d\d?)?",
    ),
    "boolean": (pa.bool_(), "true|false"),
    "string": (pa.string(), _STRING_PATTERN),
    "array<string>": (
        pa.list_(pa.string()),
        rf"\[(?:{_STRING_PATTERN}(?:,{_STRING_PATTERN})*)?\]",
    ),
}


def _build_object_pattern(declared: Columns) -> str:
    members = []
    for kind, (_, value) in _TYPES.items():
        if names := "|".join(
            re.escape(key) for key in declared if declared[key] == kind
        ):
            members.append(f'"(?:{names})": ?(?:{value}|null)')
    member = "|".join(members)
    return rf"\A\{{(?:{member})(?:, ?(?:{member}))*\}}\z"


def _parse_bodies(bodies: pa.Array, schema: pa.Schema) -> pa.Array:
    """One struct per plain body. Arrow refuses a repeated key, and then all are null."""
    lines = pc.binary_join(
        pa.ListArray.from_arrays([0, len(bodies)], bodies),
        pa.scalar(b"\n", bodies.type),
    )[0]
    options = ParseOptions(explicit_schema=schema, unexpected_field_behavior="ignore")
    try:
        table = read_json(
            pa.BufferReader(lines.as_buffer()), ReadOptions(use_threads=False), options
        )
    except pa.ArrowInvalid:
        return pa.nulls(len(bodies), pa.struct(schema))
    return table.to_struct_array().combine_chunks()


def parse_plain_json(body: Column, declared: Columns, wanted: list[str]) -> Column:
    """A struct of the ``wanted`` among the ``declared`` keys; null where the body needs a strict reading."""
    pattern = _build_object_pattern(declared)
    schema = pa.schema({key: _TYPES[declared[key]][0] for key in wanted})

    @arrow_udf(from_arrow_schema(schema))
    def values(bodies: pa.Array) -> pa.Array:
        is_plain = (
            pc.match_substring_regex(bodies, pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return _parse_bodies(bodies.filter(is_plain), schema).take(
            pa.array(is_plain.cumsum() - 1, mask=~is_plain)
        )

    return values(when(octet_length(body) <= _MAX_BODY_BYTES, body.cast("binary")))
