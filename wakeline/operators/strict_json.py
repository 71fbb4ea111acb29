"""Strict parsing of JSON objects.

By default, ``from_json`` ignores trailing content after the first value and coerces any value to a string
for a string column. Either would let a corrupt message pass as valid.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    expr,
    from_json,
    get,
    isnull,
    lit,
    size,
    try_variant_get,
    when,
)

from wakeline.operators.plain_json import parse_plain_json
from wakeline.runtime import with_column_once
from wakeline.schemas import Columns, to_ddl

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_TYPES = ("string", "array<string>")


class StrictJsonSchema:
    """The declared keys of a JSON object and their types. Nested keys use dot notation: ``outer.inner``."""

    def __init__(self, key_types: Columns) -> None:
        self._keys = key_types

    def pick(self, df: DataFrame, column_to_key: Mapping[str, str]) -> DataFrame:
        """Extract the ``column_to_key`` columns from ``body`` and add a ``corrupt`` flag based on all declared keys.

        Plain bodies take the fast path. Only the rest fall back to ``parse``, which is several times as expensive.
        """
        flat_types = {
            key: data_type for key, data_type in self._keys.items() if "." not in key
        }
        plain = parse_plain_json(
            col("body"),
            flat_types,
            [key for key in column_to_key.values() if key in flat_types]
            or list(flat_types),
        )
        parsed_df = self.parse(
            with_column_once(df, "plain", plain), only=isnull("plain")
        )
        value_exprs = {
            key: f"IF(plain IS NULL, {self.value(key)}, plain.`{key}`)"
            for key in flat_types
        }
        column_exprs = (
            f"{value_exprs.get(key, self.value(key))} AS {name}"
            for name, key in column_to_key.items()
        )
        return parsed_df.selectExpr(
            *df.columns, "plain IS NULL AND parsed IS NULL AS corrupt", *column_exprs
        )

    def parse(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``parsed``, which is null unless ``body`` is exactly one object whose values match the declared types.

        It is also null for rows that fail the optional condition ``only``.
        """
        body = col("body") if only is None else when(only, col("body"))
        # Wrap the body in an array with a trailing sentinel, which comes second only if the body is a single value.
        sentinel = crc32(body.cast("binary"))
        wrapped_body = concat(
            lit('{"enclosed values":['),
            body,
            lit(',{"end mark":'),
            sentinel,
            lit("}]}"),
        )
        schema = f"`enclosed values` array<struct<{to_ddl(self._read_types())}, `end mark` variant>>, unparsed string"
        values = col("envelope")["enclosed values"]
        parsed_sentinel = try_variant_get(get(values, 1)["end mark"], "$", "bigint")
        is_single_value = (
            isnull("envelope.unparsed")
            & (size(values) == 2)
            & (parsed_sentinel == sentinel)
        )
        envelope_df = df.withColumn(
            "envelope", from_json(wrapped_body, schema, JSON_OPTIONS)
        )
        parsed_df = with_column_once(
            envelope_df, "parsed", when(is_single_value, get(values, 0))
        ).drop("envelope")
        return with_column_once(
            parsed_df, "parsed", expr(f"IF({self._texts_fit()}, parsed, NULL)")
        )

    def value(self, key: str) -> str:
        """Return a SQL expression for the value of ``key`` in ``parsed``."""
        data_type = self._keys[key]
        field_ref = self._member(key)
        return (
            f"try_variant_get({field_ref}, '$', '{data_type}')"
            if data_type in _STRING_TYPES
            else field_ref
        )

    def _read_types(self) -> Columns:
        """Return the read schema. String types are read as variants to preserve the original JSON type."""
        flat_types: Columns = {}
        nested_types: dict[str, Columns] = {}
        for key, data_type in self._keys.items():
            parent, _, name = key.rpartition(".")
            target_types = nested_types.setdefault(parent, {}) if parent else flat_types
            target_types[name] = "variant" if data_type in _STRING_TYPES else data_type
        return flat_types | {
            parent: f"struct<{to_ddl(fields)}>"
            for parent, fields in nested_types.items()
        }

    def _texts_fit(self) -> str:
        """Return a SQL predicate checking that non-null string and string-array fields contain only strings.

        Null array elements are detected by sorting, which puts them first.
        """
        checks = ["true"]
        for key, data_type in self._keys.items():
            actual_type = f"coalesce(schema_of_variant({self._member(key)}), 'VOID')"
            if data_type == "string":
                checks.append(f"{actual_type} IN ('VOID', 'STRING')")
            elif data_type == "array<string>":
                min_element = f"get(sort_array(array_append({self.value(key)}, '')), 0)"
                is_string_array = f"{actual_type} IN ('ARRAY<VOID>', 'ARRAY<STRING>') AND {min_element} IS NOT NULL"
                checks.append(f"({actual_type} = 'VOID' OR {is_string_array})")
        return " AND ".join(checks)

    @staticmethod
    def _member(key: str) -> str:
        return ".".join(f"`{name}`" for name in ("parsed", *key.split(".")))
