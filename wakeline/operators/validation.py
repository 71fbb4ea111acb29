"""Tag records with the validation rules they violate. Filtering is left to downstream consumers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from wakeline.functions.identifiers import IMO_IS_VALID
from wakeline.operators.code_lists import CodeLists
from wakeline.runtime import lookup_table, with_column_once


@dataclass(frozen=True)
class ValidationCheck:
    """A check that flags records of the given ``types`` (default: all) when the SQL condition ``fails`` is true.

    The condition can reference the record's fields and the ``<field>_is_listed`` flags of code list fields.
    If it evaluates to null, as most conditions do for a null field, the check passes.
    """

    violation: str
    fails: str
    types: tuple[int, ...] = ()
    is_error: bool = False

    def sql(self) -> str:
        """Return a SQL expression that yields the violation name if the check fails, otherwise null."""
        type_filter = (
            f"message_id IN ({', '.join(map(str, self.types))})"
            if self.types
            else "true"
        )
        return f"IF({type_filter} AND ({self.fails}), '{self.violation}', NULL)"


def out_of_range_sql(
    field: str, low: float, high: float, unavailable: float | None = None
) -> str:
    """Return a SQL condition that is true if the field is out of range and not the ``unavailable`` sentinel."""
    return f"({field} < {low} OR {field} > {high})" + (
        "" if unavailable is None else f" AND {field} != {unavailable}"
    )


def unknown_code_sql(field: str) -> str:
    """Return a SQL condition that is true if the field's value is not in its code list."""
    return f"NOT {field}_is_listed"


_CODE_LIST_FIELDS = ("nav_status", "maneuver_indicator", "ship_type")
_CLASS_A_TYPES = (1, 2, 3)
_INVALID_SPEED = out_of_range_sql("sog", 0, 102.2, unavailable=102.3)

# Violations are reported in this order. Type 18 reports an invalid speed twice, consistent with stored tables.
STANDARD_CHECKS = (
    ValidationCheck(
        "MMSI_FORMAT",
        "mmsi IS NULL OR " + out_of_range_sql("mmsi", 100_000_000, 999_999_999),
        is_error=True,
    ),
    ValidationCheck(
        "LAT_RANGE",
        out_of_range_sql("latitude", -90, 90) + " AND NOT isnan(latitude)",
        is_error=True,
    ),
    ValidationCheck(
        "LON_RANGE",
        out_of_range_sql("longitude", -180, 180) + " AND NOT isnan(longitude)",
        is_error=True,
    ),
    ValidationCheck("SOG_RANGE", _INVALID_SPEED),
    ValidationCheck("COG_RANGE", out_of_range_sql("cog", 0, 359.9, unavailable=360)),
    ValidationCheck(
        "HDG_RANGE", out_of_range_sql("true_heading", 0, 359, unavailable=511)
    ),
    ValidationCheck(
        "ROT_RAW_RANGE", out_of_range_sql("rate_of_turn_raw", -128, 127), _CLASS_A_TYPES
    ),
    ValidationCheck(
        "NAV_STATUS_ENUM", unknown_code_sql("nav_status"), (*_CLASS_A_TYPES, 27)
    ),
    ValidationCheck(
        "MANEUVER_ENUM", unknown_code_sql("maneuver_indicator"), _CLASS_A_TYPES
    ),
    ValidationCheck("SOG_RANGE", _INVALID_SPEED, (18,)),
    ValidationCheck(
        "TIMESTAMP_RANGE", out_of_range_sql("utc_second", 0, 63), (*_CLASS_A_TYPES, 18)
    ),
    ValidationCheck("IMO_CHECKSUM", f"imo_number > 0 AND NOT {IMO_IS_VALID}", (5,)),
    ValidationCheck("DRAUGHT_RANGE", out_of_range_sql("draught", 0, 25.5), (5,)),
    ValidationCheck(
        "SHIP_TYPE_ENUM",
        unknown_code_sql("ship_type") + " AND (message_id != 24 OR part_number = 1)",
        (5, 19, 24),
    ),
)


def validate(
    df: DataFrame,
    code_lists: CodeLists,
    checks: Sequence[ValidationCheck] = STANDARD_CHECKS,
) -> DataFrame:
    """Set the ``violations`` array and ``record_quality`` (GOOD, WARN or ERROR) on a batch or streaming DataFrame."""
    df = df.drop("violations", "record_quality")
    prepared_df = code_lists.with_membership(df, _CODE_LIST_FIELDS)
    tagged_df = prepared_df.selectExpr(
        *df.columns,
        f"concat_ws(',', {', '.join(map(ValidationCheck.sql, checks))}) AS violations",
    )
    error_names = ", ".join(
        f"'{check.violation}'" for check in checks if check.is_error
    )
    violations = "split(violations, ',')"
    return tagged_df.selectExpr(
        *df.columns,
        f"IF(violations = '', array(), {violations}) AS violations",
        f"IF(violations = '', 'GOOD', IF(arrays_overlap({violations}, array({error_names})), 'ERROR', 'WARN')) AS record_quality",
    )


def find_retagged_records(
    df: DataFrame, old_code_lists: CodeLists, new_code_lists: CodeLists
) -> DataFrame:
    """Return records whose violations differ between the old and new code lists, with both sets of tags."""
    comparison_df = df
    for prefix, code_lists in (("old", old_code_lists), ("new", new_code_lists)):
        tagged_df = with_column_once(
            validate(comparison_df, code_lists),
            f"{prefix}_violations",
            col("violations"),
        )
        comparison_df = tagged_df.drop("violations").withColumnRenamed(
            "record_quality", f"{prefix}_quality"
        )
    return comparison_df.filter("old_violations != new_violations")


def find_range_violations(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per record and violated ``rule_ranges`` rule, with a failure of MISSING, BELOW or ABOVE.

    Only numeric columns referenced by a rule are read; they are unpivoted and joined to the rules.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_rules_df = lookup_table(
        rules_df.filter(col("field_name").isin(numeric_cols))
    )
    rule_cols = sorted(
        row.field_name
        for row in numeric_rules_df.select("field_name").distinct().collect()
    ) or ["seq"]
    stack_args = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in rule_cols)
    failure_expr = """
        CASE WHEN field_value IS NULL THEN IF(allow_null IS FALSE, 'MISSING', NULL)
             WHEN array_contains(reserved_values, field_value) THEN NULL
             WHEN field_value < min_value THEN 'BELOW'
             WHEN field_value > max_value THEN 'ABOVE' END AS failure"""
    return (
        df.selectExpr(
            "seq",
            "message_id",
            f"stack({len(rule_cols)}, {stack_args}) AS (field_name, field_value)",
        )
        .join(numeric_rules_df, "field_name")
        .filter("message_ids IS NULL OR array_contains(message_ids, message_id)")
        .selectExpr("seq", "rule_id", "field_name", "field_value", failure_expr)
        .filter("failure IS NOT NULL")
    )
