"""Code lists from the rule file: the allowed values of each coded field and their labels."""

import logging
from collections.abc import Mapping, Sequence
from importlib import resources

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    regexp_extract,
    sequence,
    when,
)

from wakeline.files import Files
from wakeline.functions.sentences import try_parse_int
from wakeline.runtime import lookup_table

log = logging.getLogger(__name__)

CURRENT_RULE_SET = "current"

# Rule sets with up to this many entries are inlined in the query plan; larger ones use a lookup join.
MAX_INLINE_ENTRIES = 500

_RANGE_PATTERN = r"\A([0-9]+)-([0-9]+)\z"
_CODES_PER_BLOCK = 65536


def entries_from_yaml(
    spark: SparkSession, text: str, rule_set: str = CURRENT_RULE_SET
) -> DataFrame:
    """Parse the code lists under a rule file's ``enums`` key into rows with the ``rule_enums`` table schema."""
    document = yaml.load(text, Loader=yaml.BaseLoader)
    enums = document.get("enums") if isinstance(document, dict) else None
    if not isinstance(enums, dict):
        raise ValueError("the rule file has no lists under the key 'enums'")
    entries = [
        {
            "rule_set": rule_set,
            "enum_key": enum_key,
            "code_text": code,
            "code_label": str(label),
        }
        for enum_key, codes in enums.items()
        if isinstance(codes, dict)
        for code, label in codes.items()
    ]
    schema = pa.schema(
        [
            (name, pa.string())
            for name in ("rule_set", "enum_key", "code_text", "code_label")
        ]
    )
    entry_numbers = pa.array(range(1, len(entries) + 1), pa.int64())
    return spark.createDataFrame(
        pa.Table.from_pylist(entries, schema).add_column(0, "entry_no", entry_numbers)
    )


def read_rule_file(
    spark: SparkSession, path: str, rule_set: str = CURRENT_RULE_SET
) -> DataFrame:
    """Read a YAML rule file. Return no entries if it is missing or unreadable, so ingestion can continue."""
    try:
        return entries_from_yaml(spark, Files(spark, path).read_text(), rule_set)
    except (OSError, ValueError, yaml.YAMLError) as error:
        log.warning(
            "Rule file %s cannot be read, so all code lists are empty: %s", path, error
        )
        return entries_from_yaml(spark, "enums: {}", rule_set)


def parse_code_ranges(entries: DataFrame) -> DataFrame:
    """Add inclusive ``low`` and ``high`` bounds to each entry, dropping invalid or empty ranges."""
    single_code = try_parse_int(col("code_text"))
    low, high = (
        coalesce(
            single_code,
            regexp_extract("code_text", _RANGE_PATTERN, group).try_cast("int"),
        )
        for group in (1, 2)
    )
    return entries.withColumns({"low": low, "high": high}).filter("low <= high")


def expand_code_ranges(entries: DataFrame) -> DataFrame:
    """Explode ranges to one row per rule set, list and code. Overlaps take the label of the last entry in the file."""
    block_starts = sequence(
        col("low").cast("bigint"), col("high"), lit(_CODES_PER_BLOCK)
    )
    blocks = (
        parse_code_ranges(entries)
        .withColumn("start", explode(block_starts))
        .repartition("entry_no", "start")
    )
    codes = sequence("start", least(col("start") + (_CODES_PER_BLOCK - 1), col("high")))
    return (
        blocks.withColumn("code", explode(codes.cast("array<int>")))
        .groupBy("rule_set", "enum_key", "code")
        .agg(max_by("code_label", "entry_no").alias("code_label"))
    )


class CodeLists:
    """The code lists of one rule set, loaded once and reused across tables or micro-batches."""

    def __init__(
        self,
        entries: DataFrame,
        rule_set: str = CURRENT_RULE_SET,
        inline_entries: int = MAX_INLINE_ENTRIES,
    ) -> None:
        rule_set_entries = entries.filter(col("rule_set") == rule_set)
        self._ranges = sorted(
            parse_code_ranges(rule_set_entries).take(inline_entries + 1),
            key=lambda entry: -entry.entry_no,
        )
        self._codes = (
            lookup_table(expand_code_ranges(rule_set_entries))
            if len(self._ranges) > inline_entries
            else None
        )

    @classmethod
    def standard(cls, spark: SparkSession) -> "CodeLists":
        """Load the standard AIS code lists bundled with the library."""
        return cls(
            entries_from_yaml(
                spark,
                resources.files(__package__).joinpath("standard_rules.yml").read_text(),
            )
        )

    def with_labels(
        self, records: DataFrame, enum_key_by_field: Mapping[str, str]
    ) -> DataFrame:
        """Add ``<field>_label`` for each field in ``enum_key_by_field``; null if the code is not in its list."""
        if self._codes is None:
            return records.withColumns(
                {
                    f"{field}_label": self._label(field, enum_key)
                    for field, enum_key in enum_key_by_field.items()
                }
            )
        labelled_df = records
        for field, enum_key in enum_key_by_field.items():
            codes = self._codes.filter(col("enum_key") == enum_key)
            codes = codes.selectExpr(f"code AS {field}", f"code_label AS {field}_label")
            labelled_df = labelled_df.join(codes, field, "left")
        return labelled_df.select(
            *records.columns, *(f"{field}_label" for field in enum_key_by_field)
        )

    def with_membership(self, records: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``<field>_is_listed``: whether the value is in the code list named after the field; null for nulls."""
        if self._codes is None:
            predicates = {field: self._is_listed(field) for field in fields}
            source_df = records
        else:
            predicates = {field: f"{field}_label IS NOT NULL" for field in fields}
            source_df = self.with_labels(records, {field: field for field in fields})
        membership_exprs = (
            f"IF({field} IS NULL, NULL, {predicate}) AS {field}_is_listed"
            for field, predicate in predicates.items()
        )
        return source_df.selectExpr(*records.columns, *membership_exprs)

    def _is_listed(self, field: str) -> str:
        """Build a SQL membership predicate. Overlapping and adjacent ranges are merged, usually into just one."""
        merged_ranges: list[list[int]] = []
        for low, high in sorted(
            (entry.low, entry.high) for entry in self._ranges if entry.enum_key == field
        ):
            if merged_ranges and low <= merged_ranges[-1][1] + 1:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], high)
            else:
                merged_ranges.append([low, high])
        return (
            " OR ".join(
                f"({field} >= {low} AND {field} <= {high})"
                for low, high in merged_ranges
            )
            or "false"
        )

    def _label(self, field: str, enum_key: str) -> Column:
        label = when(isnull(field), lit(None).cast("string"))
        for entry in self._ranges:
            if entry.enum_key == enum_key:
                label = label.when(
                    expr(f"{field} >= {entry.low} AND {field} <= {entry.high}"),
                    entry.code_label,
                )
        return label


# Maps each coded record field to its code list.
LABELLED_FIELDS = {
    "nav_status": "nav_status",
    "ship_type": "ship_type",
    "maneuver_indicator": "maneuver_indicator",
    "position_accuracy": "position_accuracy",
    "position_fix_type": "epfd_type",
}


def label_codes(records: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Add a readable label for every coded field, and count non-null values without one in ``unknown_codes``."""
    unknown_count_sql = " + ".join(
        f"CAST({field} IS NOT NULL AND {field}_label IS NULL AS INT)"
        for field in LABELLED_FIELDS
    )
    return code_lists.with_labels(records, LABELLED_FIELDS).withColumn(
        "unknown_codes", expr(unknown_count_sql)
    )
