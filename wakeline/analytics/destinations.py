"""Fuzzy-match free-text destinations to harbours, handling codes, punctuation and misspellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from wakeline.functions.identifiers import ascii_upper
from wakeline.runtime import lookup_table

MAX_EDIT_DISTANCE = 2
MIN_NAME_LENGTH = 3


def _normalize_name(text: Column) -> Column:
    return regexp_replace(ascii_upper(text), "[^A-Z0-9]", "")


def _substring_join_key(
    col_name: str,
    name_length: Column,
    part_index: Column,
    shift: Column,
    num_parts: int,
) -> Column:
    """Build a join key from the substring at part ``part_index`` of a name of ``name_length``, offset by ``shift``."""
    start, end = (
        (name_length * (part_index + offset) / num_parts).cast("int")
        for offset in (0, 1)
    )
    return concat_ws(
        ":",
        name_length,
        part_index,
        substr(col_name, greatest(start + shift, lit(0)) + 1, end - start),
    )


def match_destinations(
    records: DataFrame, harbours: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each distinct destination with its best-matching harbour within ``max_edits`` edits, if any.

    If a name is split into ``max_edits + 1`` parts, at least one is unchanged by that many edits and stays near
    its original position. Using the parts as blocking keys therefore finds every match without a cross join.
    """
    num_parts = max_edits + 1
    part_indices = sequence(lit(0), lit(max_edits))
    offsets = sequence(lit(-max_edits), lit(max_edits))

    def build_keys_for_length(length_diff: Column) -> Column:
        def build_shifted_keys(part_index: Column) -> Column:
            name_length = length("cleaned") + length_diff
            return transform(
                offsets,
                lambda shift: _substring_join_key(
                    "cleaned", name_length, part_index, shift, num_parts
                ),
            )

        return flatten(transform(part_indices, build_shifted_keys))

    names = harbours.select(
        "harbour_id",
        _normalize_name(col("harbour_name")).alias("name"),
        _normalize_name(col("harbour_code")).alias("code"),
    )
    name_keys = transform(
        part_indices,
        lambda i: _substring_join_key("name", length("name"), i, lit(0), num_parts),
    )
    harbour_index = names.withColumn(
        "key", explode(array_append(name_keys, col("code")))
    )

    destinations = (
        records.filter("message_id = 5 AND destination IS NOT NULL")
        .groupBy("destination")
        .agg(count("*").alias("report_count"))
        .select(
            "destination",
            _normalize_name(substring_index("destination", ">", -1)).alias("cleaned"),
            "report_count",
        )
    )
    join_keys = array_distinct(
        array_append(flatten(transform(offsets, build_keys_for_length)), col("cleaned"))
    )
    distance = when(col("cleaned") == col("code"), 0).otherwise(
        levenshtein("cleaned", "name", max_edits)
    )
    return (
        destinations.withColumn(
            "key", explode_outer(when(length("cleaned") >= MIN_NAME_LENGTH, join_keys))
        )
        .join(lookup_table(harbour_index), "key", "left")
        .withColumn("edit_distance", distance)
        .groupBy(*destinations.columns)
        .agg(
            F.min(
                when(col("edit_distance") >= 0, struct("edit_distance", "harbour_id"))
            ).alias("best")
        )
        .select(*destinations.columns, "best.harbour_id", "best.edit_distance")
    )
