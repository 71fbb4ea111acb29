"""Validate assembled messages before decoding any of their fields."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    element_at,
    exists,
    expr,
    forall,
    get,
    length,
    lit,
    size,
    substring,
    transform,
    when,
)

from wakeline.functions import bits, sentences
from wakeline.runtime import with_column_once

DROP_REASONS = (
    "MALFORMED",
    "BAD_CHECKSUM",
    "BAD_FRAGMENTS",
    "BAD_PAYLOAD",
    "UNKNOWN_TYPE",
)

HEADER_BITS = 38
MAX_MESSAGE_TYPE = 27
_INVALID_PAYLOAD_CHAR_PATTERN = "[^0-W`-w]"


def screen(messages_df: DataFrame, verify_checksums: bool = True) -> DataFrame:
    """Validate each message's ``lines`` and add ``drop_reason``: the first failed check, or null if accepted.

    Accepted messages also get their armoured ``payload`` and its ``bit_count``. Disable ``verify_checksums``
    for feeds that rewrite sentences without recomputing their checksums.
    """
    fragments = col("sentences")

    def has_bad_checksum(sentence: Column) -> Column:
        return ~sentences.stated_checksum(sentence).eqNullSafe(
            sentences.computed_checksum(sentence)
        )

    def is_misnumbered(sentence: Column, index: Column) -> Column:
        return sentences.extract_fragment_numbering(sentence) != concat_ws(
            ",", size(fragments), index + 1
        )

    line_error = (
        when(
            get(fragments, 0).isNull() | ~forall(fragments, sentences.is_well_formed),
            "MALFORMED",
        )
        .when(
            exists(fragments, has_bad_checksum) if verify_checksums else lit(False),
            "BAD_CHECKSUM",
        )
        .when(size(F.filter(fragments, is_misnumbered)) > 0, "BAD_FRAGMENTS")
    )
    lines_valid = col("line_fault").isNull()
    payload = col("payload")
    unpacked_df = (
        messages_df.withColumn("sentences", transform("lines", sentences.sentence_of))
        .withColumn("line_fault", line_error)
        .withColumn(
            "payload",
            when(
                lines_valid, array_join(transform(fragments, sentences.payload_of), "")
            ),
        )
        .withColumn(
            "bit_count",
            when(
                lines_valid,
                6 * length(payload)
                - sentences.extract_fill_bits(element_at(fragments, -1)),
            ),
        )
    )
    is_known_type = substring(payload, 1, 1).between(
        bits.ARMOUR_ALPHABET[1], bits.ARMOUR_ALPHABET[MAX_MESSAGE_TYPE]
    )
    drop_reason = (
        when(~lines_valid, col("line_fault"))
        .when(
            payload.rlike(_INVALID_PAYLOAD_CHAR_PATTERN)
            | (col("bit_count") < HEADER_BITS),
            "BAD_PAYLOAD",
        )
        .when(~is_known_type, "UNKNOWN_TYPE")
    )
    return with_column_once(unpacked_df, "drop_reason", drop_reason).selectExpr(
        *messages_df.columns,
        "drop_reason",
        "IF(drop_reason IS NULL, payload, NULL) AS payload",
        "IF(drop_reason IS NULL, bit_count, NULL) AS bit_count",
    )


def message_type_prefilter(message_types: Collection[int]) -> Column:
    """Return a cheap predicate on raw ``lines`` that keeps all ``message_types`` and avoids screening the rest."""
    first_character = substring(sentences.payload_of(get("lines", 0)), 1, 1)
    return first_character.isin(
        "", *(bits.ARMOUR_ALPHABET[message_type] for message_type in message_types)
    )


def payload_bits() -> Column:
    """Return the payload as a bit string, or null if the message was rejected."""
    return expr(bits.bits_to_end(bits.payload_to_hex("payload"), 0))
