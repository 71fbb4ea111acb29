"""Serialize rejected messages as JSON dead letters and revalidate them after a parser fix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from wakeline.functions import sentences
from wakeline.operators.screening import screen
from wakeline.operators.strict_json import StrictJsonSchema

_DEAD_LETTER_SCHEMA = StrictJsonSchema({"topic": "string", "lines": "array<string>"})


def to_dead_letters(screened_df: DataFrame) -> DataFrame:
    """Convert each rejected message to an unkeyed topic message containing everything needed for replay."""
    body_sql = "named_struct('ts', unix_millis(ingest_ts), 'topic', topic, 'error', drop_reason, 'lines', lines)"
    return screened_df.filter("drop_reason IS NOT NULL").selectExpr(
        "seq",
        "ingest_ts",
        "CAST(NULL AS STRING) AS message_key",
        f"to_json({body_sql}) AS body",
    )


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Add ``ts``, ``topic``, ``error`` and ``lines``, parsed from the JSON body written by ``to_dead_letters``."""
    content = from_json(
        "body", "ts bigint, topic string, error string, lines array<string>"
    )
    return dead_letters.withColumn("content", content).select(
        *dead_letters.columns, "content.*"
    )


def revalidate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Revalidate stored dead letters, also repairing unterminated tag blocks that end in a two-digit checksum.

    ``outcome`` is UNREADABLE, REPEAT (duplicate of an earlier body), the new drop reason, or RECOVERED. The
    stored error text is ignored. Recovered rows are screened messages, ready to be decoded.
    """
    # Aggregate to one row per body before the join, so heavily duplicated dead letters do not cause skew.
    first_occurrences = (
        dead_letters.groupBy(unhex(sha2("body", 256)))
        .agg(F.min(struct("ingest_ts", "seq")).alias("first"))
        .selectExpr("first.seq", "true AS original")
    )
    topic, lines = (
        when(col("readable"), expr(_DEAD_LETTER_SCHEMA.value(key)))
        for key in ("topic", "lines")
    )
    repaired_lines = transform(
        lines,
        lambda line: sentences.repair_line(
            sentences.strip_line(line), tag_checksum_digits=2
        ),
    )
    is_readable = f"{_DEAD_LETTER_SCHEMA.value('topic')} IS NOT NULL AND coalesce(array_size({_DEAD_LETTER_SCHEMA.value('lines')}), 0) > 0"
    messages = (
        _DEAD_LETTER_SCHEMA.parse(dead_letters.join(first_occurrences, "seq", "left"))
        .withColumn("readable", expr(is_readable))
        .withColumns({"topic": topic, "lines": repaired_lines})
    )
    outcome = (
        when(~col("readable"), "UNREADABLE")
        .when(isnull("original"), "REPEAT")
        .otherwise(coalesce("drop_reason", lit("RECOVERED")))
    )
    return (
        screen(messages.drop("parsed"))
        .withColumn("outcome", outcome)
        .drop("readable", "original")
    )
