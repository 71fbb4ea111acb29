"""Reassemble multi-line messages from their fragments.

A message has the ``seq``, ``ingest_ts`` and ``topic`` of the line that completed it, plus its ``lines``,
``line_seqs`` and ``line_times`` in fragment order. Single-line messages, which make up most of a feed, are
never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from wakeline.functions.clock import MICROS_PER_SECOND
from wakeline.functions.sentences import SINGLE_FRAGMENT_PATTERN
from wakeline.operators.buffers import BufferRule, Buffers, fill_buffers
from wakeline.operators.lines import normalize, with_headers, with_tags
from wakeline.runtime import checkpoint
from wakeline.schemas import ARRIVAL

FRAGMENT_TIMEOUT_SECONDS = 30

_LINE_FIELDS = {
    "lines": "array<string>",
    "line_seqs": "array<bigint>",
    "line_times": "array<timestamp>",
}
MESSAGE_FIELDS = ARRIVAL | {"topic": "string"} | _LINE_FIELDS


def classify_lines(raw: DataFrame) -> DataFrame:
    """Normalize lines, parse the headers of possible fragments, and flag the lines that need assembly."""
    lines = with_headers(
        normalize(raw), only=~col("line").rlike(SINGLE_FRAGMENT_PATTERN)
    )
    return lines.drop("sentence", "sequence_id", "channel")


def filter_fragments(lines: DataFrame) -> DataFrame:
    """Return the classified lines that need assembly."""
    columns = [
        "seq",
        "ingest_ts",
        "topic",
        "line",
        "assembly_key",
        "fragment_total",
        "fragment_number",
    ]
    return lines.filter("needs_assembly").select(*columns)


def extract_raw_fragments(raw: DataFrame) -> DataFrame:
    """Extract fragments from raw lines, filtering out plain single-line messages before normalization."""
    return filter_fragments(
        classify_lines(raw.filter(~col("raw_text").rlike(SINGLE_FRAGMENT_PATTERN)))
    )


def buffer_fragments(
    fragments: DataFrame,
    timeout_seconds: int = FRAGMENT_TIMEOUT_SECONDS,
    extra_keys: Sequence[str] = (),
) -> Buffers:
    """Buffer fragments by assembly key and ``extra_keys``. Completion counts lines, not distinct fragment numbers."""
    key = (
        to_json(struct("assembly_key", *extra_keys))
        if extra_keys
        else col("assembly_key")
    )
    return fill_buffers(
        fragments, BufferRule(key, col("fragment_total"), timeout_seconds)
    )


def single_line_messages(lines: DataFrame) -> DataFrame:
    """Convert the classified lines that need no assembly into messages."""
    return lines.filter("NOT needs_assembly").select(
        "seq",
        "ingest_ts",
        "topic",
        array("line").alias("lines"),
        array("seq").alias("line_seqs"),
        array("ingest_ts").alias("line_times"),
    )


def completed_messages(
    buffers: Buffers, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a message from each complete buffer, taking ``extra_columns`` from the last line to arrive."""
    sorted_fragments = expr(
        "array_sort(transform(rows, r -> struct(r.fragment_number, r.ingest_ts, r.seq, r.line)))"
    )
    return buffers.complete.withColumn("parts", sorted_fragments).selectExpr(
        *(
            f"element_at(rows, -1).{name} AS {name}"
            for name in ("seq", "ingest_ts", "topic", *extra_columns)
        ),
        "parts.line AS lines",
        "parts.seq AS line_seqs",
        "parts.ingest_ts AS line_times",
    )


def all_messages(lines: DataFrame, buffers: Buffers) -> DataFrame:
    """Union the single-line messages in ``lines`` with the completed messages in ``buffers``."""
    return single_line_messages(lines).unionByName(completed_messages(buffers))


def assemble(
    raw: DataFrame, timeout_seconds: int = FRAGMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Assemble all messages from a DataFrame of raw lines."""
    return all_messages(
        classify_lines(raw),
        buffer_fragments(checkpoint(extract_raw_fragments(raw)), timeout_seconds),
    )


def assemble_by_station(
    raw: DataFrame, timeout_seconds: int = FRAGMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Assemble multi-line messages using separate buffers for each receiving station.

    The default key can mix fragments from two vessels that use the same sequence id concurrently;
    ``same_as_default`` flags the messages that the default key assembles identically.
    """
    fragments = checkpoint(
        with_tags(extract_raw_fragments(raw), col("line")).drop("received_timestamp")
    )
    station_columns = ["source_station"]
    station_messages = completed_messages(
        buffer_fragments(fragments, timeout_seconds, station_columns), station_columns
    )
    default_messages = completed_messages(buffer_fragments(fragments, timeout_seconds))
    default_messages = default_messages.select(
        "seq", col("line_seqs").alias("default_seqs")
    )
    matches_default = col("line_seqs").eqNullSafe(col("default_seqs"))
    return (
        station_messages.join(default_messages, "seq", "left")
        .withColumn("same_as_default", matches_default)
        .drop("default_seqs")
    )


def unfinished_messages(
    raw: DataFrame, now: Column, timeout_seconds: int = FRAGMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per incomplete buffer, marked EXPIRED or PENDING as of ``now``."""
    buffers = buffer_fragments(checkpoint(extract_raw_fragments(raw)), timeout_seconds)
    is_expired = (
        unix_micros(now) - unix_micros("last_ts") >= timeout_seconds * MICROS_PER_SECOND
    )
    lines = sort_array(
        collect_list(struct("ingest_ts", "seq", "topic", "fragment_total"))
    ).alias("lines")
    return (
        buffers.unfinished.groupBy("buffer", "assembly_key", "last_ts")
        .agg(lines)
        .withColumn("fate", when(is_expired, "EXPIRED").otherwise("PENDING"))
        .selectExpr(
            "lines[0].seq AS first_seq",
            "lines[0].topic AS topic",
            "assembly_key",
            "lines[0].ingest_ts AS first_ts",
            "last_ts",
            "size(lines) AS line_count",
            "element_at(lines, -1).fragment_total AS expected_total",
            "lines.seq AS line_seqs",
            "fate",
        )
    )
