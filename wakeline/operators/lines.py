"""Per-line transformations: cleaning, fragment headers, tag blocks and checksums. All support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, split, struct, when

from wakeline.functions import sentences
from wakeline.runtime import with_column_once


def normalize(raw_df: DataFrame) -> DataFrame:
    """Strip and repair ``raw_text`` into ``line``, dropping null and blank lines."""
    stripped_df = with_column_once(
        raw_df, "line", sentences.strip_line(col("raw_text"))
    ).filter("line != ''")
    repaired_df = with_column_once(
        stripped_df, "line", sentences.repair_line(col("line"))
    )
    return repaired_df.select("seq", "ingest_ts", "topic", "line")


def with_headers(lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Add each line's ``sentence``, its fragment header fields (null if unparseable) and a ``needs_assembly`` flag.

    Lines that fail the optional predicate ``only`` are not parsed and are treated as having no header.
    """
    sentence = sentences.sentence_of(col("line"))
    split_df = lines.withColumn(
        "sentence", sentence if only is None else when(only, sentence)
    )
    split_df = split_df.withColumn("fields", split("sentence", ",", 6))
    fragment_total, fragment_number, sequence_id, channel = (
        sentences.trim_field(get("fields", index)) for index in range(1, 5)
    )
    header = struct(
        sentences.try_parse_int(fragment_total).alias("fragment_total"),
        sentences.try_parse_int(fragment_number).alias("fragment_number"),
        sequence_id.alias("sequence_id"),
        channel.alias("channel"),
    )
    header_fields = ("fragment_total", "fragment_number", "sequence_id", "channel")
    has_valid_header = " AND ".join(
        f"header.{name} IS NOT NULL" for name in header_fields
    )
    return with_column_once(split_df, "header", header).selectExpr(
        *lines.columns,
        "sentence",
        *(
            f"IF({has_valid_header}, header.{name}, NULL) AS {name}"
            for name in header_fields
        ),
        f"IF({has_valid_header}, concat_ws(':', topic, header.channel, header.sequence_id), NULL) AS assembly_key",
        f"{has_valid_header} AND header.fragment_total != 1 AS needs_assembly",
    )


def with_tags(df: DataFrame, line: Column) -> DataFrame:
    """Add ``received_timestamp`` and ``source_station``, parsed from the tag block of ``line``."""
    return df.withColumns(
        {
            "received_timestamp": sentences.received_timestamp(line, col("ingest_ts")),
            "source_station": sentences.source_station(line),
        }
    )


def verify_lines(lines: DataFrame) -> DataFrame:
    """Check each line's syntax and checksum, to help diagnose why a feed's messages are being rejected."""
    sentence = col("sentence")
    well_formed = col("well_formed")
    return (
        lines.withColumn("sentence", sentences.sentence_of(col("line")))
        .withColumn("well_formed", sentences.is_well_formed(sentence))
        .select(
            "seq",
            well_formed,
            when(well_formed, sentences.stated_checksum(sentence)).alias(
                "stated_checksum"
            ),
            when(well_formed, sentences.computed_checksum(sentence)).alias(
                "computed_checksum"
            ),
        )
        .withColumn(
            "checksum_ok", expr("coalesce(stated_checksum = computed_checksum, false)")
        )
    )
