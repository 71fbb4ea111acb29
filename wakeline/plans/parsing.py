"""Queries for each stage of parsing raw lines, from normalization to field decoding."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, size

from wakeline.functions.clock import latest_arrival
from wakeline.operators import assembly, lines
from wakeline.operators.decoding import decode
from wakeline.operators.screening import message_type_prefilter, payload_bits, screen
from wakeline.plans.shapes import join_array, replay_in_batches
from wakeline.schemas import DIMENSIONS
from wakeline.sources.tables import read_table_parallel, read_table
from wakeline.streaming.parser import assemble_batch

_MOTION_FIELDS = (
    "sog",
    "position_accuracy",
    "longitude",
    "latitude",
    "cog",
    "true_heading",
    "utc_second",
)


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_parallel(spark, folder, "raw_lines")


def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize provider-specific formatting in raw lines and drop blank lines.

    Providers add NULs, extra whitespace, doubled backslashes and relay prefixes, or leave a tag block unterminated.
    Fixing these first gives downstream stages a single line format. Duplicate lines are retained.
    """
    return lines.normalize(_read_raw_lines(spark, folder))


def parse_sentence_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's fragment header, flag whether it needs assembly, and derive its assembly key.

    Returns one row per normalized line. The key is topic, radio channel and sequence id. A line with an unparseable
    header has no key and passes through as a single-line message, to be rejected downstream.
    """
    return lines.with_headers(normalize_lines(spark, folder)).drop(
        "ingest_ts", "topic", "line"
    )


def extract_tag_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the reception time and source station from each line's tag block.

    Returns one row per normalized line. A tag block without a timestamp falls back to the ingest time; both time
    and station are null for a line without a tag block.
    """
    return lines.with_tags(normalize_lines(spark, folder), col("line")).drop(
        "ingest_ts", "line"
    )


def verify_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each sentence's syntax and checksum.

    Returns one row per normalized line, with the declared and computed checksums, for diagnosing feed corruption.
    """
    return lines.verify_lines(normalize_lines(spark, folder))


def _flatten_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    line_cols = [
        size("lines").alias("line_count"),
        join_array("line_seqs"),
        concat_ws("", "lines").alias("message_text"),
    ]
    return messages.select("seq", "ingest_ts", "topic", *line_cols, *extra_cols)


def assemble_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the stored log into messages, combining multi-line fragments.

    Returns one row per message, timestamped by the line that completed it. As in the streaming job, buffered
    fragments expire after waiting 30 seconds for the next fragment.
    """
    return _flatten_messages(assembly.assemble(_read_raw_lines(spark, folder)))


def assemble_fragments_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming equivalent of ``assemble_fragments``, buffering fragments in checkpointed state.

    Each message is appended to the output once, by the batch containing its last line. Timeouts are based on
    ingest time, so the result does not depend on batch boundaries.
    """
    return _flatten_messages(
        replay_in_batches(
            read_table(spark, folder, "raw_lines"),
            assemble_batch,
            assembly.MESSAGE_FIELDS,
        )
    )


def assemble_fragments_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble multi-line messages per station and flag whether the default key gives the same result.

    A channel has only ten sequence ids, so distant vessels often use the same id concurrently. This shows how many
    messages per-station buffering would protect from key collisions.
    """
    messages = assembly.assemble_by_station(_read_raw_lines(spark, folder))
    return _flatten_messages(messages, "source_station", "same_as_default")


def expired_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incomplete messages that assembly silently drops.

    Returns one row per incomplete buffer: EXPIRED if it timed out before the end of the log, otherwise PENDING.
    """
    latest_ingest_ts = latest_arrival(read_table(spark, folder, "raw_lines"))
    return assembly.unfinished_messages(
        _read_raw_lines(spark, folder), latest_ingest_ts
    ).withColumn("line_seqs", join_array("line_seqs"))


def screen_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each message and return its payload bits or rejection reason.

    Returns one row per assembled message. Syntax, checksums, fragment numbers, payload characters and message type
    are checked in that order, and the first failure is reported.
    """
    screened = screen(assembly.assemble(_read_raw_lines(spark, folder)))
    return screened.select(
        "seq", "topic", "drop_reason", payload_bits().alias("payload_bits")
    )


def decode_message_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the type, transmitter and provenance of every accepted message.

    Returns one row per message across all 27 types, as a basis for traffic counts.
    """
    records = decode(
        screen(assembly.assemble(_read_raw_lines(spark, folder))), layouts=[]
    )
    provenance_cols = ["received_timestamp", "source_station", "source_topic"]
    return records.select(
        "seq", "ingest_ts", "message_id", "repeat_indicator", "mmsi", *provenance_cols
    )


def _read_decoded_messages(
    spark: SparkSession, folder: str, types: Collection[int], *fields: str
) -> DataFrame:
    messages = assembly.assemble(_read_raw_lines(spark, folder)).filter(
        message_type_prefilter(types)
    )
    return decode(screen(messages), types).select("seq", "message_id", "mmsi", *fields)


def decode_class_a_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Class A position reports (types 1, 2, 3), which make up most of the traffic.

    Speeds are in knots and angles in degrees. Sentinel values for "unavailable", such as latitude 91, are preserved.
    """
    fields = (
        "nav_status",
        "rate_of_turn_raw",
        *_MOTION_FIELDS,
        "maneuver_indicator",
        "raim_flag",
    )
    return _read_decoded_messages(spark, folder, (1, 2, 3), *fields)


def decode_class_b_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode standard and extended Class B position reports (types 18, 19).

    These come from small craft. Only type 18 has the equipment flags, and only type 19 has a name and ship type.
    """
    flag_fields = (
        "cs_unit",
        "display_flag",
        "dsc_flag",
        "band_flag",
        "message22_flag",
        "assigned_mode",
        "raim_flag",
    )
    return _read_decoded_messages(
        spark,
        folder,
        (18, 19),
        *_MOTION_FIELDS,
        *flag_fields,
        "vessel_name",
        "ship_type"
    )


def decode_long_range_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the low-resolution position reports intended for satellite reception (type 27).

    Position resolution is a tenth of a minute; speed and course are in whole knots and degrees.
    """
    status_fields = ("position_accuracy", "raim_flag", "nav_status")
    return _read_decoded_messages(
        spark,
        folder,
        (27,),
        *status_fields,
        "longitude",
        "latitude",
        "sog",
        "cog",
        "gnss_position_status"
    )


def decode_shore_and_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the positions of base stations, search and rescue aircraft and DGNSS beacons (types 4, 9, 17).

    Only aircraft have a speed and course, and their position is null if the coordinates are out of range.
    """
    return _read_decoded_messages(
        spark, folder, (4, 9, 17), "longitude", "latitude", "sog", "cog"
    )


def decode_static_voyage(spark: SparkSession, folder: str) -> DataFrame:
    """Decode identity, dimensions, draught, destination and ETA from static and voyage reports (type 5).

    These span two lines and are mostly entered manually by the crew. Invalid values are kept for validation to tag.
    """
    identity_fields = (
        "imo_number",
        "call_sign",
        "vessel_name",
        "ship_type",
        *DIMENSIONS,
        "position_fix_type",
    )
    voyage_fields = (
        "eta_month",
        "eta_day",
        "eta_hour",
        "eta_minute",
        "draught",
        "destination",
        "dte_flag",
    )
    return _read_decoded_messages(spark, folder, (5,), *identity_fields, *voyage_fields)


def decode_class_b_static(spark: SparkSession, folder: str) -> DataFrame:
    """Decode both parts of Class B static reports (type 24) without merging them.

    Part 0 contains the name; any other part contains the ship type, vendor, call sign and dimensions.
    """
    fields = (
        "part_number",
        "vessel_name",
        "ship_type",
        "vendor_id",
        "call_sign",
        *DIMENSIONS,
    )
    return _read_decoded_messages(spark, folder, (24,), *fields)


def decode_aids_to_navigation(spark: SparkSession, folder: str) -> DataFrame:
    """Decode buoy and beacon reports (type 21), including the off-position flag."""
    position_fields = ("position_accuracy", "longitude", "latitude", "off_position")
    return _read_decoded_messages(
        spark, folder, (21,), "type_of_aids_to_nav", "vessel_name", *position_fields
    )


def decode_safety_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Decode addressed and broadcast safety messages of any length (types 12, 14)."""
    return _read_decoded_messages(spark, folder, (12, 14), "safety_text")


def decode_binary_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the application id and raw data of addressed and broadcast binary messages (types 6, 8).

    The data is returned as a bit string for both known and unknown applications, so it can be decoded later.
    """
    return _read_decoded_messages(spark, folder, (6, 8), "dac", "fid", "data_bits")
