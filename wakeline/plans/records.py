"""Queries on decoded records: payloads, pairing, validation, JSON, deduplication and registry lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    json_object_keys,
    sort_array,
    when,
)

from wakeline.functions.clock import latest_arrival
from wakeline.functions.identifiers import is_position_report
from wakeline.operators import (
    code_lists,
    dedup,
    gold,
    json_records,
    pairing,
    payloads,
    validation,
)
from wakeline.operators.registry import RegistryLookup, reception_time
from wakeline.plans.shapes import join_array, load_code_lists, replay_in_batches
from wakeline.runtime import checkpoint, new_work_folder
from wakeline.schemas import DIMENSIONS, get_column_types
from wakeline.sinks.append_table import AppendTable
from wakeline.sinks.topics import FolderTopic
from wakeline.sources.replay import staged
from wakeline.sources.tables import read_table_parallel, read_table
from wakeline.streaming.gold import DeduplicationJob
from wakeline.streaming.parser import pair_batch
from wakeline.streaming.runner import run_batches

_STATIC_REPORT_COLUMNS = (
    *("ingest_ts", "message_id", "mmsi", "repeat_indicator", "part_number"),
    *("vessel_name", "ship_type", "call_sign", "vendor_id", *DIMENSIONS),
    *("received_timestamp", "source_station", "source_topic"),
)


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ais_records")


def decode_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the measurements in weather and sea-state payloads.

    Returns one row per record with a complete weather payload. Measurements reported as "unknown" are null.
    """
    return payloads.weather_reports(_read_records(spark, folder)).select(
        "seq", "mmsi", *payloads.WEATHER_FIELDS
    )


def decode_application_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's application IDs, with weather or route content as a JSON string.

    Records with an unknown or truncated payload are kept, with null content.
    """
    decoded_df = payloads.with_application_data(_read_records(spark, folder))
    return decoded_df.select(
        "seq", "asm_dac", "asm_fid", "asm_type", "route_type", "asm_data_json"
    )


def pair_type24(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records, plus a merged record for each matched pair of Class B static report parts.

    Class B vessels send their name and their other details in separate messages. Parts from the same vessel that
    arrive within five minutes of each other are merged, each at most once.
    """
    return pairing.pair_type24_records(_read_records(spark, folder)).select(
        "seq", "type24_joined", *_STATIC_REPORT_COLUMNS
    )


def pair_type24_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming equivalent of ``pair_type24``, keeping unmatched parts in checkpointed state.

    Input records are emitted immediately. The merged record is emitted in the micro-batch containing the later part.
    """
    records_df = _read_records(spark, folder).select("seq", *_STATIC_REPORT_COLUMNS)
    paired_df = replay_in_batches(
        records_df,
        pair_batch,
        get_column_types(records_df) | {"type24_joined": "boolean"},
    )
    return paired_df.select("seq", "type24_joined", *_STATIC_REPORT_COLUMNS)


def unpaired_type24_halves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type 24 parts that pairing silently leaves unmatched, with the reason.

    One row per part: REPLACED by a newer part of the same kind, EXPIRED, or still PENDING at the end of the input.
    """
    records_df = _read_records(spark, folder)
    return pairing.find_unpaired_parts(records_df, latest_arrival(records_df))


def expand_rule_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the code ranges of all rule sets into individual codes.

    Returns one row per rule set, list and code. Entries that are neither a number nor a range are skipped. Where
    entries overlap, the later entry's label takes precedence.
    """
    return code_lists.expand_code_ranges(read_table(spark, folder, "rule_enums"))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violations and quality tag of each record.

    An invalid MMSI or coordinate gives ERROR, and any other violation gives WARN. No records are filtered out,
    because consumers have different quality requirements.
    """
    validated_df = validation.validate(
        _read_records(spark, folder), load_code_lists(spark, folder)
    )
    return validated_df.select("seq", join_array("violations"), "record_quality")


def validate_range_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find violations of the user-defined limits configured in the ``rule_ranges`` table.

    Returns one row per record and violated rule, marking the value as MISSING, BELOW or ABOVE.
    """
    return validation.find_range_violations(
        _read_records(spark, folder), read_table(spark, folder, "rule_ranges")
    )


def revalidate_rule_change(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose validation result differs between the current and proposed code lists.

    Run this before deploying a rule change to preview its effect on stored data.
    """
    current_codes = load_code_lists(spark, folder)
    proposed_codes = load_code_lists(spark, folder, "proposed")
    return validation.find_retagged_records(
        _read_records(spark, folder), current_codes, proposed_codes
    ).select(
        "seq",
        "mmsi",
        "message_id",
        join_array("old_violations"),
        join_array("new_violations"),
        "old_quality",
        "new_quality",
    )


def label_enum_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Look up readable labels for each record's coded fields.

    ``unknown_codes`` counts the record's values that are missing from the current code lists.
    """
    labelled_df = code_lists.label_codes(
        _read_records(spark, folder), load_code_lists(spark, folder)
    )
    return labelled_df.select(
        "seq",
        *(f"{field}_label" for field in code_lists.LABELLED_FIELDS),
        "unknown_codes",
    )


def publish_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish paired and validated records as JSON keyed by vessel, and read the messages back.

    Each record becomes one message, with camelCase field names and null fields omitted. Unlike the Parquet table,
    the messages also include raw binary data, safety texts and aid-to-navigation details.
    """
    records_df = pairing.pair_type24_records(
        payloads.with_application_data(
            read_table_parallel(spark, folder, "ais_records")
        )
    )
    topic = FolderTopic(spark, new_work_folder(spark, "json-records"))
    topic.append(
        json_records.to_messages(
            validation.validate(records_df, load_code_lists(spark, folder))
        )
    )
    published_df = topic.read().withColumn(
        "json_keys", sort_array(json_object_keys("body"))
    )
    is_merged = array_contains(
        "json_keys", json_records.json_key("type24_joined")
    ).alias("type24_joined")
    return published_df.select(
        "seq", is_merged, "ingest_ts", "message_key", join_array("json_keys"), "body"
    )


def read_ingest_json(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the JSON topic into typed records, and copy corrupt messages unchanged to a ``quarantine`` folder.

    Returns one row per message. A body that is not exactly one object, or has a value of the wrong type, is flagged
    ``corrupt`` with all parsed fields null, so a partial record cannot be mistaken for a complete one.
    """
    parsed_df = json_records.from_messages(
        read_table_parallel(spark, folder, "ingest_feed")
    )
    parsed_df = checkpoint(
        parsed_df.withColumn("body", when(col("corrupt"), col("body")))
    )
    FolderTopic(spark, quarantine or new_work_folder(spark, "quarantine")).append(
        parsed_df.filter("corrupt")
    )
    return parsed_df.drop("message_key", "body").withColumn(
        "violations", join_array("violations")
    )


def gold_quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Score each JSON position record for completeness and apply the gold table's quality checks.

    ``verdict`` is KEEP, or the first failed check among quality tag, MMSI, position, speed, time and completeness.
    """
    reports_df = json_records.from_messages(
        read_table_parallel(spark, folder, "ingest_feed")
    ).filter(is_position_report())
    return gold.validate_positions(reports_df).select(
        "seq", "mmsi", "completeness", "verdict"
    )


def _read_position_reports(spark: SparkSession, folder: str) -> DataFrame:
    reports_df = _read_records(spark, folder).filter(is_position_report())
    return reports_df.select(
        "seq", "ingest_ts", *dedup.REPORT_KEY, "latitude", "longitude", "source_station"
    )


def dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate position reports within 30-second arrival windows, and count the copies of each.

    Several stations can receive the same transmission. The first copy to arrive is kept for each vessel and event
    time, and ``station_count`` is the number of distinct stations that delivered a copy.
    """
    return dedup.deduplicate_by_window(_read_position_reports(spark, folder))


def dedup_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a stream of position reports, using state with a ten-minute TTL.

    Unlike tumbling windows, this also removes duplicates across window boundaries. The TTL keeps the state size
    bounded.
    """
    work_dir = new_work_folder(spark, "repeats")
    reports_df = _read_position_reports(spark, folder)
    output_table = AppendTable(
        spark, f"{work_dir}/reports", get_column_types(reports_df)
    )
    with staged(reports_df) as feed:
        run_batches(
            feed.stream(spark), DeduplicationJob(output_table), f"{work_dir}/checkpoint"
        )
    return output_table.read()


def enrich_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each record with the registry entry in effect at its reception time (an as-of join).

    Vessels change name, flag and operator, so the latest entry could be wrong for historical records. Unmatched
    records are kept, with null registry columns.
    """
    lookup = RegistryLookup(read_table(spark, folder, "vessel_registry"))
    records_df = _read_records(spark, folder).select(
        "seq", "mmsi", "ingest_ts", "received_timestamp"
    )
    return lookup.enrich(records_df, reception_time()).drop(
        "ingest_ts", "received_timestamp"
    )
