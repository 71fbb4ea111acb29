"""Gold jobs: maintain tables of validated positions and static reports, where late data updates existing rows."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_micros

from wakeline.functions.clock import MICROS_PER_SECOND
from wakeline.functions.identifiers import is_position_report
from wakeline.operators import dedup, gold
from wakeline.operators.json_records import (
    PARSED_FIELDS,
    fields_from_messages,
    from_messages,
)
from wakeline.operators.registry import DETAIL_COLUMNS
from wakeline.runtime import checkpoint
from wakeline.schemas import ARRIVAL, DIMENSIONS, GOLD_POSITION, RECORD_FIELDS
from wakeline.sinks.append_table import AppendTable
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.streaming.memory import ExpiringState
from wakeline.streaming.runner import MicroBatch

MMSI_GROUPS = 8

_STATIC_FIELDS = (
    "message_id",
    "imo_number",
    "call_sign",
    "vessel_name",
    "ship_type",
    *DIMENSIONS,
    "draught",
    "destination",
)
_STATIC_SCHEMA = (
    {"mmsi": "bigint", "event_ts": "timestamp", "seq": "bigint"}
    | {name: RECORD_FIELDS[name] for name in _STATIC_FIELDS}
    | {"updated_ts": "timestamp"}
)
_ENRICHED_SCHEMA = (
    {name: _STATIC_SCHEMA[name] for name in (*gold.KEY_COLUMNS, "seq")}
    | {"route": "string"}
    | GOLD_POSITION
    | DETAIL_COLUMNS
)
_EVENT_SECOND = "unix_seconds(event_ts)"
_SKIPPED_SCHEMA = ARRIVAL | {
    "message_id": "int",
    "mmsi": "bigint",
    "received_timestamp": "bigint",
    "verdict": "string",
}


def position_table(
    spark: SparkSession, path: str, mmsi_groups: int = MMSI_GROUPS
) -> KeyedTable:
    """Return the position table, keyed by vessel and event time. Upserts replace a row unless it arrived later."""
    return KeyedTable(
        spark,
        path,
        GOLD_POSITION,
        gold.KEY_COLUMNS,
        ["updated_ts"],
        mmsi_groups,
        _EVENT_SECOND,
    )


def static_table(
    spark: SparkSession, path: str, mmsi_groups: int = MMSI_GROUPS
) -> KeyedTable:
    """Return the static and voyage report table, keyed by vessel and event time.

    Upserts keep the latest arrival for each key, regardless of load order.
    """
    return KeyedTable(
        spark,
        path,
        _STATIC_SCHEMA,
        gold.KEY_COLUMNS,
        ["updated_ts", "seq"],
        mmsi_groups,
        _EVENT_SECOND,
    )


def enriched_table(
    spark: SparkSession, path: str, mmsi_groups: int = MMSI_GROUPS
) -> KeyedTable:
    """Return the table of positions enriched with route and registry details, keyed by vessel and event time.

    Upserts keep the latest arrival for each key.
    """
    return KeyedTable(
        spark,
        path,
        _ENRICHED_SCHEMA,
        gold.KEY_COLUMNS,
        ["updated_ts", "seq"],
        mmsi_groups,
        _EVENT_SECOND,
    )


def skipped_records_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the audit table of records excluded from a gold table, with the reason for each."""
    return AppendTable(spark, path, _SKIPPED_SCHEMA)


def _parse_position_reports(messages: DataFrame, table: KeyedTable) -> DataFrame:
    """Parse position reports from messages, selecting the columns needed for validation or stored in the table."""
    required_columns = {
        *ARRIVAL,
        "message_id",
        "record_quality",
        "source_topic",
        *dedup.REPORT_KEY,
        *gold.SCORED_FIELDS,
    }
    available_columns = PARSED_FIELDS.keys() | set(messages.columns)
    columns = sorted(
        required_columns | (table.version().columns.keys() & available_columns)
    )
    fields = [name for name in columns if name in PARSED_FIELDS]
    return (
        fields_from_messages(messages.drop("mmsi"), fields)
        .filter(is_position_report())
        .select(*columns)
    )


def _deduplicate_reports(
    batch: MicroBatch, reports: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Drop reports already emitted within ``ttl_seconds``, in this batch or an earlier one."""
    topic_columns = [name for name in reports.columns if name == "source_topic"]
    state = ExpiringState(batch, "reports", ttl_seconds, *topic_columns)
    state_columns = [*dedup.REPORT_KEY, "ingest_ts", *topic_columns]
    seen = state.recall(reports.select(*state_columns))
    micros_since_emitted = unix_micros("ingest_ts") - unix_micros("passed_ts")
    candidates = (
        reports.join(
            seen.select(*dedup.REPORT_KEY, col("ingest_ts").alias("passed_ts")),
            dedup.REPORT_KEY,
            "left",
        )
        .filter(
            isnull("passed_ts")
            | (micros_since_emitted >= ttl_seconds * MICROS_PER_SECOND)
        )
        .select(*reports.columns)
    )
    deduplicated = checkpoint(
        dedup.deduplicate_with_ttl(checkpoint(candidates), ttl_seconds)
    )
    state_updates = deduplicated.filter(dedup.HAS_REPORT_KEY).select(*state_columns)
    state.keep(
        dedup.last_per_key(
            state.together_with(state_updates), dedup.REPORT_KEY, ["ingest_ts"]
        ),
        arrived=deduplicated,
    )
    return deduplicated


@dataclass(frozen=True)
class PositionJob:
    """Deduplicates JSON position records, filters them by quality and upserts them.

    The table schema determines which record columns are written, so a new column only needs adding to the table.
    """

    table: KeyedTable
    skipped: AppendTable
    threshold: float = gold.COMPLETENESS_THRESHOLD

    def __call__(self, batch: MicroBatch) -> None:
        """Process a micro-batch. Reports from recent windows are kept in state to deduplicate later batches."""
        reports = _parse_position_reports(batch.rows, self.table)
        state = ExpiringState(
            batch, "reports", dedup.DEDUP_WINDOW_SECONDS, "source_topic"
        )
        seen = state.recall(reports.select(*ARRIVAL, *dedup.REPORT_KEY, "source_topic"))
        combined = reports.selectExpr(
            "*", "false AS overdue", "true AS is_new"
        ).unionByName(seen, True)
        deduplicated = checkpoint(
            dedup.first_per_key(
                combined, dedup.dedup_keys(), ["is_new", *dedup.ARRIVAL_ORDER]
            )
        )
        state.keep(
            deduplicated.select(*seen.columns), arrived=deduplicated.filter("is_new")
        )
        classified = gold.validate_positions(
            deduplicated.filter("is_new"), self.threshold
        )
        batch.append(self.skipped, gold.select_skipped_records(classified))
        self.table.upsert(gold.select_accepted_records(classified), batch.identity)

    def load(self, messages: DataFrame) -> None:
        """Load stored messages in one commit. Split loads on 30-second boundaries to keep duplicates in one load."""
        reports = _parse_position_reports(messages, self.table)
        deduplicated = dedup.first_per_key(
            reports, dedup.dedup_keys(), dedup.ARRIVAL_ORDER
        )
        _write_classified_records(
            gold.validate_positions(deduplicated, self.threshold),
            self.table,
            self.skipped,
        )


@dataclass(frozen=True)
class EnrichedPositionJob:
    """Processes micro-batches from the position subjects: filters by quality, deduplicates and upserts.

    Filtering runs first so that a valid report is never dropped as a duplicate of an invalid one.
    """

    table: KeyedTable
    skipped: AppendTable
    threshold: float = gold.COMPLETENESS_THRESHOLD
    memory_seconds: int = dedup.DEDUP_TTL_SECONDS

    def __call__(self, batch: MicroBatch) -> None:
        classified = batch.hold(
            gold.validate_positions(
                _parse_position_reports(batch.rows, self.table), self.threshold
            )
        )
        deduplicated = _deduplicate_reports(
            batch, gold.select_accepted_records(classified), self.memory_seconds
        )
        batch.append(self.skipped, gold.select_skipped_records(classified))
        self.table.upsert(deduplicated, batch.identity)


@dataclass(frozen=True)
class StaticJob:
    """Upserts static and voyage reports from JSON records, creating the table when the first report arrives."""

    table: KeyedTable
    skipped: AppendTable

    def __call__(self, batch: MicroBatch) -> None:
        """Process a micro-batch."""
        classified = checkpoint(_parse_static_reports(batch.rows))
        batch.append(self.skipped, gold.select_skipped_records(classified))
        self.table.upsert(gold.select_accepted_records(classified), batch.identity)

    def load(self, messages: DataFrame) -> None:
        """Load stored messages in one commit."""
        _write_classified_records(
            _parse_static_reports(messages), self.table, self.skipped
        )


def _parse_static_reports(messages: DataFrame) -> DataFrame:
    classified = gold.classify_static_reports(from_messages(messages))
    return classified.select(*ARRIVAL, *dedup.REPORT_KEY, *_STATIC_FIELDS, "verdict")


def _write_classified_records(
    classified: DataFrame, table: KeyedTable, skipped_table: AppendTable
) -> None:
    checkpointed = checkpoint(classified)
    skipped_table.append(gold.select_skipped_records(checkpointed))
    table.upsert(gold.select_accepted_records(checkpointed))


@dataclass(frozen=True)
class DeduplicationJob:
    """Deduplicates micro-batches of position reports, emitting each report at most once per ``memory_seconds``."""

    output: AppendTable
    memory_seconds: int = dedup.DEDUP_TTL_SECONDS

    def __call__(self, batch: MicroBatch) -> None:
        batch.append(
            self.output, _deduplicate_reports(batch, batch.rows, self.memory_seconds)
        )


@dataclass(frozen=True)
class Lifecycle:
    """Hot and total retention periods for gold rows, from event time, and the number of table versions to retain."""

    hot: timedelta = timedelta(days=365)
    total: timedelta = timedelta(days=3650)
    versions: int = 1

    def apply(self, table: KeyedTable, archive: KeyedTable, now: datetime) -> list[str]:
        """Archive and delete rows past retention, expire old versions, and return any remaining unused directories.

        Rows are archived before they are deleted from the table, so an interrupted run is safe to retry.
        """
        retention_cutoff, hot_cutoff = (
            math.ceil((now - period).timestamp()) for period in (self.total, self.hot)
        )
        rows_to_archive = table.read_period(retention_cutoff, hot_cutoff)
        if not rows_to_archive.isEmpty():
            archive.add_columns(table.version().columns)
            archive.upsert(rows_to_archive)
        archive.delete_before(retention_cutoff)
        table.delete_before(max(retention_cutoff, hot_cutoff))
        return table.expire_versions(self.versions) + archive.expire_versions(1)
