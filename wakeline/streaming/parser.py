"""Parser job (bronze): transform raw lines into decoded, paired and validated records, plus dead letters."""

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wakeline.operators import assembly, dead_letters, json_records, pairing
from wakeline.operators.code_lists import CodeLists
from wakeline.operators.decoding import decode, decode_fields
from wakeline.operators.payloads import with_application_data
from wakeline.operators.screening import message_type_prefilter, screen
from wakeline.operators.validation import validate
from wakeline.runtime import checkpoint, rebalance_small_output
from wakeline.schemas import RAW_LINE
from wakeline.sinks.hourly import HourlyTable
from wakeline.sinks.topics import FolderTopic, Topic
from wakeline.streaming.memory import ExpiringState
from wakeline.streaming.runner import MicroBatch

# Names of the states persisted across micro-batches.
_FRAGMENTS, _HALVES = "fragments", "halves"


@dataclass(frozen=True)
class ParserRules:
    """Parser validation settings, and timeouts for buffered fragments and unpaired type 24 parts."""

    code_lists: CodeLists
    fragment_limit_seconds: int = assembly.FRAGMENT_TIMEOUT_SECONDS
    pair_limit_seconds: int = pairing.PAIR_TIMEOUT_SECONDS
    verify_checksums: bool = True


def assemble_batch(
    batch: MicroBatch, limit_seconds: int = assembly.FRAGMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Assemble complete messages from a batch of raw lines and buffered fragments, reading the source once."""
    lines = batch.hold(assembly.classify_lines(batch.rows))
    state = ExpiringState(batch, _FRAGMENTS, limit_seconds, "topic")
    buffers = assembly.buffer_fragments(
        state.together_with(assembly.filter_fragments(lines)), limit_seconds
    )
    state.keep(buffers.unfinished, arrived=lines, since="last_ts")
    return assembly.all_messages(lines, buffers)


def _merge_type24_parts(
    batch: MicroBatch, records: DataFrame, limit_seconds: int
) -> DataFrame:
    state = ExpiringState(batch, _HALVES, limit_seconds, "source_topic")
    linked_parts = batch.hold(
        pairing.link_parts(
            state.together_with(pairing.select_type24_parts(records)), limit_seconds
        )
    )
    state.keep(pairing.get_pending_parts(linked_parts), arrived=records)
    # Wait for the state write to populate the cache. Output writes started earlier would each run a stage to do so.
    batch.finish()
    return pairing.merge_paired_parts(linked_parts)


def pair_batch(
    batch: MicroBatch, limit_seconds: int = pairing.PAIR_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the batch's records plus a merged record for each type 24 pair it completes."""
    records = batch.hold(batch.rows)
    return pairing.union_merged_records(
        records, _merge_type24_parts(batch, records, limit_seconds)
    )


def _decode_and_validate(
    messages: DataFrame, rules: ParserRules
) -> tuple[DataFrame, DataFrame]:
    """Decode and validate messages once, then split them into records and dead letters."""
    passthrough_exprs = [
        "seq",
        "ingest_ts",
        "topic",
        "drop_reason",
        "IF(drop_reason IS NULL, NULL, lines) AS lines",
    ]
    decoded = with_application_data(
        decode_fields(screen(messages, rules.verify_checksums), passthrough_exprs)
    )
    # Checkpoint rather than cache to truncate the lineage: the large decoder plan would slow every downstream query.
    parsed = checkpoint(validate(decoded, rules.code_lists))
    return parsed.filter("drop_reason IS NULL").drop(
        "topic", "drop_reason", "lines"
    ), dead_letters.to_dead_letters(parsed)


@dataclass(frozen=True)
class ParserJob:
    """Parses micro-batches of raw lines. Every message becomes one record or one dead letter.

    Records are written to the hourly ``table`` exactly once. The JSON and dead-letter outputs are optional. With
    ``stamps_time``, JSON records include their publish time, the only value that is not deterministic on replay.
    """

    rules: ParserRules
    table: HourlyTable
    json_output: Topic | None = None
    dead_letter_output: Topic | None = None
    stamps_time: bool = False

    def __call__(self, batch: MicroBatch) -> None:
        outputs = [
            output
            for output in (self.table, self.json_output, self.dead_letter_output)
            if output
        ]
        # A stream that failed before committing its progress replays the batch, even if all writes had completed.
        if batch.is_stored(outputs, [_FRAGMENTS, _HALVES]):
            return
        rules = self.rules
        unmerged, rejected = _decode_and_validate(
            assemble_batch(batch, rules.fragment_limit_seconds), rules
        )
        if self.dead_letter_output:
            batch.append(self.dead_letter_output, rebalance_small_output(rejected))
        merged = _merge_type24_parts(batch, unmerged, rules.pair_limit_seconds)
        records = pairing.union_merged_records(
            unmerged, validate(merged, rules.code_lists)
        )
        batch.append(self.table, records)
        if self.json_output:
            processed_timestamp = int(time.time()) if self.stamps_time else None
            batch.append(
                self.json_output, json_records.to_messages(records, processed_timestamp)
            )


def _parse_messages(
    messages: DataFrame, rules: ParserRules
) -> tuple[DataFrame, DataFrame]:
    unmerged, rejected = _decode_and_validate(messages, rules)
    merged = pairing.merge_paired_parts(
        pairing.link_parts(
            pairing.select_type24_parts(unmerged), rules.pair_limit_seconds
        )
    )
    return (
        pairing.union_merged_records(unmerged, validate(merged, rules.code_lists)),
        rejected,
    )


def parse_lines(
    raw_lines: DataFrame, rules: ParserRules
) -> tuple[DataFrame, DataFrame]:
    """Parse a stored log of raw lines into the same records and dead letters as the streaming job."""
    return _parse_messages(
        assembly.assemble(raw_lines, rules.fragment_limit_seconds), rules
    )


def backfill(
    raw_lines: DataFrame,
    rules: ParserRules,
    table: HourlyTable,
    dead_letter_output: FolderTopic,
) -> None:
    """Parse stored lines in one batch and append only rows missing from the outputs, so reruns are idempotent."""
    # Assembly scans the lines twice. Persist them to avoid reparsing the archive, on disk so they need not fit in memory.
    lines = raw_lines.select(*RAW_LINE).persist(StorageLevel.DISK_ONLY)
    try:
        records, rejected = parse_lines(lines, rules)
    finally:
        lines.unpersist()
    table.append_missing(records)
    dead_letter_output.append_missing(rejected)


def restate(
    raw_lines: DataFrame,
    rules: ParserRules,
    table: HourlyTable,
    start: datetime,
    end: datetime,
) -> None:
    """Reprocess the raw log with ``rules`` and overwrite the records ingested in ``[start, end)``.

    The pending state at ``start`` can depend on any earlier line, so all earlier fragments are assembled. Of the
    earlier messages, only type 24 parts are decoded. Records in the range that were recovered from dead letters
    are also removed; replay those dead letters again afterwards.
    """
    ingest_ts = col("ingest_ts")
    in_range = (ingest_ts >= lit(start)) & (ingest_ts < lit(end))
    messages = assembly.assemble(
        raw_lines.filter(ingest_ts < lit(end)), rules.fragment_limit_seconds
    )
    records, _ = _parse_messages(
        messages.filter(in_range | message_type_prefilter([24])), rules
    )
    table.replace_where(in_range, records.filter(in_range))


def replay_dead_letters(
    rejected: DataFrame,
    code_lists: CodeLists,
    table: HourlyTable,
    dead_letter_output: FolderTopic,
) -> DataFrame:
    """Reprocess dead letters and return each with its outcome.

    Those that now decode are appended to ``table`` as records; those that still fail go to ``dead_letter_output``.
    """
    revalidated = checkpoint(
        dead_letters.revalidate_dead_letters(
            rejected.select("seq", "ingest_ts", "body")
        )
    )
    recovered = with_application_data(
        decode(revalidated.filter("outcome = 'RECOVERED'"))
    )
    table.append_missing(
        validate(recovered.selectExpr("*", "false AS type24_joined"), code_lists)
    )
    dead_letter_output.append_missing(
        revalidated.filter("outcome NOT IN ('RECOVERED', 'REPEAT')")
    )
    return revalidated
