"""End-to-end runs of the parser and router jobs on stored input. Each returns the job's output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
)

from wakeline import jobs
from wakeline.operators import dead_letters, routing
from wakeline.operators.assembly import assemble
from wakeline.operators.code_lists import CodeLists
from wakeline.operators.registry import VESSEL_DETAILS, RegistryLookup
from wakeline.operators.screening import screen
from wakeline.plans.shapes import join_array, load_code_lists
from wakeline.runtime import new_work_folder
from wakeline.schemas import RECORD_FIELDS
from wakeline.settings import Settings
from wakeline.sinks.hourly import HourlyTable, hour_path, with_partition_columns
from wakeline.sinks.topics import FolderTopic
from wakeline.sources.archive import read_archive, write_archive
from wakeline.sources.replay import staged
from wakeline.sources.tables import read_table_parallel, read_table, stream_table
from wakeline.streaming import parser
from wakeline.streaming.gold import enriched_table, position_table
from wakeline.streaming.router import RouteFolders, RouterJob, StoredRegistry
from wakeline.streaming.runner import MicroBatch, Schedule, run_batches


@contextmanager
def _replay_settings(
    spark: SparkSession, folder: str, purpose: str
) -> Iterator[Settings]:
    """Yield default settings for replaying all stored raw lines, in arrival order, into a new output folder."""
    with staged(read_table(spark, folder, "raw_lines")) as feed:
        yield Settings(
            output_folder=new_work_folder(spark, purpose),
            input_folder=feed.pattern,
            files_per_batch=feed.files_per_batch,
            commits_per_batch=1,
            source_topics=(),
            rules=f"{folder}/rule_enums.parquet",
            drain=True,
        )


def _flatten_records(records: DataFrame) -> DataFrame:
    derived_cols = [
        "record_quality",
        join_array("violations"),
        "asm_data_json",
        "asm_dac",
        "asm_fid",
    ]
    return records.select(
        "seq", "type24_joined", "ingest_ts", hour_path(), *RECORD_FIELDS, *derived_cols
    )


def parse_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw log into the records the parser job would write, for rule testing and ad-hoc queries."""
    rules = parser.ParserRules(load_code_lists(spark, folder))
    records, _ = parser.parse_lines(
        read_table_parallel(spark, folder, "raw_lines"), rules
    )
    return _flatten_records(with_partition_columns(records))


def bronze_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parser job with all three sinks and return its record table.

    This is the main ingest job. It assembles, decodes, pairs and validates the raw stream in one pass, and writes
    hourly Parquet, JSON records and dead letters. Late, duplicate and invalid records are all retained.
    """
    with _replay_settings(spark, folder, "parser") as settings:
        jobs.parse(spark, settings)
    return _flatten_records(jobs.record_table(spark, settings).read())


@dataclass
class _FailOnce:
    """Job wrapper that fails once, after the first batch is written but before its checkpoint is committed."""

    job: Callable[[MicroBatch], None]
    has_failed: bool = False

    def __call__(self, batch: MicroBatch) -> None:
        self.job(batch)
        batch.finish()
        if not self.has_failed:
            self.has_failed = True
            raise RuntimeError(
                "Recovery drill: this failure is deliberate, and the job will restart."
            )


def bronze_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: stop the parser job cleanly, resume it, inject a failure and count the copies of each record.

    The failure occurs between a batch write and its checkpoint commit, which is the worst case. Every record must
    still be stored exactly once, including those with fragments or type 24 parts buffered at the time.
    """
    work_dir = new_work_folder(spark, "recovery")
    table = HourlyTable(spark, f"{work_dir}/records")
    sinks = FolderTopic(spark, f"{work_dir}/json"), FolderTopic(
        spark, f"{work_dir}/dead_letters"
    )
    job = parser.ParserJob(
        parser.ParserRules(load_code_lists(spark, folder)), table, *sinks
    )

    with staged(read_table(spark, folder, "raw_lines")) as feed:
        first_batch = replace(feed, pattern=feed.pattern.removesuffix("*") + "0")
        run_batches(first_batch.stream(spark), job, f"{work_dir}/checkpoint")
        run_batches(
            feed.stream(spark),
            _FailOnce(job),
            f"{work_dir}/checkpoint",
            Schedule(restart_delay_seconds=0),
        )
    group_cols = [
        "seq",
        "type24_joined",
        "message_id",
        "mmsi",
        "record_quality",
        hour_path(),
    ]
    return table.read().groupBy(*group_cols).agg(count("*").alias("copies"))


def bronze_backfill_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw lines, backfill the record table from the archive twice, and summarise the table.

    A backfill restores a lost table: it produces the same records as the stream and is idempotent, so the second
    run adds nothing. Returns one row per hour, topic, message type and quality.
    """
    work_dir = new_work_folder(spark, "backfill")
    write_archive(read_table(spark, folder, "raw_lines"), f"{work_dir}/archive")
    rules = parser.ParserRules(load_code_lists(spark, folder))
    table = HourlyTable(spark, f"{work_dir}/records")
    dlq = FolderTopic(spark, f"{work_dir}/dead_letters")
    for _ in range(2):
        parser.backfill(read_archive(spark, f"{work_dir}/archive"), rules, table, dlq)
    return (
        table.read()
        .groupBy(hour_path(), "source_topic", "message_id", "record_quality")
        .agg(
            count("*").alias("record_count"),
            count_if("type24_joined").alias("merged_count"),
            count_distinct("mmsi").alias("mmsi_count"),
        )
    )


def bronze_configured_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parser from its entry point with two topics, doubled timeouts and Parquet output only.

    All settings are passed as environment variables, as in a deployment. Returns record counts by topic, message
    type, type 24 merge status and quality.
    """
    with _replay_settings(spark, folder, "configured") as settings:
        environment = {
            "WAKELINE_INPUT_FOLDER": settings.input_folder,
            "WAKELINE_FILES_PER_BATCH": str(settings.files_per_batch),
            "WAKELINE_OUTPUT_FOLDER": settings.output_folder,
            "WAKELINE_RULES": settings.rules,
            "WAKELINE_DRAIN": "true",
            "WAKELINE_SOURCE_TOPICS": "ais-terrestrial,ais-satellite",
            "WAKELINE_FRAGMENT_LIMIT_SECONDS": "60",
            "WAKELINE_PAIR_LIMIT_SECONDS": "600",
            "WAKELINE_MESSAGE_OUTPUTS": "false",
        }
        jobs.main(["parse"], environment, spark)
    group_cols = ["source_topic", "message_id", "type24_joined", "record_quality"]
    return (
        jobs.record_table(spark, settings)
        .read()
        .groupBy(*group_cols)
        .agg(count("*").alias("record_count"))
    )


def restate_arrival_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 12, 31, 18, 30, tzinfo=timezone.utc),
    end: datetime = datetime(2026, 1, 1, 6, 15, tzinfo=timezone.utc),
    rule_set: str = "proposed",
) -> DataFrame:
    """Load all raw lines into a record table, reprocess an ingest time range with ``rule_set``, and return the table.

    This applies a rule change to historical data. Records outside the range are unchanged, even if they share a
    file with restated records, and every record is still stored exactly once.
    """
    raw_lines = read_table_parallel(spark, folder, "raw_lines")
    table = HourlyTable(spark, new_work_folder(spark, "restated"))
    table.append(
        parser.parse_lines(
            raw_lines, parser.ParserRules(load_code_lists(spark, folder))
        )[0]
    )
    parser.restate(
        raw_lines,
        parser.ParserRules(load_code_lists(spark, folder, rule_set)),
        table,
        start,
        end,
    )
    output_cols = [
        "ingest_ts",
        hour_path(),
        "message_id",
        "mmsi",
        "record_quality",
        join_array("violations"),
    ]
    grouped = table.read().groupBy("seq", "type24_joined")
    record_counts = grouped.agg(
        F.min(struct(*output_cols)).alias("record"), count("*").alias("copies")
    )
    return record_counts.select("seq", "type24_joined", "record.*", "copies")


def publish_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Publish unparseable messages to a dead-letter topic as JSON and read them back.

    Each rejected message yields one dead letter with the error and all its lines, so it can be replayed after a fix.
    """
    screened = screen(assemble(read_table_parallel(spark, folder, "raw_lines")))
    dlq = FolderTopic(spark, new_work_folder(spark, "dead-letters"))
    dlq.append(dead_letters.to_dead_letters(screened))
    line_cols = [
        size("lines").alias("line_count"),
        concat_ws("", "lines").alias("message_text"),
    ]
    return dead_letters.parse_dead_letters(dlq.read()).select(
        "seq", "ts", "topic", "error", *line_cols, "body"
    )


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored dead letters twice and return each outcome with its recovered record, if any.

    Messages that now decode are marked RECOVERED and written to the hourly table; those that still fail go to a new
    dead-letter topic. Replay is idempotent, so the second run adds nothing.
    """
    work_dir = new_work_folder(spark, "replay")
    dlq_messages = read_table_parallel(spark, folder, "dead_letters")
    table = HourlyTable(spark, f"{work_dir}/records")
    output_dlq = FolderTopic(spark, f"{work_dir}/still_dead", {"outcome": "string"})
    code_lists = CodeLists.standard(spark)
    outcomes = parser.replay_dead_letters(dlq_messages, code_lists, table, output_dlq)
    parser.replay_dead_letters(dlq_messages, code_lists, table, output_dlq)
    recovered = table.read().select(
        "seq", "message_id", "mmsi", "received_timestamp", "source_station"
    )
    return outcomes.selectExpr("seq", "outcome", "topic AS source_topic").join(
        recovered, "seq", "left"
    )


def silver_route_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Route the JSON topic by message type and return all outputs.

    Consumers can then subscribe to only the types they need. Each message is delivered exactly once, unmodified.
    Corrupt messages and types without a route go to the router's dead-letter output with a reason.
    """
    work_dir = new_work_folder(spark, "router")
    routes = RouteFolders(spark, f"{work_dir}/routes")
    run_batches(
        stream_table(spark, folder, "ingest_feed"),
        RouterJob(routing.ROUTES_BY_TYPE, routes),
        f"{work_dir}/checkpoint",
    )
    return routes.read().select(
        "seq", "route", "reason", "ingest_ts", "message_key", "body"
    )


def silver_enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Route the JSON topic by subject, enrich it with vessel registry details, and return all outputs.

    The registry lookup is as of each message's ingest time. Messages from unregistered vessels are still delivered.
    """
    work_dir = new_work_folder(spark, "enricher")
    routes = RouteFolders(spark, f"{work_dir}/routes", with_details=True)
    job = RouterJob(
        routing.ROUTES_BY_SUBJECT,
        routes,
        RegistryLookup(read_table(spark, folder, "vessel_registry")),
    )
    run_batches(
        stream_table(spark, folder, "ingest_feed"), job, f"{work_dir}/checkpoint"
    )
    return routes.read().select("seq", "route", "mmsi", *VESSEL_DETAILS)


def raw_to_gold_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parser, router and gold jobs in sequence and return the gold positions.

    The jobs share only their outputs and each has its own checkpoint, as when deployed separately. Each downstream
    job consumes the previous job's output one commit at a time.
    """
    with _replay_settings(spark, folder, "chain") as settings:
        for job in (jobs.parse, jobs.route, jobs.upsert_positions):
            job(spark, settings)
    return position_table(spark, settings.output("gold_positions")).read()


def enriched_gold_chain_stream(
    spark: SparkSession,
    folder: str,
    update: datetime = datetime(2025, 12, 30, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Run the vessel enrichment and gold jobs over the subject routes and return the enriched positions.

    Simulates a mid-stream registry update: entries effective at or after ``update`` are published only once the
    feed reaches that time, and the running enrichment job picks them up.
    """
    settings = Settings(
        output_folder=new_work_folder(spark, "enriched"),
        commits_per_batch=1,
        drain=True,
    )
    registry = read_table(spark, folder, "vessel_registry")
    registry_path = settings.output("registry")
    is_update = (col("valid_from") >= lit(update)).eqNullSafe(True)
    registry.filter(~is_update).write.parquet(f"{registry_path}/edition=1")
    routes = RouteFolders(spark, settings.output("subjects"), with_details=True)
    enrich_job = RouterJob(
        routing.ROUTES_BY_SUBJECT, routes, StoredRegistry(spark, registry_path)
    )

    def update_registry_and_enrich(batch: MicroBatch) -> None:
        if not batch.rows.filter(col("ingest_ts") >= lit(update)).isEmpty():
            registry.filter(is_update).write.mode("ignore").parquet(
                f"{registry_path}/edition=2"
            )
        enrich_job(batch)

    with staged(read_table(spark, folder, "ingest_feed"), cut=update) as feed:
        run_batches(
            feed.stream(spark),
            update_registry_and_enrich,
            settings.checkpoint("enrich"),
        )
    jobs.upsert_enriched(spark, settings)
    return enriched_table(spark, settings.output("gold_enriched")).read()
