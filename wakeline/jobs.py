"""Command-line entry point: ``python -m wakeline <job>`` runs one job, configured by environment variables.

Topics are Kafka topics if brokers are set, and otherwise folders of the same name in the output folder.
"""

import argparse
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.identifiers import is_position_report
from wakeline.operators import routing
from wakeline.operators.code_lists import CodeLists, read_rule_file
from wakeline.operators.json_records import from_messages
from wakeline.runtime import build_session, checkpoint
from wakeline.schemas import ARRIVAL, RAW_LINE, RECORD_FIELDS, TABLES, to_ddl
from wakeline.settings import MEGABYTE, Settings
from wakeline.sinks.append_table import AppendTable
from wakeline.sinks.hourly import HourlyTable
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.topics import FolderTopic, KafkaTopic, Topic
from wakeline.sources import kafka
from wakeline.sources.archive import read_archive
from wakeline.sources.commits import CommitFeed
from wakeline.sources.replay import FileFeed
from wakeline.streaming import fleet, gold, lag, monitors, parser
from wakeline.streaming.router import RouteFolders, RouterJob, StoredRegistry
from wakeline.streaming.runner import run_batches

log = logging.getLogger(__name__)

_GOLD_TABLE_FACTORIES = {
    "gold_positions": gold.position_table,
    "gold_static": gold.static_table,
    "gold_enriched": gold.enriched_table,
}


def record_table(spark: SparkSession, settings: Settings) -> HourlyTable:
    """Return the hourly table that the parser writes to."""
    return HourlyTable(spark, settings.output("records"))


def gold_table(spark: SparkSession, settings: Settings, name: str) -> KeyedTable:
    """Open a gold table for writing and register it in the catalog so that SQL readers see every commit."""
    table = _GOLD_TABLE_FACTORIES[name](
        spark, settings.output(name), settings.mmsi_groups
    )
    table.register(settings.table_prefix + name)
    return table


def _load_code_lists(spark: SparkSession, settings: Settings) -> CodeLists:
    if not settings.rules:
        return CodeLists.standard(spark)
    if settings.rules.endswith(".parquet"):
        return CodeLists(
            spark.read.schema(to_ddl(TABLES["rule_enums"])).parquet(settings.rules)
        )
    return CodeLists(read_rule_file(spark, settings.rules))


def _load_parser_rules(spark: SparkSession, settings: Settings) -> parser.ParserRules:
    time_limits = settings.fragment_limit_seconds, settings.pair_limit_seconds
    return parser.ParserRules(
        _load_code_lists(spark, settings), *time_limits, settings.verify_checksums
    )


def _get_topic(spark: SparkSession, settings: Settings, name: str) -> Topic:
    return (
        KafkaTopic(settings.kafka, name)
        if settings.kafka_brokers
        else FolderTopic(spark, settings.output(name))
    )


def _read_kafka_messages(
    spark: SparkSession,
    settings: Settings,
    topics: Sequence[str],
    details: bool = False,
) -> DataFrame:
    return kafka.as_topic_messages(
        kafka.subscribe(spark, settings.kafka, topics), topics, details
    )


def _filter_by_topics(raw_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter lines to the given topics, or return all lines if ``topics`` is empty."""
    return raw_df.filter(col("topic").isin(*topics)) if topics else raw_df


def _read_raw_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    topics = settings.source_topics
    if settings.kafka_brokers:
        return kafka.as_raw_lines(
            kafka.subscribe(spark, settings.kafka, topics), topics
        )
    feed = FileFeed(
        settings.required("input_folder"), RAW_LINE, settings.files_per_batch
    )
    return _filter_by_topics(feed.stream(spark), topics)


def _read_json_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    if settings.kafka_brokers:
        return _read_kafka_messages(spark, settings, [settings.ingest_topic])
    return FolderTopic(spark, settings.output(settings.ingest_topic)).stream()


def _read_parsed_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    return (
        from_messages(_read_json_stream(spark, settings))
        .filter("NOT corrupt")
        .select(*ARRIVAL, *RECORD_FIELDS)
    )


def _read_ordered_json_batches(
    spark: SparkSession, settings: Settings
) -> DataFrame | CommitFeed:
    """Read the JSON topic for jobs that require in-order delivery."""
    if settings.kafka_brokers:
        return _read_json_stream(spark, settings)
    return CommitFeed(
        FolderTopic(spark, settings.output(settings.ingest_topic)),
        settings.commits_per_batch,
    )


def _get_route_folders(
    spark: SparkSession, settings: Settings, details: bool
) -> RouteFolders:
    return RouteFolders(
        spark, settings.output("subjects" if details else "routes"), details
    )


def _get_route_sink(
    spark: SparkSession, settings: Settings, details: bool = False
) -> Topic:
    return (
        KafkaTopic(settings.kafka)
        if settings.kafka_brokers
        else _get_route_folders(spark, settings, details)
    )


def _read_routed_records(
    spark: SparkSession,
    settings: Settings,
    routes: Sequence[str],
    details: bool = False,
) -> DataFrame | CommitFeed:
    if settings.kafka_brokers:
        return _read_kafka_messages(spark, settings, routes, details)
    return _get_route_folders(spark, settings, details).feed(
        routes, settings.commits_per_batch
    )


def _read_dead_letters(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the dead-letter folder. With Kafka, also read the topic and deduplicate, as retries may repeat records."""
    topics = [settings.dead_letter_topic]
    folder_df = FolderTopic(spark, settings.output(settings.dead_letter_topic)).read()
    if not settings.kafka_brokers:
        return folder_df
    kafka_df = kafka.as_topic_messages(
        kafka.read_retained(spark, settings.kafka, topics), topics
    )
    return checkpoint(folder_df.unionByName(kafka_df).dropDuplicates(list(ARRIVAL)))


def parse(spark: SparkSession, settings: Settings) -> None:
    """Parse raw lines into hourly Parquet records, JSON records and dead letters."""
    topics = (
        (settings.ingest_topic, settings.dead_letter_topic)
        if settings.message_outputs
        else ()
    )
    sinks = (_get_topic(spark, settings, name) for name in topics)
    rules = _load_parser_rules(spark, settings)
    table = record_table(spark, settings)
    job = parser.ParserJob(
        rules, table, *sinks, stamps_time=settings.stamp_processing_time
    )
    run_batches(
        _read_raw_lines(spark, settings),
        job,
        settings.checkpoint("parse"),
        settings.schedule,
    )


def route(spark: SparkSession, settings: Settings) -> None:
    """Route each JSON record to the output for its message type."""
    job = RouterJob(routing.ROUTES_BY_TYPE, _get_route_sink(spark, settings))
    run_batches(
        _read_ordered_json_batches(spark, settings),
        job,
        settings.checkpoint("route"),
        settings.schedule,
    )


def enrich(spark: SparkSession, settings: Settings) -> None:
    """Enrich each JSON record with current registry details and route it by subject."""
    registry = StoredRegistry(spark, settings.required("registry"))
    job = RouterJob(
        routing.ROUTES_BY_SUBJECT,
        _get_route_sink(spark, settings, details=True),
        registry,
    )
    run_batches(
        _read_ordered_json_batches(spark, settings),
        job,
        settings.checkpoint("enrich"),
        settings.schedule,
    )


def upsert_positions(spark: SparkSession, settings: Settings) -> None:
    """Upsert routed position reports into the gold positions table."""
    table = gold_table(spark, settings, "gold_positions")
    job = gold.PositionJob(
        table,
        gold.skipped_records_table(spark, settings.output("skipped_positions")),
        settings.score_threshold,
    )
    messages = _read_routed_records(spark, settings, routing.POSITION_ROUTES)
    run_batches(
        messages, job, settings.checkpoint("upsert_positions"), settings.schedule
    )


def upsert_static(spark: SparkSession, settings: Settings) -> None:
    """Upsert routed static and voyage reports into the gold static table."""
    table = gold_table(spark, settings, "gold_static")
    job = gold.StaticJob(
        table, gold.skipped_records_table(spark, settings.output("skipped_static"))
    )
    messages = _read_routed_records(spark, settings, routing.STATIC_ROUTES)
    run_batches(messages, job, settings.checkpoint("upsert_static"), settings.schedule)


def upsert_enriched(spark: SparkSession, settings: Settings) -> None:
    """Upsert registry-enriched records from the position subjects into the gold enriched table."""
    skipped_table = gold.skipped_records_table(
        spark, settings.output("skipped_enriched")
    )
    job = gold.EnrichedPositionJob(
        gold_table(spark, settings, "gold_enriched"),
        skipped_table,
        settings.score_threshold,
    )
    messages = _read_routed_records(
        spark, settings, routing.POSITION_SUBJECTS, details=True
    )
    run_batches(
        messages, job, settings.checkpoint("upsert_enriched"), settings.schedule
    )


def filter_repeats(spark: SparkSession, settings: Settings) -> None:
    """Deduplicate position reports across stations within a ten-minute window."""
    job = gold.DeduplicationJob(
        AppendTable(spark, settings.output("unique_reports"), ARRIVAL | RECORD_FIELDS)
    )
    reports_df = _read_parsed_stream(spark, settings).filter(is_position_report())
    run_batches(
        reports_df, job, settings.checkpoint("filter_repeats"), settings.schedule
    )


def track_fleet(spark: SparkSession, settings: Settings) -> None:
    """Track each vessel's latest position, name, type and destination."""
    records_df = _read_parsed_stream(spark, settings)
    path = settings.output("vessel_states")
    fleet.track_vessel_states(
        records_df, path, settings.checkpoint("track_fleet"), settings.schedule
    )


def watch_silences(spark: SparkSession, settings: Settings) -> None:
    """Maintain the table of vessel reporting gaps lasting two hours or more."""
    job = fleet.DarkGapJob(spark, settings.output("dark_gaps"))
    run_batches(
        _read_parsed_stream(spark, settings),
        job,
        settings.checkpoint("watch_silences"),
        settings.schedule,
    )


def watch_floods(spark: SparkSession, settings: Settings) -> None:
    """Monitor transmitters that flood a topic."""
    monitor = monitors.FloodMonitor(spark, settings.output("floods"))
    run_batches(
        _read_parsed_stream(spark, settings),
        monitor,
        settings.checkpoint("watch_floods"),
        settings.schedule,
    )


def watch_rejections(spark: SparkSession, settings: Settings) -> None:
    """Monitor each topic's hourly dead-letter rate and log a warning while it is too high."""
    parser_options = settings.fragment_limit_seconds, settings.verify_checksums
    monitor = monitors.DeadLetterMonitor(
        spark, settings.output("rejections"), settings.alarm_percent, *parser_options
    )
    run_batches(
        _read_raw_lines(spark, settings),
        monitor,
        settings.checkpoint("watch_rejections"),
        settings.schedule,
    )


def watch_throughput(spark: SparkSession, settings: Settings) -> None:
    """Monitor the rate and volume of each source topic over sliding windows."""
    monitor = monitors.ThroughputMonitor(spark, settings.output("throughput"))
    sizes_df = monitor.line_sizes(_read_raw_lines(spark, settings))
    run_batches(
        sizes_df, monitor, settings.checkpoint("watch_throughput"), settings.schedule
    )


def watch_lag(spark: SparkSession, settings: Settings) -> None:
    """Monitor each topic's hourly lag before and after the parser."""
    messages_df = _read_json_stream(spark, settings)
    path = settings.output("lags")
    lag.track_stage_lags(
        messages_df, path, settings.checkpoint("watch_lag"), settings.schedule
    )


def _read_archived_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    return _filter_by_topics(
        read_archive(spark, settings.required("input_folder")), settings.source_topics
    )


def backfill(spark: SparkSession, settings: Settings) -> None:
    """Backfill records and dead letters from the raw archive in the input folder."""
    raw_df = _read_archived_lines(spark, settings)
    dead_letter_topic = FolderTopic(spark, settings.output(settings.dead_letter_topic))
    parser.backfill(
        raw_df,
        _load_parser_rules(spark, settings),
        record_table(spark, settings),
        dead_letter_topic,
    )


def restate(spark: SparkSession, settings: Settings) -> None:
    """Reprocess a time range of the raw archive with the current rules and overwrite its records."""
    time_range = map(settings.instant, ("restate_from", "restate_until"))
    rules = _load_parser_rules(spark, settings)
    parser.restate(
        _read_archived_lines(spark, settings),
        rules,
        record_table(spark, settings),
        *time_range,
    )


def replay(spark: SparkSession, settings: Settings) -> None:
    """Replay dead letters, adding those that now decode to the records and quarantining the rest."""
    dead_letters_df = _read_dead_letters(spark, settings)
    quarantine_topic = FolderTopic(
        spark, settings.output("still_dead"), {"outcome": "string"}
    )
    parser.replay_dead_letters(
        dead_letters_df,
        _load_code_lists(spark, settings),
        record_table(spark, settings),
        quarantine_topic,
    )


def compact(spark: SparkSession, settings: Settings) -> None:
    """Compact small files in the hourly table."""
    record_table(spark, settings).compact(settings.target_file_mb * MEGABYTE)


def archive(spark: SparkSession, settings: Settings) -> None:
    """Move hourly partitions older than the retention period to the archive table."""
    archive_table = HourlyTable(spark, settings.output("archived_records"))
    record_table(spark, settings).archive(
        archive_table,
        datetime.now(timezone.utc),
        timedelta(days=settings.retention_days),
    )


def compact_gold(spark: SparkSession, settings: Settings) -> None:
    """Compact the gold tables so that reads need not merge upserts. Stop the gold jobs first."""
    for name in _GOLD_TABLE_FACTORIES:
        gold_table(spark, settings, name).compact()


def expire_gold(spark: SparkSession, settings: Settings) -> None:
    """Archive and delete old gold rows, and expire old table versions. Stop the gold jobs first."""
    hot_retention = timedelta(days=settings.gold_hot_days)
    total_retention = timedelta(days=settings.gold_total_days)
    policy = gold.Lifecycle(hot_retention, total_retention, settings.gold_versions)
    for name, table_factory in _GOLD_TABLE_FACTORIES.items():
        archive_table = table_factory(
            spark, settings.output(f"archived_{name}"), settings.mmsi_groups
        )
        for folder in policy.apply(
            gold_table(spark, settings, name), archive_table, datetime.now(timezone.utc)
        ):
            log.info("No version uses %s any more; it can be removed.", folder)


_INGEST_JOBS = (
    parse,
    route,
    enrich,
    upsert_positions,
    upsert_static,
    upsert_enriched,
    filter_repeats,
)
_MONITORING_JOBS = (
    track_fleet,
    watch_silences,
    watch_floods,
    watch_rejections,
    watch_throughput,
    watch_lag,
)
_MAINTENANCE_JOBS = (
    backfill,
    restate,
    replay,
    compact,
    archive,
    compact_gold,
    expire_gold,
)
JOBS = {
    job.__name__: job for job in (*_INGEST_JOBS, *_MONITORING_JOBS, *_MAINTENANCE_JOBS)
}


def main(
    arguments: Sequence[str] | None = None,
    environment: Mapping[str, str] = os.environ,
    spark: SparkSession | None = None,
) -> None:
    """Run the job named in ``arguments`` with the settings in ``environment``."""
    arg_parser = argparse.ArgumentParser(
        "wakeline",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:<17} {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    arg_parser.add_argument("job", choices=JOBS)
    name = arg_parser.parse_args(arguments).job
    settings = Settings.from_environment(environment)
    JOBS[name](spark or build_session(f"wakeline-{name}"), settings)


def run_cli() -> None:
    """Run the job named on the command line, logging progress and warnings to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    main()
