"""Queries that build and maintain tables: the hourly record table and the gold tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from wakeline.analytics.dashboard import summarise_vessel_days
from wakeline.runtime import checkpoint, new_work_folder
from wakeline.schemas import ARRIVAL, RECORD_FIELDS
from wakeline.sinks.hourly import RETENTION, HourlyTable, hour_path, filter_time_range
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sources.replay import staged
from wakeline.sources.tables import read_table_parallel, read_table
from wakeline.streaming import gold
from wakeline.streaming.runner import run_batches

_NOON = datetime(2025, 12, 30, 12, tzinfo=timezone.utc)
_QUARTER_DAY_CUTOFFS = (_NOON - timedelta(hours=6), _NOON, _NOON + timedelta(hours=6))


def _hourly_table(spark: SparkSession, path: str) -> HourlyTable:
    return HourlyTable(spark, path, ARRIVAL | RECORD_FIELDS)


def _build_records_table(spark: SparkSession, folder: str) -> HourlyTable:
    table = _hourly_table(spark, new_work_folder(spark, "records"))
    table.append(read_table(spark, folder, "ais_records"))
    return table


def _split_by_arrival(df: DataFrame, count: int) -> list[DataFrame]:
    """Split ``df`` into ``count`` consecutive arrival-time ranges of equal duration."""
    arrival_us = unix_micros("ingest_ts")
    min_us, max_us = (
        bound or 0 for bound in df.agg(F.min(arrival_us), F.max(arrival_us)).first()
    )
    boundaries = (
        timestamp_micros(lit(min_us + (max_us + 1 - min_us) * i // count))
        for i in range(count + 1)
    )
    return [
        df.filter((col("ingest_ts") >= start) & (col("ingest_ts") < end))
        for start, end in pairwise(boundaries)
    ]


def write_hour_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all records to hourly partitions, and return each record's partition path.

    Records are partitioned by UTC reception time, so late data lands in the hour it was received. Records without
    a valid reception time fall back to arrival time.
    """
    return (
        _build_records_table(spark, folder)
        .read()
        .select("seq", hour_path(), "mmsi", "message_id", "received_timestamp")
    )


def read_hour_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 12, 25, 21, 30, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 12, 26, 4, 15, tzinfo=timezone.utc),
    table_name: str = "wakeline_hourly_records",
) -> DataFrame:
    """Count records and transmitters per hour and topic in a time range, reading through the catalog.

    The table is written first. Partition pruning skips files outside the range, so the query cost does not depend
    on how much history the table holds.
    """
    _build_records_table(spark, folder).register(table_name)
    return (
        filter_time_range(spark.table(table_name), start, end)
        .groupBy(hour_path(), "source_topic")
        .agg(
            F.count("*").alias("record_count"),
            count_distinct("mmsi").alias("mmsi_count"),
        )
    )


def compact_hour_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records in four appends, compact the table, and return row and file counts per partition.

    Every commit adds a small file to each partition it writes to, which slows down reads. Only partitions with
    too many files are rewritten.
    """
    table = _hourly_table(spark, new_work_folder(spark, "records"))

    def count_files(column_name: str) -> DataFrame:
        return (
            table.data_files().groupBy("hour_path").agg(F.count("*").alias(column_name))
        )

    for batch_df in _split_by_arrival(read_table(spark, folder, "ais_records"), 4):
        table.append(batch_df)
    files_before_df = checkpoint(count_files("files_before"))
    table.compact()
    partition_stats_df = (
        table.read()
        .groupBy(hour_path())
        .agg(
            F.count("*").alias("record_count"),
            count_distinct("mmsi").alias("mmsi_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
    return partition_stats_df.join(files_before_df, "hour_path").join(
        count_files("files_after"), "hour_path"
    )


def archive_old_partitions(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2026, 3, 26, tzinfo=timezone.utc),
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Write the records, apply retention twice, and return each partition's storage tier and row count.

    Hourly partitions that ended at least ``retention`` before ``now`` move to an archive with the same layout.
    Archiving is idempotent, so the second run is a no-op.
    """
    live_table = _build_records_table(spark, folder)
    archive_table = _hourly_table(spark, new_work_folder(spark, "archive"))
    for _ in range(2):
        live_table.archive(archive_table, now, retention)
    all_tiers_df = live_table.read().withColumn("tier", lit("live"))
    all_tiers_df = all_tiers_df.unionByName(
        archive_table.read().withColumn("tier", lit("archive"))
    )
    return all_tiers_df.groupBy(hour_path(), "tier").agg(
        F.count("*").alias("record_count")
    )


def _build_position_job(
    spark: SparkSession, folder: str, work: str
) -> gold.PositionJob:
    """Build the gold position job on a new table seeded from ``gold_positions``."""
    table = gold.position_table(spark, f"{work}/positions")
    table.create(read_table(spark, folder, "gold_positions"))
    return gold.PositionJob(table, gold.skipped_records_table(spark, f"{work}/skipped"))


def _split_at_cutoffs(
    spark: SparkSession, folder: str, cuts: Sequence[datetime]
) -> list[DataFrame]:
    """Split the JSON topic into batches by arrival time; a message exactly at a cutoff goes in the later batch."""
    messages_df = read_table_parallel(spark, folder, "ingest_feed")
    cutoff_conditions = [
        lit(True),
        *(col("ingest_ts") >= lit(cutoff) for cutoff in cuts),
        lit(False),
    ]
    return [
        messages_df.filter(at_or_after_start & ~at_or_after_end)
        for at_or_after_start, at_or_after_end in pairwise(cutoff_conditions)
    ]


def _build_versioned_positions(
    spark: SparkSession, folder: str, cuts: Sequence[datetime]
) -> KeyedTable:
    """Build a table with the stored positions as version 0 and one new version per batch."""
    job = _build_position_job(spark, folder, new_work_folder(spark, "gold"))
    for batch_df in _split_at_cutoffs(spark, folder, cuts):
        job.load(batch_df)
    return job.table


def gold_position_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSON topic into the gold position table, and read the table back through the catalog.

    Duplicate and invalid records are dropped. The rest are upserted by vessel and event time, so late data updates
    a stored position instead of duplicating it. Each micro-batch is one commit.
    """
    work_dir = new_work_folder(spark, "gold")
    job = _build_position_job(spark, folder, work_dir)
    with staged(read_table(spark, folder, "ingest_feed")) as feed:
        run_batches(feed.stream(spark), job, f"{work_dir}/checkpoint")
    job.table.register("wakeline_gold_positions")
    return spark.table("wakeline_gold_positions")


def gold_static_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the JSON topic into the gold static report table in two commits, and return the table.

    One row per vessel and event time, from voyage reports and merged Class B reports. The report with the latest
    arrival time is kept, so loads are idempotent and order-independent.
    """
    work_dir = new_work_folder(spark, "gold-static")
    job = gold.StaticJob(
        gold.static_table(spark, f"{work_dir}/reports"),
        gold.skipped_records_table(spark, f"{work_dir}/skipped"),
    )
    for batch_df in _split_by_arrival(read_table(spark, folder, "ingest_feed"), 2):
        job.load(batch_df)
    return job.table.read()


def gold_time_travel(
    spark: SparkSession, folder: str, cut: datetime = _NOON
) -> DataFrame:
    """Load the messages in two commits split at ``cut``, and return each version's inserts and updates.

    One row per version and changed position, with old and new values as an audit trail of corrections.
    """
    table = _build_versioned_positions(spark, folder, [cut])
    v1_changes_df, v2_changes_df = (
        table.changes(version).withColumn("table_version", lit(version))
        for version in (1, 2)
    )
    value_columns = ["latitude", "longitude", "sog", "updated_ts"]
    old_value_columns = (
        col(f"old.{name}").alias(f"old_{name}") for name in value_columns
    )
    return v1_changes_df.unionByName(v2_changes_df).select(
        "table_version",
        "mmsi",
        "event_ts",
        "change_type",
        *value_columns,
        *old_value_columns,
    )


def gold_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Add columns to the gold position table without rewriting it, upsert the JSON topic, and return the table.

    Rows written afterwards have a processing time and a completeness score; both are null for rows in older files.
    """
    job = _build_position_job(spark, folder, new_work_folder(spark, "gold"))
    job.table.add_columns({"processed_timestamp": "bigint", "completeness": "double"})
    job.load(read_table_parallel(spark, folder, "ingest_feed"))
    return job.table.read()


def gold_catalog_report(
    spark: SparkSession, folder: str, cut: datetime = _NOON
) -> DataFrame:
    """Load both gold tables in two batches, and run the vessel dashboard query from another session after each.

    The reader session is opened beforehand and accesses the tables only by name, like any SQL client. Returns one
    row per batch, vessel and day.
    """
    work_dir = new_work_folder(spark, "gold-catalog")
    reader_session = spark.newSession()
    static_job = gold.StaticJob(
        gold.static_table(spark, f"{work_dir}/static"),
        gold.skipped_records_table(spark, f"{work_dir}/skipped_static"),
    )
    jobs = {
        "wakeline_gold_positions": _build_position_job(spark, folder, work_dir),
        "wakeline_gold_static": static_job,
    }
    for table_name, job in jobs.items():
        job.table.register(table_name)
    for batch_number, batch_df in enumerate(_split_at_cutoffs(spark, folder, [cut]), 1):
        for job in jobs.values():
            job.load(batch_df)
        report_df = summarise_vessel_days(reader_session, *jobs).select(
            lit(batch_number).alias("load_no"), "*"
        )
        report_df.write.parquet(f"{work_dir}/reports", mode="append")
    return spark.read.schema(report_df.schema).parquet(f"{work_dir}/reports")


def _with_stored_copy_count(rows: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    copy_counts_df = stored_keys_df.groupBy(*stored_keys_df.columns).agg(
        F.count("*").alias("stored_copies")
    )
    return rows.join(copy_counts_df, stored_keys_df.columns, "left").select(
        *rows.columns, "stored_copies"
    )


def gold_layer_compaction(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = _QUARTER_DAY_CUTOFFS
) -> DataFrame:
    """Upsert the JSON topic in four commits, compact the table's layers, and then read every version back.

    Earlier versions are unchanged, and the compacted version has the same rows as its predecessor. For the
    compacted version, ``stored_copies`` counts the physical rows per key in the data files.
    """
    table = _build_versioned_positions(spark, folder, cuts)
    table.compact()
    latest_version = table.version().number
    *earlier_dfs, compacted_df = (
        table.read(version).select(lit(version).alias("table_version"), "*")
        for version in range(latest_version + 1)
    )
    with_counts_df = _with_stored_copy_count(
        compacted_df, table.stored_keys(latest_version)
    )
    return with_counts_df.unionByName(
        reduce(DataFrame.union, earlier_dfs), allowMissingColumns=True
    )


def gold_retention_expiry(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2026, 12, 29, 12, tzinfo=timezone.utc),
    lifecycle: gold.Lifecycle = gold.Lifecycle(),
) -> DataFrame:
    """Apply the gold retention policy twice to a table with three versions, and return its hot and archived rows.

    Old positions are archived or deleted depending on age, and old versions expire along with the files only they
    reference. ``stored_copies`` counts the physical rows per key in all remaining files. The second run is a no-op.
    """
    table = _build_versioned_positions(spark, folder, [_NOON])
    archive_table = gold.position_table(spark, new_work_folder(spark, "gold-archive"))
    for _ in range(2):
        lifecycle.apply(table, archive_table, now)
    all_tiers_df = (
        table.read()
        .withColumn("tier", lit("hot"))
        .union(archive_table.read().withColumn("tier", lit("archive")))
    )
    all_tiers_df = all_tiers_df.select(
        *table.keys, "tier", *all_tiers_df.drop(*table.keys, "tier").columns
    )
    return _with_stored_copy_count(
        all_tiers_df, table.stored_keys().union(archive_table.stored_keys())
    )
