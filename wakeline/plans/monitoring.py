"""Monitoring queries for feed, station and provider health."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import audits, calibration, feed_health, stations, tuning
from wakeline.operators.validation import validate
from wakeline.plans.shapes import load_code_lists
from wakeline.runtime import new_work_folder
from wakeline.sources.replay import staged
from wakeline.sources.tables import read_table_parallel, read_table, stream_table
from wakeline.streaming.lag import track_stage_lags
from wakeline.streaming.monitors import (
    DeadLetterMonitor,
    FloodMonitor,
    ThroughputMonitor,
)
from wakeline.streaming.runner import run_batches


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ais_records")


def _read_validated_records(spark: SparkSession, folder: str) -> DataFrame:
    return validate(_read_records(spark, folder), load_code_lists(spark, folder))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw lines by outcome for each topic and hour.

    Blank, unassembled, rejected and accepted lines sum to the input count, so any data loss is detectable.
    """
    return feed_health.reconcile_raw_lines(
        read_table_parallel(spark, folder, "raw_lines")
    )


def dead_letter_rate_alarm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the raw stream for hours in which a topic's dead-letter rate exceeds 1%.

    Returns one row per topic and hour, updated on every batch, with the most frequent rejection reason.
    """
    work_dir = new_work_folder(spark, "alarm")
    monitor = DeadLetterMonitor(spark, f"{work_dir}/hours")
    with staged(read_table(spark, folder, "raw_lines")) as feed:
        run_batches(feed.stream(spark), monitor, f"{work_dir}/checkpoint")
    return monitor.figures()


def throughput_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track each topic's rate, volume and peak throughput over sliding five-minute windows of the stream.

    Returns one row per topic and window start minute. Use the per-second peak for capacity planning.
    """
    work_dir = new_work_folder(spark, "throughput")
    monitor = ThroughputMonitor(spark, work_dir)
    line_sizes = monitor.line_sizes(stream_table(spark, folder, "raw_lines"))
    run_batches(line_sizes, monitor, f"{work_dir}/checkpoint")
    return monitor.windows.read()


def heavy_transmitters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (transmitters with over 1% of a topic's records) using fixed-size streaming state.

    There are no false negatives above the threshold, and the count error is at most 0.125% of the topic's total.
    """
    work_dir = new_work_folder(spark, "floods")
    monitor = FloodMonitor(spark, f"{work_dir}/summaries")
    transmitters = stream_table(spark, folder, "ais_records").select(
        "source_topic", "mmsi"
    )
    run_batches(transmitters, monitor, f"{work_dir}/checkpoint")
    return monitor.heavy_transmitters()


def stage_lag_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track parse, delivery and end-to-end latency on the live JSON topic, per source topic and hour.

    When the feed lags, this shows whether the delay comes from the providers and parser or from downstream stages.
    """
    work_dir = new_work_folder(spark, "lag")
    messages = stream_table(spark, folder, "ingest_feed")
    return track_stage_lags(
        messages, f"{work_dir}/lags", f"{work_dir}/checkpoint"
    ).read()


def station_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each station's daily record quality, most frequent violation and clock offset.

    Returns one row per station and day, with its provider. The offset is the exact median reception-to-ingest lag.
    """
    return stations.build_scorecard(
        _read_validated_records(spark, folder), read_table(spark, folder, "stations")
    )


def violation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up violation counts and rates by topic and message type.

    ``grain`` distinguishes per-type rows from topic subtotals and grand totals. A rate's denominator is all records
    at that grain, including those without violations.
    """
    return feed_health.compute_violation_rates(_read_validated_records(spark, folder))


def feed_gap_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages in which a topic or station delivered no records.

    Returns one row per feed and run of consecutive empty hours, including those at the start or end of the log.
    """
    return feed_health.find_feed_outages(_read_records(spark, folder))


def provider_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare providers by shared, first-delivered and exclusive position reports.

    Returns one row per ordered provider pair, for assessing the value of each subscription.
    """
    return stations.compute_provider_overlap(
        _read_records(spark, folder), read_table(spark, folder, "stations")
    )


def station_reception_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reception range of each coast station.

    Returns the median, 95th percentile and maximum report distance. A short range suggests a weak antenna.
    """
    return stations.compute_reception_ranges(
        _read_records(spark, folder), read_table(spark, folder, "stations")
    )


def approx_distinct_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct transmitters by hour, by day and overall.

    Distinct counts are not additive, but sketches are mergeable, so longer periods need no rescan of the records.
    """
    path = new_work_folder(spark, "sketches")
    sketches = feed_health.build_hourly_vessel_sketches(_read_records(spark, folder))
    sketches.write.parquet(path)
    return feed_health.estimate_distinct_vessels(
        spark.read.schema(sketches.schema).parquet(path)
    )


def ingest_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reception-to-ingest lag percentiles per topic and hour.

    Percentiles are approximate; the maximum lag and the count of records over ten minutes late are exact.
    """
    return feed_health.compute_lag_percentiles(_read_records(spark, folder))


def correct_station_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Derive an event time for every record, correcting station clock skew and timestamp units."""
    corrected = calibration.with_corrected_times(_read_records(spark, folder))
    return corrected.select(
        "seq", "source_station", "received_timestamp", "event_ts", "time_source"
    )


def estimate_station_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each station's location from the vessel positions it receives, with a reliability flag."""
    return calibration.estimate_station_locations(
        _read_records(spark, folder), read_table(spark, folder, "stations")
    )


def station_rejection_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise dead-letter reasons by station.

    The dead-letter alarm identifies a topic and hour; this identifies the receivers to investigate and why their
    lines are rejected. Returns one row per topic and station.
    """
    return stations.summarise_rejections(
        read_table_parallel(spark, folder, "raw_lines")
    )


def station_outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reports and vessel hours covered exclusively by each station.

    Returns one row per station, for deciding which need a backup and which can be retired without losing coverage.
    """
    return stations.compute_outage_impact(
        _read_records(spark, folder), read_table(spark, folder, "stations")
    )


def fragment_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the multi-line messages assembled under several fragment timeouts.

    The full log is assembled once per timeout. Returns one row per topic and timeout, for tuning the parser.
    """
    return tuning.simulate_fragment_timeouts(
        read_table_parallel(spark, folder, "raw_lines")
    )


def watermark_delay_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late records a consumer would drop under several watermark delays.

    Returns one row per topic and delay, for trading off streaming state size against loss of satellite data.
    """
    return tuning.simulate_watermark_drops(_read_records(spark, folder))


def ingest_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the keys and value types in the JSON topic with the declared record schema.

    Returns one row per key and type, with first and last ingest times to show when a producer changed.
    """
    return audits.detect_schema_drift(read_table_parallel(spark, folder, "ingest_feed"))


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count JSON messages by their outcome in the gold job, per hour.

    The outcomes sum to the hourly message count, which explains why the table has fewer rows than the topic.
    No table is modified, so this also serves as a dry run of a load.
    """
    messages = read_table_parallel(spark, folder, "ingest_feed")
    gold_positions = read_table(spark, folder, "gold_positions")
    return audits.reconcile_gold(messages, gold_positions)
