"""Feed health metrics: line reconciliation, violation rates, outages, ingestion lag and distinct vessel counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    unix_seconds,
)

from wakeline.functions.clock import (
    DAY,
    HOUR,
    has_event_time,
    period_number,
    period_start,
)
from wakeline.functions.sentences import strip_line
from wakeline.operators.assembly import assemble
from wakeline.operators.screening import screen

LATE_THRESHOLD_MILLIS = 600_000

# 2**14 registers give a standard error of 0.8 % in about 16 KB.
SKETCH_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def reconcile_raw_lines(raw: DataFrame) -> DataFrame:
    """Count raw lines by topic, hour and outcome: blank, unassembled, rejected or accepted.

    Lines are counted in their own ingestion hour, and messages in the hour of the line that completed them.
    """
    is_blank = coalesce(strip_line(col("raw_text")), lit("")) == ""
    ingested_lines = raw.select("topic", "ingest_ts", is_blank.alias("blank"))
    outcomes = (
        screen(assemble(raw))
        .select(
            "topic", "seq", "drop_reason", inline(arrays_zip("line_seqs", "line_times"))
        )
        .selectExpr(
            "topic",
            "line_times AS ingest_ts",
            "drop_reason IS NULL AS accepted",
            "line_seqs = seq AS completes",
        )
    )
    return (
        ingested_lines.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("topic", period_start("ingest_ts", HOUR).alias("hour_start"))
        .agg(
            expr("count(blank) AS line_count"),
            expr("count_if(blank) AS blank_lines"),
            expr("count_if(NOT blank) - count(accepted) AS unassembled_lines"),
            expr("count_if(NOT accepted) AS rejected_lines"),
            expr("count_if(accepted) AS accepted_lines"),
            expr("count_if(completes AND NOT accepted) AS rejected_messages"),
            expr("count_if(completes AND accepted) AS accepted_messages"),
        )
    )


def _grouping_set_label(*labels: str) -> Column:
    """Label each row's grouping set. ``labels`` go from finest to coarsest grain, each omitting one more column."""
    return get(lit(list(labels)), bit_count(grouping_id())).alias("grain")


def compute_violation_rates(validated: DataFrame) -> DataFrame:
    """Compute each violation's rate and record and transmitter counts by topic and type, by topic, and overall.

    Every record is also counted under a null violation, which provides the denominator for the rates.
    """
    keys = ["violation", "source_topic", "message_id"]
    total_records = F.max("record_count").over(
        Window.partitionBy("grain", "source_topic", "message_id")
    )
    return (
        validated.groupBy("source_topic", "message_id", "mmsi", "violations")
        .count()
        .withColumn(
            "violation",
            explode(
                array_append(array_distinct("violations"), lit(None).cast("string"))
            ),
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            _grouping_set_label("type", "topic", "all"),
            F.sum("count").alias("record_count"),
            count_distinct("mmsi").alias("mmsi_count"),
        )
        .select("grain", *keys, "record_count", "mmsi_count")
        .withColumn("violation_rate", col("record_count") / total_records)
        .filter("violation IS NOT NULL")
    )


def find_feed_outages(records: DataFrame) -> DataFrame:
    """Find runs of hours with no records for a topic or station, within the dataset's overall time range."""
    feeds_expr = "stack(2, 'topic', source_topic, 'station', source_station) AS (feed_kind, feed_name)"
    hour = period_number(unix_seconds("ingest_ts"), HOUR)
    observed_range = records.select(
        struct(F.min(hour).alias("first"), F.max(hour).alias("last"))
    ).scalar()
    feed_window = Window.partitionBy("feed_kind", "feed_name").orderBy("hour")
    # Emit the gap before each active hour, plus the trailing gap after a feed's last active hour.
    gaps_expr = (
        "stack(2, coalesce(before + 1, observed.first), hour, "
        "hour + 1, IF(after IS NULL, observed.last + 1, NULL)) AS (since, until)"
    )
    return (
        records.select(hour.alias("hour"), expr(feeds_expr))
        .filter("feed_name IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "before": lag("hour").over(feed_window),
                "after": lead("hour").over(feed_window),
            }
        )
        .select("*", observed_range.alias("observed"))
        .selectExpr("feed_kind", "feed_name", gaps_expr)
        .filter("since < until")
        .selectExpr(
            "feed_kind",
            "feed_name",
            f"timestamp_seconds(since * {HOUR}) AS gap_start",
            f"timestamp_seconds(until * {HOUR}) AS gap_end",
            "until - since AS silent_hours",
        )
    )


def compute_lag_percentiles(records: DataFrame) -> DataFrame:
    """Estimate reception-to-ingestion lag percentiles (ms) per topic and hour, using mergeable summaries."""
    lag_ms = unix_millis("ingest_ts") - 1000 * col("received_timestamp")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        lag_ms, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        records.filter(isnotnull("source_topic") & has_event_time())
        .groupBy("source_topic", period_start("ingest_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("record_count"),
            count_if(lag_ms > LATE_THRESHOLD_MILLIS).alias("late_count"),
            F.max(lag_ms).alias("max_lag_ms"),
            *(
                quantiles[i].alias(f"p{percentile}_lag_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def build_hourly_vessel_sketches(records: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch of MMSIs for each topic and hour."""
    return (
        records.filter("mmsi IS NOT NULL AND source_topic IS NOT NULL")
        .groupBy("source_topic", period_start("ingest_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg("mmsi", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct MMSIs per topic by hour, by day and overall."""
    keys = ["source_topic", "day_start", "hour_start"]
    return (
        sketches.withColumns(
            {"day_start": period_start("hour_start", DAY), "heard": col("hour_start")}
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            _grouping_set_label("hour", "day", "all"),
            coalesce("hour_start", "day_start", F.min("heard")).alias("period_start"),
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vessel_estimate"),
        )
        .select(
            "grain", "source_topic", "period_start", "record_count", "vessel_estimate"
        )
    )
