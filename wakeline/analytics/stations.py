"""Receiving station and provider metrics: data quality, reception range, and delivery overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from wakeline.analytics.fixes import is_usable_position
from wakeline.functions.clock import HOUR, has_event_time, period_number, utc_date
from wakeline.functions.geo import distance_km, position_struct
from wakeline.functions.identifiers import is_position_report
from wakeline.operators.assembly import assemble
from wakeline.operators.dedup import (
    ARRIVAL_ORDER,
    HAS_REPORT_KEY,
    REPORT_KEY,
    first_per_key,
)
from wakeline.operators.lines import with_tags
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.screening import DROP_REASONS, screen
from wakeline.operators.validation import STANDARD_CHECKS
from wakeline.runtime import checkpoint


def _provider_lookup(stations: DataFrame) -> DataFrame:
    return stations.selectExpr("station_id AS source_station", "provider")


def build_scorecard(validated: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute quality counts, the most frequent violation and median lag per station and UTC ingest date."""
    keys = ["source_station", "ingest_date"]
    ingest_seconds = unix_seconds("ingest_ts")
    station_records = validated.filter("source_station IS NOT NULL").withColumns(
        {
            "ingest_date": utc_date(ingest_seconds),
            "lag": when(has_event_time(), ingest_seconds - col("received_timestamp")),
        }
    )
    violation_ranks = (
        f"struct(-sum(IF(array_contains(violations, '{name}'), count, 0)) AS rank, '{name}' AS name)"
        for name in sorted({check.violation for check in STANDARD_CHECKS})
    )
    top_violation = expr(f"least({', '.join(violation_ranks)})")
    quality_counts = (
        expr(
            f"sum(IF(record_quality = '{quality}', count, 0)) AS {quality.lower()}_count"
        )
        for quality in ("GOOD", "WARN", "ERROR")
    )
    counts = (
        station_records.groupBy(*keys, "mmsi", "record_quality", "violations")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("record_count"),
            *quality_counts,
            count_distinct("mmsi").alias("mmsi_count"),
            when(top_violation["rank"] < 0, top_violation["name"]).alias(
                "top_violation"
            ),
        )
    )
    medians = exact_quantiles(station_records, keys, "lag", {"median_lag_seconds": 50})
    return (
        counts.join(medians, keys, "left")
        .join(_provider_lookup(stations), "source_station", "left")
        .select(*keys, "provider", *counts.drop(*keys).columns, "median_lag_seconds")
    )


def compute_reception_ranges(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum reception range in km for each station with known coordinates."""
    located_stations = stations.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    reports = (
        records.filter(is_usable_position())
        .withColumnRenamed("source_station", "station_id")
        .join(
            located_stations.select("station_id", position_struct().alias("antenna")),
            "station_id",
        )
        .withColumn("km", distance_km(col("antenna"), position_struct()))
    )
    deduplicated = first_per_key(reports, ["station_id", *REPORT_KEY], ARRIVAL_ORDER)
    ranges = checkpoint(deduplicated.select("station_id", "mmsi", "km"))
    totals = ranges.groupBy("station_id").agg(
        count("*").alias("report_count"),
        count_distinct("mmsi").alias("mmsi_count"),
        F.max("km").alias("max_km"),
    )
    quantiles = exact_quantiles(
        ranges, ["station_id"], "km", {"median_km": 50, "p95_km": 95}
    )
    columns = [
        "station_id",
        "report_count",
        "mmsi_count",
        "median_km",
        "p95_km",
        "max_km",
    ]
    return totals.join(quantiles, "station_id").select(*columns)


def summarise_rejections(raw: DataFrame) -> DataFrame:
    """Compute the message count, rejections by reason and overall rejection rate per topic and station.

    The station comes from the tag block of a message's first line. Messages without one are grouped under null.
    """
    reason_counts = (
        count_if(col("drop_reason") == name).alias(f"{name.lower()}_count")
        for name in DROP_REASONS
    )
    rate = (count("drop_reason") / count("*")).alias("rejection_rate")
    screened = with_tags(screen(assemble(raw)), get("lines", 0))
    return screened.groupBy("topic", "source_station").agg(
        count("*").alias("message_count"), *reason_counts, rate
    )


def _count_exclusive_keys(
    receptions: DataFrame, keys: list[Column | str], output_col: str
) -> DataFrame:
    """Count the distinct ``keys`` that are exclusive to each station."""
    bounds = receptions.groupBy(*keys).agg(
        F.min("source_station").alias("first"), F.max("source_station").alias("last")
    )
    return (
        bounds.filter("first = last")
        .groupBy(col("first").alias("source_station"))
        .agg(count("*").alias(output_col))
    )


def compute_outage_impact(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the position reports and vessel hours exclusive to each station, which an outage would lose.

    Records with a null station are excluded because they are not evidence of a second source.
    """
    station_records = records.filter(is_usable_position() & isnotnull("source_station"))
    receptions = checkpoint(
        station_records.select("source_station", *REPORT_KEY).distinct()
    )
    vessel_hour = ["mmsi", period_number(col("received_timestamp"), HOUR)]
    metric_columns = ["report_count", "sole_reports", "sole_vessel_hours"]
    return (
        receptions.groupBy("source_station")
        .agg(count("*").alias("report_count"))
        .join(
            _count_exclusive_keys(receptions, REPORT_KEY, "sole_reports"),
            "source_station",
            "left",
        )
        .join(
            _count_exclusive_keys(receptions, vessel_hour, "sole_vessel_hours"),
            "source_station",
            "left",
        )
        .join(_provider_lookup(stations), "source_station", "left")
        .select("source_station", "provider", *metric_columns)
        .fillna(0, metric_columns)
    )


def compute_provider_overlap(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Count shared position reports and earlier deliveries for each ordered pair of providers.

    Reports are first aggregated by the order in which providers delivered them, so only the few distinct
    rankings are exploded into pairs, rather than every report.
    """
    ranking = "transform(deliveries, d -> struct(d.provider, array_position(deliveries.time, d.time) AS place))"
    ranking_counts = checkpoint(
        records.filter(is_position_report() & expr(HAS_REPORT_KEY))
        .join(_provider_lookup(stations), "source_station")
        .groupBy(*REPORT_KEY, "provider")
        .agg(F.min("ingest_ts").alias("time"))
        .groupBy(*REPORT_KEY)
        .agg(sort_array(collect_list(struct("time", "provider"))).alias("deliveries"))
        .groupBy(expr(ranking).alias("ranking"))
        .count()
    )
    provider_ranks = ranking_counts.select("*", inline("ranking"))
    other_rank = get(
        F.filter("ranking", lambda entry: entry["provider"] == col("other_provider")), 0
    )["place"]
    return (
        provider_ranks.select(
            "*", provider_ranks.agg(collect_set("provider")).scalar().alias("providers")
        )
        .withColumn(
            "other_provider", explode(array_remove("providers", col("provider")))
        )
        .withColumn("other_place", other_rank)
        .groupBy("provider", "other_provider")
        .agg(
            expr("sum(count) AS report_count"),
            expr("sum(IF(size(ranking) = 1, count, 0)) AS exclusive_count"),
            expr("sum(IF(other_place IS NOT NULL, count, 0)) AS shared_count"),
            expr("sum(IF(place < other_place, count, 0)) AS earlier_count"),
        )
    )
