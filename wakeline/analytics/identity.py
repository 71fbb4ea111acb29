"""Vessel identity: IMO number validation, static data history, registry reconciliation and entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    nullifzero,
    struct,
    timestamp_seconds,
    when,
)

from wakeline.functions.clock import has_event_time
from wakeline.functions.identifiers import (
    IMO_CHECK_DIGIT,
    IMO_IS_VALID,
    comparable_text,
    has_valid_mmsi,
)
from wakeline.operators.dedup import ARRIVAL_ORDER, REPORT_KEY, last_per_key
from wakeline.operators.graphs import connected_components
from wakeline.operators.registry import RegistryLookup, reception_time
from wakeline.operators.timeline import assign_run_numbers
from wakeline.runtime import lookup_table

VERSIONED_FIELDS = (
    "imo_number",
    "call_sign",
    "vessel_name",
    "ship_type",
    "destination",
    "draught",
)

# Maps each finding type to the field it compares.
_COMPARED_FIELDS = {
    "NAME": "vessel_name",
    "CALL_SIGN": "call_sign",
    "IMO": "imo_number",
}

# IMO numbers and call signs use separate node ID ranges above all MMSIs to avoid collisions.
_FIRST_IMO_NODE = 10**9
_FIRST_CALL_SIGN_NODE = 10**10


def audit_imo_numbers(records: DataFrame) -> DataFrame:
    """Validate each reported IMO number's check digit and count the reports and MMSIs that use it."""
    return (
        records.filter("message_id = 5 AND imo_number > 0")
        .groupBy("imo_number")
        .agg(
            expr(IMO_CHECK_DIGIT).alias("expected_digit"),
            expr(IMO_IS_VALID).alias("is_valid"),
            count("*").alias("report_count"),
            count_distinct("mmsi").alias("mmsi_count"),
        )
    )


def build_static_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's reported identity and voyage details, without gaps or overlaps."""
    reports = records.filter(
        (col("message_id") == 5) & has_valid_mmsi() & has_event_time()
    )
    reports = reports.withColumns(
        {"second": col("received_timestamp"), "details": struct(*VERSIONED_FIELDS)}
    )
    deduplicated = last_per_key(reports, ["mmsi", "second"], ARRIVAL_ORDER).select(
        "mmsi", "second", "details"
    )
    versioned = assign_run_numbers(
        deduplicated,
        lambda previous, current: previous["details"] != current["details"],
        "own_version",
    )
    # Copy each version's first report into the previous version to set that version's valid_to.
    versions_expr = "IF(starts_run AND own_version > 1, array(own_version - 1, own_version), array(own_version))"
    return (
        versioned.withColumn("version_no", explode(expr(versions_expr)))
        .groupBy("mmsi", "version_no")
        .agg(
            timestamp_seconds(F.min("second")).alias("valid_from"),
            timestamp_seconds(
                expr("max(second) FILTER (WHERE version_no < own_version)")
            ).alias("valid_to"),
            min_by("details", "second").alias("details"),
            count_if(col("version_no") == col("own_version")).alias("report_count"),
        )
        .select(
            "mmsi", "version_no", "valid_from", "valid_to", "details.*", "report_count"
        )
    )


def compute_identity_consensus(records: DataFrame) -> DataFrame:
    """Return the most frequent ``value`` per vessel and identity field, with its share of reports (``agreement``).

    Duplicate reports count once, blanks and zeros are ignored, and ties go to the most recently ingested value.
    """
    text_columns = (
        nullif(comparable_text(col(name)), lit("")).alias(name)
        for name in ("vessel_name", "call_sign")
    )
    numeric_columns = (
        nullifzero(name).cast("string").alias(name)
        for name in ("imo_number", "ship_type")
    )
    most_frequent = F.max(struct("votes", "latest", "value"))
    return (
        records.filter(has_valid_mmsi())
        .select(*REPORT_KEY, "ingest_ts", *text_columns, *numeric_columns)
        .unpivot([*REPORT_KEY, "ingest_ts"], None, "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("mmsi", "field_name", "value")
        .agg(
            count_distinct(reception_time()).alias("votes"),
            F.max("ingest_ts").alias("latest"),
        )
        .groupBy("mmsi", "field_name")
        .agg(
            most_frequent["value"].alias("value"),
            F.sum("votes").alias("report_count"),
            count("*").alias("variant_count"),
            (most_frequent["votes"] / F.sum("votes")).alias("agreement"),
        )
    )


def find_registry_mismatches(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Find vessels whose latest static report has no matching registry entry or conflicts with it."""

    def build_finding(
        name: str, condition: Column, reported_value: Column, registry_value: Column
    ) -> Column:
        values = [
            reported_value.cast("string").alias("reported_value"),
            registry_value.cast("string").alias("registry_value"),
        ]
        return when(condition, struct(lit(name).alias("finding"), *values))

    findings = [build_finding("UNREGISTERED", isnull("entry_id"), lit(None), lit(None))]
    for name, field in _COMPARED_FIELDS.items():
        raw_values = col(field), col(f"registered_{field}")
        (reported, registered), blank = (
            (raw_values, 0) if name == "IMO" else (map(comparable_text, raw_values), "")
        )
        findings.append(
            build_finding(
                name,
                (reported != registered) & (reported != blank) & (registered != blank),
                *raw_values,
            )
        )

    registry_columns = {"entry_id": "entry_id"} | {
        f"registered_{field}": field for field in _COMPARED_FIELDS.values()
    }
    latest_reports = last_per_key(
        records.filter("message_id = 5 AND mmsi IS NOT NULL"), ["mmsi"], ARRIVAL_ORDER
    )
    return (
        RegistryLookup(registry, registry_columns)
        .enrich(latest_reports, reception_time())
        .select("mmsi", "seq", "entry_id", inline(array_compact(array(*findings))))
        .select(
            "mmsi", "finding", "seq", "entry_id", "reported_value", "registry_value"
        )
    )


def cluster_identities(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Cluster MMSIs that are transitively linked to the same vessel by shared IMO numbers or call signs.

    Edges connect MMSIs to identifiers rather than to each other, so a widely shared identifier does not
    cause a pairwise explosion.
    """
    columns = ["mmsi", "imo_number", "call_sign"]
    identifiers = (
        records.select(*columns)
        .union(registry.select(*columns))
        .filter(has_valid_mmsi())
        .distinct()
    )
    imo_number = col("imo_number")
    call_sign = comparable_text(col("call_sign"))
    # Prefix with 1 so that call signs differing only in leading zeros do not collide.
    encoded_call_sign = conv(concat(lit("1"), call_sign), 36, 10).cast("bigint")
    targets = array(
        "mmsi",
        when(
            (imo_number >= 1_000_000) & expr(IMO_IS_VALID), imo_number + _FIRST_IMO_NODE
        ),
        when(
            call_sign.rlike(r"\A[A-Z0-9]{4,7}\z"),
            encoded_call_sign + _FIRST_CALL_SIGN_NODE,
        ),
    )
    edges = identifiers.select(
        col("mmsi").alias("source"), explode(array_compact(targets)).alias("target")
    )
    members = (
        connected_components(edges)
        .filter(col("node") < _FIRST_IMO_NODE)
        .toDF("mmsi", "cluster_mmsi")
    )
    cluster_sizes = members.groupBy("cluster_mmsi").agg(
        count("*").alias("cluster_size")
    )
    return members.join(lookup_table(cluster_sizes), "cluster_mmsi").select(
        "mmsi", "cluster_mmsi", "cluster_size"
    )
