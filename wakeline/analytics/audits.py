"""Audits of the JSON topic: schema drift detection and reconciliation against the gold table."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    lit,
    schema_of_variant,
    when,
)

from wakeline.functions.clock import HOUR, period_start
from wakeline.functions.identifiers import is_position_report
from wakeline.operators import dedup, gold
from wakeline.operators.json_records import DECLARED_KEYS, from_messages
from wakeline.operators.strict_json import JSON_OPTIONS
from wakeline.runtime import checkpoint

# JSON value types, keyed by the prefix of the SQL type that Spark infers.
_JSON_TYPE_BY_SQL_TYPE = {
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "text",
    "BOOLEAN": "boolean",
    "ARRAY": "list",
    "OBJECT": "object",
}
# JSON value types that each declared type accepts, in addition to null.
_ACCEPTED_JSON_TYPES = {
    "int": ["integer"],
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "string": ["text"],
    "boolean": ["boolean"],
    "array<string>": ["list"],
    "variant": ["object"],
}


def _to_json_type(sql_type: Column) -> Column:
    cases = (
        when(sql_type.startswith(prefix), json_type)
        for prefix, json_type in _JSON_TYPE_BY_SQL_TYPE.items()
    )
    return coalesce(*cases, lit("null"))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the count and the first and last ingest time for each top-level JSON key and value type.

    ``finding`` is UNKNOWN_KEY for undeclared keys, which the jobs ignore, WRONG_KIND for values that do not match
    the declared type, and DECLARED otherwise. Bodies that do not start with a JSON object contribute no keys.
    """
    key = col("json_key")
    value_type = col("value_kind")
    accepted_pairs = [
        f"{name} {json_type}"
        for name, declared_type in DECLARED_KEYS.items()
        for json_type in _ACCEPTED_JSON_TYPES[declared_type]
    ]
    finding = (
        when(~key.isin(*DECLARED_KEYS), "UNKNOWN_KEY")
        .when(
            (value_type == "null")
            | concat_ws(" ", key, value_type).isin(accepted_pairs),
            "DECLARED",
        )
        .otherwise("WRONG_KIND")
    )
    json_entries = explode(
        from_json("body", "map<string, variant>", JSON_OPTIONS)
    ).alias("json_key", "value")
    return (
        messages.select("ingest_ts", json_entries)
        .withColumn("found_type", schema_of_variant("value"))
        .groupBy(key, _to_json_type(col("found_type")).alias("value_kind"))
        .agg(
            count("*").alias("value_count"),
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
        )
        .withColumn("finding", finding)
    )


def reconcile_gold(
    messages: DataFrame,
    stored_positions: DataFrame,
    threshold: float = gold.COMPLETENESS_THRESHOLD,
) -> DataFrame:
    """Count message outcomes per ingest hour, as if the gold job upserted the messages into ``stored_positions``.

    Each message is corrupt, not a position report, a duplicate, skipped for quality, superseded by a later version
    of its position, an insert or an update. Outcomes are derived from the differences in row counts between
    pipeline stages, which avoids joining each outcome back to its message.
    """
    required_columns = [
        *dedup.ARRIVAL_ORDER,
        *dedup.REPORT_KEY,
        "corrupt",
        "message_id",
        "verdict",
    ]
    validated = checkpoint(
        gold.validate_positions(from_messages(messages), threshold).select(
            *required_columns
        )
    )
    reports = validated.filter(is_position_report())
    deduplicated = checkpoint(
        dedup.first_per_key(reports, dedup.dedup_keys(), dedup.ARRIVAL_ORDER)
    )
    upserts = (
        dedup.last_per_key(
            gold.select_accepted_records(deduplicated),
            gold.KEY_COLUMNS,
            dedup.ARRIVAL_ORDER,
        )
        .join(
            stored_positions.select(
                *gold.KEY_COLUMNS, col("updated_ts").alias("stored_ts")
            ),
            gold.KEY_COLUMNS,
            "left",
        )
        .filter("stored_ts IS NULL OR stored_ts <= updated_ts")
    )
    stages = [
        validated.select(
            "ingest_ts",
            "corrupt",
            when(is_position_report(), True).alias("is_position"),
        ),
        deduplicated.selectExpr("ingest_ts", "verdict = 'KEEP' AS is_kept"),
        upserts.selectExpr("ingest_ts", "stored_ts IS NULL AS is_new"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
        .groupBy(period_start("ingest_ts", HOUR).alias("hour_start"))
        .agg(
            expr("count(corrupt) AS message_count"),
            expr("count_if(corrupt) AS corrupt_count"),
            expr("count_if(NOT corrupt) - count(is_position) AS other_type_count"),
            expr("count(is_position) - count(is_kept) AS copy_count"),
            expr("count_if(NOT is_kept) AS skipped_count"),
            expr("count_if(is_kept) - count(is_new) AS superseded_count"),
            expr("count_if(is_new) AS inserted_count"),
            expr("count_if(NOT is_new) AS corrected_count"),
        )
    )
