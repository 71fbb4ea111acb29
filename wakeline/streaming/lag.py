"""Pipeline latency metrics, measured before and after the parser using its processing timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    when,
)

from wakeline.functions.clock import HOUR, MAX_EPOCH_SECOND, period_start
from wakeline.operators.json_records import from_messages
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.streaming.runner import Schedule, run_into_table

# Each approximate percentile is an observed lag with a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

_KEYS = {"source_topic": "string", "hour_start": "timestamp", "stage": "string"}
_METRICS = dict.fromkeys(
    ["measured_count", "unmeasured_count", "max_lag_ms", "p50_lag_ms", "p95_lag_ms"],
    "bigint",
)


def _to_epoch_millis(seconds_column: str) -> Column:
    return when(
        col(seconds_column).between(1, MAX_EPOCH_SECOND), col(seconds_column) * 1000
    )


def compute_stage_lags(messages: DataFrame) -> DataFrame:
    """Compute parse, deliver and total lag per topic and hour from a table or stream of JSON records.

    A record missing either timestamp of a stage counts as unmeasured for that stage. Negative lags are kept because
    they reveal clock skew. Each group's state is a bounded-size sketch, merged across tasks and batches.
    """
    received_ms = _to_epoch_millis("received_timestamp")
    processed_ms = _to_epoch_millis("processed_timestamp")
    ingest_ms = unix_millis("ingest_ts")
    lags = {
        "parse": processed_ms - received_ms,
        "deliver": ingest_ms - processed_ms,
        "total": ingest_ms - received_ms,
    }
    stages = array(
        *(
            struct(lit(name).alias("stage"), lag.alias("lag"))
            for name, lag in lags.items()
        )
    )
    percentiles = percentile_approx("lag", [0.5, 0.95], RANK_ACCURACY)
    metrics = (
        count("lag"),
        count_if(isnull("lag")),
        F.max("lag"),
        percentiles[0],
        percentiles[1],
    )
    return (
        from_messages(messages)
        .filter("NOT corrupt")
        .select(
            "source_topic",
            period_start("ingest_ts", HOUR).alias("hour_start"),
            inline(stages),
        )
        .groupBy(*_KEYS)
        .agg(*(metric.alias(name) for name, metric in zip(_METRICS, metrics)))
    )


def lag_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the output of ``compute_stage_lags``."""
    return KeyedTable(spark, path, _KEYS | _METRICS, _KEYS)


def track_stage_lags(
    messages: DataFrame, path: str, checkpoint_dir: str, schedule: Schedule = Schedule()
) -> KeyedTable:
    """Stream ``compute_stage_lags`` results into a table. A late record updates the hour it belongs to."""
    return run_into_table(
        compute_stage_lags(messages),
        lag_table(messages.sparkSession, path),
        checkpoint_dir,
        schedule,
    )
