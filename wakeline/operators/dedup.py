"""Deduplicate reports delivered by multiple stations or by retries.

The deduplication key is ``mmsi`` and ``received_timestamp``. A row with a null in either is never a duplicate.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from wakeline.functions.clock import MICROS_PER_SECOND, period_number
from wakeline.runtime import checkpoint, lookup_table
from wakeline.schemas import get_column_types, to_ddl

DEDUP_WINDOW_SECONDS = 30
DEDUP_TTL_SECONDS = 600
MAX_DUPLICATES_PER_PERIOD = 256

REPORT_KEY = ["mmsi", "received_timestamp"]
ARRIVAL_ORDER = ["ingest_ts", "seq"]
HAS_REPORT_KEY = "mmsi IS NOT NULL AND received_timestamp IS NOT NULL"


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark keeps one row per key and task before the shuffle, which limits skew."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("rank_in_key", rank).filter("rank_in_key = 1").drop("rank_in_key")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def dedup_keys(window_seconds: int = DEDUP_WINDOW_SECONDS) -> list[Column]:
    """Return the grouping keys for duplicates: the report key and the epoch-aligned arrival window."""
    fallback_key = expr(f"IF({HAS_REPORT_KEY}, NULL, seq)")
    return [
        *map(col, REPORT_KEY),
        period_number(unix_seconds("ingest_ts"), window_seconds),
        fallback_key,
    ]


def _first_arrival(df: DataFrame) -> Column:
    return F.min(struct(*ARRIVAL_ORDER, *df.drop(*ARRIVAL_ORDER).columns)).alias(
        "first"
    )


def deduplicate_by_window(
    reports: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Keep the first row per report and window, adding the group's row count (``copies``) and ``station_count``."""
    groups = reports.groupBy(*dedup_keys(window_seconds)).agg(
        _first_arrival(reports),
        count("*").alias("copies"),
        count_distinct("source_station").alias("station_count"),
    )
    return groups.select(
        *(f"first.{name}" for name in reports.columns), "copies", "station_count"
    )


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch], memory: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows that arrive at least ``memory`` (the TTL in microseconds) after the last kept row for their key.

    Input must be sorted by report key and arrival. If the next row to keep may have been filtered out upstream
    (the TTL expires before ``unseen_until``), the scan of that key ends with a marker row giving the ``resume`` time.
    """
    current_key, expires_at = None, 0
    for batch in batches:
        indices, resume_times = [], []
        columns = (
            batch[name].cast(pa.int64()).to_pylist()
            for name in (*REPORT_KEY, "ingest_ts", "unseen_until")
        )
        for index, (*key, arrival_micros, unseen_until) in enumerate(zip(*columns)):
            if key != current_key or arrival_micros >= expires_at:
                indices.append(index)
                resume_times.append(None)
                current_key = key
                expires_at = arrival_micros + memory
            elif unseen_until is not None and expires_at < unseen_until:
                indices.append(index)
                resume_times.append(expires_at)
                expires_at = math.inf
        yield batch.take(pa.array(indices, pa.int64())).append_column(
            "resume", pa.array(resume_times, pa.int64())
        )


def _resume_deduplication(
    reports: DataFrame, resume_points: DataFrame, memory: int, copies_per_period: int
) -> DataFrame:
    """Deduplicate each key from its ``resume`` time, scanning the first ``copies_per_period`` rows per TTL period."""
    elapsed_micros = unix_micros("ingest_ts") - col("resume")
    period_end = unix_micros("ingest_ts") - elapsed_micros % memory + memory
    candidates = (
        reports.join(lookup_table(resume_points), REPORT_KEY)
        .filter(elapsed_micros >= 0)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*REPORT_KEY, period_end).orderBy(*ARRIVAL_ORDER)
            ),
        )
        .filter(col("place") <= copies_per_period)
        .select(
            *reports.columns,
            when(col("place") == copies_per_period, period_end).alias("unseen_until"),
        )
    )
    sorted_df = candidates.repartition(*REPORT_KEY).sortWithinPartitions(
        *REPORT_KEY, *ARRIVAL_ORDER
    )
    return sorted_df.mapInArrow(
        partial(_deduplicate_sorted_batches, memory=memory),
        to_ddl(get_column_types(candidates) | {"resume": "bigint"}),
    )


def deduplicate_with_ttl(
    reports: DataFrame,
    ttl_seconds: int = DEDUP_TTL_SECONDS,
    copies_per_period: int = MAX_DUPLICATES_PER_PERIOD,
) -> DataFrame:
    """Drop rows that arrive less than ``ttl_seconds`` after the last kept row with the same report key.

    The first row per key is always kept, and dropped rows do not extend the TTL. The rare keys that recur after
    expiry are scanned in arrival order. The more duplicates a key has, the closer its next kept row is to the
    start of each TTL period, so the scan needs only the first few rows per period. If it drifts past those
    rows, it resumes in another iteration with realigned periods.
    """
    keyed_reports = reports.filter(HAS_REPORT_KEY)
    result_dfs = [
        reports.filter(f"NOT ({HAS_REPORT_KEY})"),
        first_per_key(keyed_reports, REPORT_KEY, ARRIVAL_ORDER),
    ]
    arrival_micros = unix_micros("ingest_ts")
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    time_bounds = keyed_reports.groupBy(*REPORT_KEY).agg(
        (F.min(arrival_micros) + ttl_micros).alias("resume"),
        F.max(arrival_micros).alias("latest"),
    )
    pending_df = checkpoint(time_bounds.filter("latest >= resume"))
    while not pending_df.isEmpty():
        scanned_df = checkpoint(
            _resume_deduplication(
                keyed_reports,
                pending_df.select(*REPORT_KEY, "resume"),
                ttl_micros,
                copies_per_period,
            )
        )
        result_dfs.append(scanned_df.filter("resume IS NULL").select(*reports.columns))
        pending_df = scanned_df.filter("resume IS NOT NULL")
    return reduce(DataFrame.unionByName, result_dfs)
