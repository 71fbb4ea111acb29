"""Live fleet monitoring: current vessel positions and dark gap detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from wakeline.analytics.fixes import is_usable_position, course_or_null, speed_or_null
from wakeline.analytics.silences import MIN_GAP_SECONDS
from wakeline.functions.clock import MAX_EPOCH_SECOND, period_number
from wakeline.functions.geo import distance_km
from wakeline.functions.identifiers import has_valid_mmsi
from wakeline.runtime import checkpoint, lookup_table
from wakeline.schemas import RECORD_FIELDS
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.streaming.runner import MicroBatch, Schedule, run_into_table

STATE_FIELDS = ("vessel_name", "ship_type", "destination")

_MOTION_FIELDS = ("latitude", "longitude", "sog", "cog")
_STATE_SCHEMA = {"mmsi": "bigint", "event_ts": "timestamp"} | {
    name: RECORD_FIELDS[name] for name in (*_MOTION_FIELDS, *STATE_FIELDS)
}
_NOT_RESUMED = MAX_EPOCH_SECOND + 1
_FIX_TYPE = "struct<second: bigint, ingest_ts: timestamp, seq: bigint, latitude: double, longitude: double>"


def _fix_struct(*extra_fields: Column) -> Column:
    """Build a position fix struct that sorts by event time, then by arrival order."""
    return struct(
        col("received_timestamp").alias("second"),
        "ingest_ts",
        "seq",
        "latitude",
        "longitude",
        *extra_fields,
    )


def _newest_first_sort_key(fix: Column) -> Column:
    """Wrap a fix in a sort key that orders by descending event time, then by ascending arrival order."""
    return struct((-fix["second"]).alias("age"), fix.alias("fix"))


def vessel_states(records: DataFrame) -> DataFrame:
    """Return each vessel's latest fix, name, type and destination from batch or streaming records.

    This is a plain aggregation, so high-volume transmitters are partially aggregated before the shuffle,
    and a late-arriving older fix never overwrites a newer position.
    """
    fix = _fix_struct(speed_or_null().alias("sog"), course_or_null().alias("cog"))
    latest_fields = (
        F.max(when(col(name).cast("string") != "", struct("ingest_ts", "seq", name)))[
            name
        ].alias(name)
        for name in STATE_FIELDS
    )
    return (
        records.filter(has_valid_mmsi())
        .groupBy("mmsi")
        .agg(
            F.min(when(is_usable_position(), _newest_first_sort_key(fix)))["fix"].alias(
                "fix"
            ),
            *latest_fields,
        )
        .filter("fix IS NOT NULL")
        .selectExpr(
            "mmsi",
            "timestamp_seconds(fix.second) AS event_ts",
            *(f"fix.{name}" for name in _MOTION_FIELDS),
            *STATE_FIELDS,
        )
    )


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the output of ``vessel_states``, one row per vessel."""
    return KeyedTable(spark, path, _STATE_SCHEMA, ["mmsi"])


def track_vessel_states(
    records: DataFrame,
    path: str,
    checkpoint_folder: str,
    schedule: Schedule = Schedule(),
) -> KeyedTable:
    """Maintain the vessel state table from a stream. Each micro-batch upserts only the vessels it contains."""
    return run_into_table(
        vessel_states(records),
        state_table(records.sparkSession, path),
        checkpoint_folder,
        schedule,
    )


class DarkGapJob:
    """Micro-batch handler that tracks gaps of at least ``dark_seconds`` between a vessel's fixes.

    The table has one row per session of continuous reporting, with its first and last fix and the fix that ``resumed``
    contact. No other fixes are stored: a late fix either falls inside a session, or extends, merges or adds
    sessions. A vessel has at most one session per ``dark_seconds``, regardless of its message volume.

    Rows are keyed and partitioned by the end of the following gap. A fix cannot affect a row whose gap ended
    before it, so a batch prunes days before its earliest fix and shuffles only each vessel's recent rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, dark_seconds: int = MIN_GAP_SECONDS
    ) -> None:
        keys = {"mmsi": "bigint", "silent_until": "bigint"}
        columns = keys | dict.fromkeys(["first", "last", "resumed"], _FIX_TYPE)
        self._table = KeyedTable(spark, path, columns, keys, second="silent_until")
        self._dark_seconds = dark_seconds

    def __call__(self, batch: MicroBatch) -> None:
        sessions_df = checkpoint(
            batch.rows.filter(is_usable_position())
            .groupBy(
                "mmsi", period_number(col("received_timestamp"), self._dark_seconds)
            )
            .agg(
                F.min(_fix_struct()).alias("first"),
                F.min(_newest_first_sort_key(_fix_struct()))["fix"].alias("last"),
            )
            .select("mmsi", "first", "last")
        )
        earliest_df = sessions_df.groupBy(col("mmsi").alias("vessel")).agg(
            F.min("first.second").alias("earliest")
        )
        since = sessions_df.agg(F.min("first.second")).first()[0]
        join_condition = "mmsi = vessel AND silent_until >= earliest"
        stored_df = self._table.read_matching(
            lookup_table(earliest_df), expr(join_condition), since or _NOT_RESUMED
        )
        merged_df = self._merge(
            sessions_df.unionByName(stored_df.select(*sessions_df.columns))
        )
        value_struct = struct("first", "last", "resumed")
        joined_df = merged_df.join(
            stored_df.select(*self._table.keys, value_struct.alias("old")),
            self._table.keys,
            "full",
        )
        changed_df = joined_df.filter(~value_struct.eqNullSafe(col("old"))).withColumn(
            "deleted", isnull("first")
        )
        self._table.upsert(changed_df, batch.identity)

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are less than ``dark_seconds`` apart."""
        vessel_window = Window.partitionBy("mmsi").orderBy("first", "last")
        max_previous_end = F.max("last.second").over(
            vessel_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "after_gap",
                col("first.second") - max_previous_end >= self._dark_seconds,
            )
            .withColumn("stretch", count_if("after_gap").over(vessel_window))
            .groupBy("mmsi", "stretch")
            .agg(
                F.min("first").alias("first"),
                F.min(_newest_first_sort_key(col("last")))["fix"].alias("last"),
            )
            .withColumn("resumed", lead("first").over(vessel_window))
            .withColumn("silent_until", coalesce("resumed.second", lit(_NOT_RESUMED)))
        )

    def gaps(self) -> DataFrame:
        """Return the gaps detected so far, excluding the open interval after a vessel's last fix."""
        return (
            self._table.read()
            .filter("resumed IS NOT NULL")
            .selectExpr(
                "mmsi",
                "timestamp_seconds(last.second) AS gap_start",
                "timestamp_seconds(resumed.second) AS gap_end",
                "resumed.second - last.second AS gap_seconds",
                "last.latitude AS start_latitude",
                "last.longitude AS start_longitude",
                "resumed.latitude AS end_latitude",
                "resumed.longitude AS end_longitude",
                "last",
                "resumed",
            )
            .withColumn("distance_km", distance_km(col("last"), col("resumed")))
            .drop("last", "resumed")
        )
