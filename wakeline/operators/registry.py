"""As-of join of records to the vessel registry entry that was valid at each record's timestamp.

The registry is converted to validity intervals once. Records are matched to them with an equi-join, which
avoids shuffling the records as long as the intervals are small enough to broadcast.

For a vessel with a very long history, this would compare each record against every entry. Its intervals are
instead assigned to time buckets (``cell``) whose width (``scale``) roughly matches the interval length, so a
record probes one bucket per width and finds at most 18 intervals in it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from wakeline.functions.clock import DAY, MICROS_PER_SECOND
from wakeline.operators.timeline import with_previous
from wakeline.runtime import checkpoint, lookup_table
from wakeline.schemas import TABLES

# Maps each output column to its source column in the registry.
VESSEL_DETAILS = {
    "entry_id": "entry_id",
    "registry_name": "vessel_name",
    "ship_class": "ship_class",
    "flag_state": "flag_state",
    "fleet_name": "fleet_name",
}
DETAIL_COLUMNS = {
    name: TABLES["vessel_registry"][source] for name, source in VESSEL_DETAILS.items()
}

LONG_HISTORY_THRESHOLD = 64

# Sentinel bounds, in epoch microseconds, before and after every possible record or entry timestamp.
_BEGINNING, _END = -(2**62), 2**62 - 1
_MAX_EPOCH_SECOND = _END // MICROS_PER_SECOND
_UNBUCKETED = 0


def reception_time() -> Column:
    """Return ``received_timestamp``, even if implausible, in epoch microseconds; fall back to ``ingest_ts`` if null."""
    epoch_seconds = col("received_timestamp")
    clamped_seconds = greatest(
        least(epoch_seconds, lit(_MAX_EPOCH_SECOND)), lit(-_MAX_EPOCH_SECOND)
    )
    return when(epoch_seconds.isNull(), unix_micros("ingest_ts")).otherwise(
        clamped_seconds * MICROS_PER_SECOND
    )


def _build_short_history_intervals(entries_df: DataFrame) -> DataFrame:
    """Build intervals for vessels with few entries. Entries superseded in a tie have zero length and are dropped."""
    valid_to = lead("since", 1, _END).over(
        Window.partitionBy("mmsi").orderBy("since", "entry_id")
    )
    df = entries_df.withColumns(
        {"until": valid_to, "scale": lit(_UNBUCKETED), "cell": lit(0).cast("bigint")}
    )
    return df.filter("since < until").drop("entry_id")


def _build_long_history_intervals(
    entries_df: DataFrame, vessels_df: DataFrame
) -> DataFrame:
    """Build bucketed intervals for ``vessels_df``. A leading null entry ensures any timestamp matches exactly one."""
    placeholder_df = vessels_df.withColumn("since", lit(_BEGINNING))
    versions_df = (
        entries_df.join(vessels_df, "mmsi", "left_semi")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("mmsi", "since")
        .agg(max_by("entry", "entry_id").alias("entry"))
    )
    reversed_df = with_previous(
        versions_df.withColumn("second", -col("since")),
        block_length=DAY * MICROS_PER_SECOND,
    )
    return (
        reversed_df.selectExpr(
            "mmsi", "since", "entry", f"coalesce(-previous.second, {_END}) AS until"
        )
        .withColumn("scale", expr("least(4 * length(hex(until - since)), 62)"))
        .withColumn(
            "cell",
            expr(
                "explode(sequence(shiftright(since, scale), shiftright(until - 1, scale)))"
            ),
        )
    )


class RegistryLookup:
    """Precomputed as-of lookup on the vessel registry, reusable across tables and micro-batches.

    A null ``valid_from`` sorts before every timestamp. On a ``valid_from`` tie, the highest ``entry_id`` is used.
    """

    def __init__(
        self,
        registry_df: DataFrame,
        details: Mapping[str, str] = VESSEL_DETAILS,
        history_threshold: int = LONG_HISTORY_THRESHOLD,
    ) -> None:
        entries_df = registry_df.filter("mmsi IS NOT NULL").select(
            "mmsi",
            "entry_id",
            coalesce(unix_micros("valid_from"), lit(_BEGINNING)).alias("since"),
            struct(
                *(col(source).alias(name) for name, source in details.items())
            ).alias("entry"),
        )
        skewed_df = (
            entries_df.groupBy("mmsi")
            .count()
            .filter(col("count") > history_threshold)
            .select("mmsi")
        )
        self._scales = None
        if skewed_df.isEmpty():
            intervals_df = _build_short_history_intervals(entries_df)
        else:
            skewed_df = lookup_table(skewed_df)
            bucketed_df = checkpoint(
                _build_long_history_intervals(entries_df, skewed_df)
            )
            self._scales = lookup_table(
                bucketed_df.groupBy("mmsi").agg(collect_set("scale").alias("scales"))
            )
            intervals_df = _build_short_history_intervals(
                entries_df.join(skewed_df, "mmsi", "left_anti")
            ).unionByName(bucketed_df)
        self._intervals = lookup_table(
            intervals_df.select(struct("*").alias("in_force"))
        )

    def enrich(self, df: DataFrame, as_of_micros: Column) -> DataFrame:
        """Add the details valid at ``as_of_micros`` (epoch microseconds); null if it is null or no entry matches."""
        probe_df = df.withColumn("lookup_time", as_of_micros)
        as_of_condition = "mmsi = in_force.mmsi AND lookup_time >= in_force.since AND lookup_time < in_force.until"
        if self._scales is None:
            joined_df = probe_df.join(self._intervals, expr(as_of_condition), "left")
        else:
            scales = expr(
                f"IF(scales IS NULL OR lookup_time IS NULL, array({_UNBUCKETED}), scales)"
            )
            probe_df = probe_df.join(self._scales, "mmsi", "left").withColumn(
                "scale", explode(scales)
            )
            bucket = f"IF(scale = {_UNBUCKETED}, 0, shiftright(lookup_time, scale))"
            condition = expr(
                f"{as_of_condition} AND scale = in_force.scale AND {bucket} = in_force.cell"
            )
            joined_df = probe_df.join(self._intervals, condition, "left").filter(
                f"scale = {_UNBUCKETED} OR in_force IS NOT NULL"
            )
        return joined_df.select(*df.columns, "in_force.entry.*")
