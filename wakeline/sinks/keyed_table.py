"""A table with one row per key that supports atomic upserts, time travel and additive schema evolution.

This is a Parquet-only substitute for a lakehouse table format. A position feed updates every MMSI bucket
in every batch, so copy-on-write would rewrite a whole day each minute. Instead the table is merge-on-read: an
upsert writes only its own rows as a new layer. Readers scan days stored in a single layer directly, and
deduplicate by key only where layers overlap. Layers of similar size are compacted, so both the layer count and
write amplification grow only logarithmically with table size.

Data not referenced by a version is never read, and files are immutable. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from wakeline.files import Files
from wakeline.functions.clock import DAY
from wakeline.operators.dedup import last_per_key
from wakeline.runtime import lookup_table, use_small_partitions
from wakeline.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    build_typed_projection,
)
from wakeline.sinks.versions import Layer, Version, VersionLog

LAYERS_PER_MERGE = 8
EPOCH_DAY, GROUP = "epoch_day", "mmsi_group"

# Timestamps before 2000 or after 2099 come from faulty clocks and are clamped to the day partitions bordering that range.
_FIRST_DAY, _LAST_DAY = 10_956, 47_482

_TOMBSTONE_FIELD = {"deleted": "boolean"}
_NOT_DELETED = "deleted IS NOT TRUE"


def _to_epoch_day(second: int) -> int:
    return min(max(second // DAY, _FIRST_DAY), _LAST_DAY)


def _mmsi_bucket_sql(mmsi: int | str, version: Version) -> str:
    return f"pmod(hash(bigint({mmsi})), {version.mmsi_groups})"


class KeyedTable:
    """A keyed table at ``path``, initialized with the given ``columns`` and ``mmsi_groups``.

    Rows with the same ``keys`` are deduplicated by the greatest ``newest_by``, with ties going to the latest commit.
    If ``second`` is set (a SQL expression deriving a row's epoch second from its keys), files are partitioned by
    UTC day. If ``mmsi_groups`` is set, they are bucketed by a hash of the MMSI.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        mmsi_groups: int | None = None,
        second: str | None = None,
    ) -> None:
        self.spark = spark
        self.files = Files(spark, path)
        self.keys = list(keys)
        self._newest_by = list(newest_by)
        self._second = second
        self._log = VersionLog(self.files, Version(-1, 0.0, columns, mmsi_groups))
        self._names: set[str] = set()

    def version(
        self, version_number: int | None = None, as_of: datetime | None = None
    ) -> Version:
        """Return the given version, the last one committed by ``as_of``, or by default the latest."""
        return self._log.get(version_number, as_of)

    def read(
        self, version_number: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read a version of the table. Filters on key columns are pushed down to the file scan."""
        version = self.version(version_number, as_of)
        return self._current(version).filter(_NOT_DELETED).select(*version.columns)

    def read_period(self, start: int, end: int) -> DataFrame:
        """Read the latest rows in ``[start, end)``, given in epoch seconds, scanning only those days' partitions."""
        version = self.version().with_days(
            lambda day: _to_epoch_day(start) <= day <= _to_epoch_day(end - 1)
        )
        df = self._current(version).filter(F.expr(self._second).between(start, end - 1))
        return df.filter(_NOT_DELETED).select(*version.columns)

    def read_vessel(self, mmsi: int) -> DataFrame:
        """Read the latest rows for one vessel, scanning only its MMSI bucket."""
        version = self.version()
        df = self._current(version).filter(col("mmsi") == mmsi)
        if version.mmsi_groups:
            df = df.filter(f"{GROUP} = {_mmsi_bucket_sql(int(mmsi), version)}")
        return df.filter(_NOT_DELETED).select(*version.columns)

    def read_matching(self, lookup_df: DataFrame, on: Column, since: int) -> DataFrame:
        """Read the latest rows from the day of epoch second ``since`` onward, semi-joined to ``lookup_df`` on a key condition."""
        return self._matching(
            self.version().with_days(lambda day: day >= _to_epoch_day(since)),
            lookup_df,
            on,
        )

    def stored_keys(self, version_number: int | None = None) -> DataFrame:
        """Return every row's key, including superseded rows, from a version's layers or by default all remaining files."""
        folders = (
            self._stored_layers()
            if version_number is None
            else self.version(version_number).layers
        )
        key_schema = {name: self.version().columns[name] for name in self.keys}
        reader = self.spark.read.schema(to_ddl(key_schema)).option(
            "recursiveFileLookup", "true"
        )
        return (
            reader.parquet(*map(self.files.url, folders))
            if folders
            else create_empty_df(self.spark, key_schema)
        )

    def changes(self, version_number: int) -> DataFrame:
        """Return the rows a version inserted or updated (``change_type``), with previous values in the ``old`` struct.

        Only keys in the layer written by that version are compared, so a small commit shuffles few rows.
        """
        version = self.version(version_number)
        previous = self.version(version_number - 1)
        added_layers = {
            folder: layer
            for folder, layer in version.layers.items()
            if folder not in previous.layers
        }
        written_keys_df = lookup_table(
            self._current(replace(version, layers=added_layers)).select(*self.keys)
        )
        days = {day for layer in added_layers.values() for day in layer.days}
        new_df, old_df = (
            self._matching(snapshot.split(days)[0], written_keys_df, self.keys)
            for snapshot in (version, previous)
        )
        old_df = conform_to_schema(old_df, version.columns).select(
            *self.keys, struct("*").alias("old")
        )
        changed_df = new_df.join(old_df, self.keys, "left").filter(
            ~struct(*new_df.columns).eqNullSafe(col("old"))
        )
        return changed_df.withColumn(
            "change_type", when(isnull("old"), "insert").otherwise("update")
        )

    def create(self, rows: DataFrame) -> None:
        """Commit ``rows`` as version 0 unless the table already exists. Keys must be unique."""
        version = self.version()
        if version.number < 0:
            self._commit(self._with_layer(version, rows), "create")

    def has_taken(self, batch: tuple[str, int]) -> bool:
        """Return whether a micro-batch, identified by (stream ID, batch ID), has been committed."""
        stream_id, batch_id = batch
        return self.version().last_batches.get(stream_id, -1) >= batch_id

    def upsert(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Insert or replace whole rows. A row whose optional ``deleted`` column is true deletes its key.

        Without ``newest_by``, the keys in ``rows`` must be unique. An already committed ``batch``
        is skipped, which makes micro-batch replays idempotent.
        """
        if batch and self.has_taken(batch):
            return
        latest_df = (
            last_per_key(rows, self.keys, self._newest_by) if self._newest_by else rows
        )
        version = self._with_layer(self.version(), latest_df)
        version = replace(
            version, last_batches=version.last_batches | dict([batch] if batch else [])
        )
        merge_count = _count_layers_to_compact(
            [layer.size for layer in version.layers.values()]
        )
        self._commit(
            (
                self._merge_newest(version, merge_count)
                if merge_count >= LAYERS_PER_MERGE
                else version
            ),
            "upsert",
        )

    def add_columns(self, columns: Columns) -> None:
        """Add columns without rewriting data files. Existing rows read as null in the new columns."""
        version = self.version()
        if any(
            version.columns.get(name, data_type) != data_type
            for name, data_type in columns.items()
        ):
            raise ValueError("the type of a stored column cannot change")
        if not columns.keys() <= version.columns.keys():
            self._commit(
                replace(version, columns=version.columns | columns), "add columns"
            )

    def compact(self) -> None:
        """Merge all layers into one, so that reads become a plain scan."""
        version = self.version()
        if version.number >= 0 and version.operation != "compact":
            layer_count = len(version.layers)
            self._commit(
                (
                    self._merge_newest(version, layer_count)
                    if layer_count > 1
                    else version
                ),
                "compact",
            )

    def delete_before(self, second: int) -> None:
        """Commit a version whose files contain no superseded rows and no rows before the given epoch second.

        Earlier day partitions are dropped. Only the cutoff day and days spanning multiple layers are rewritten.
        """
        version = self.version()
        cutoff_day = _to_epoch_day(second)
        is_retained = F.expr(self._second) >= second
        expired_df = self._current(
            version.with_days(lambda day: day <= cutoff_day)
        ).filter(~is_retained)
        if version.shared_days() or not expired_df.isEmpty():
            to_rewrite, unchanged = version.with_days(
                lambda day: day >= cutoff_day
            ).split(version.shared_days() | {cutoff_day})
            self._commit(
                self._with_layer(
                    unchanged,
                    self._current(to_rewrite).filter(_NOT_DELETED).filter(is_retained),
                ),
                "delete",
            )

    def expire_versions(self, keep: int) -> list[str]:
        """Expire all but the last ``keep`` versions and clean up unreferenced data.

        Only directories written by this instance are deleted. The rest are returned for the table's owner to remove.
        """
        referenced_days: dict[str, set[int]] = {}
        for version in self._log.keep_last(keep):
            for folder, layer in version.layers.items():
                referenced_days.setdefault(folder, set()).update(layer.days)
        unreferenced = [
            folder for folder in self._stored_layers() if folder not in referenced_days
        ]
        for folder, days in referenced_days.items():
            unreferenced += [
                f"{folder}/{EPOCH_DAY}={day}"
                for day in self._days_in(folder)
                if day not in days
            ]
        for folder in unreferenced:
            self.files.discard(folder)
        return [
            self.files.url(folder)
            for folder in unreferenced
            if self.files.exists(folder)
        ]

    def register(self, name: str) -> None:
        """Register a catalog view over the table's files, refreshed on every commit made by this instance."""
        self._names.add(name)
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        quoted_name = ".".join(
            f"`{part}`" for part in name.replace("`", "``").split(".")
        )
        self.spark.sql(
            f"{command} VIEW {quoted_name} AS {self._as_sql(self.version())}"
        )

    def _as_sql(self, version: Version) -> str:
        """Build a standalone Spark SQL query equivalent to ``read``."""
        columns = version.columns | _TOMBSTONE_FIELD
        root = self.files.qualified_root().replace("`", "``")
        cte_names = {
            folder: f"layer_{index}" for index, folder in enumerate(version.layers)
        }
        ctes = []
        for index, (folder, layer) in enumerate(version.layers.items()):
            stored_columns = [*list(columns)[: layer.width], *_TOMBSTONE_FIELD]
            projection = ", ".join(
                build_typed_projection(
                    columns, {name: f"`{name}`" for name in stored_columns}
                )
            )
            rank_sql = (
                f"{index} AS layer, {EPOCH_DAY if self._second else 0} AS {EPOCH_DAY}"
            )
            ctes.append(
                f"{cte_names[folder]} AS (SELECT {projection}, {rank_sql} FROM parquet.`{root}/{folder}`)"
            )
        ctes.append(
            f"no_layer AS (SELECT {', '.join(build_typed_projection(columns, {}))}, 0 AS layer, 0 AS {EPOCH_DAY} WHERE false)"
        )

        def build_union_sql(subset: Version) -> str:
            days_by_cte = {
                cte_names[folder]: ", ".join(map(str, layer.days))
                for folder, layer in subset.layers.items()
            }
            selects = (
                f"SELECT * FROM {name} WHERE {EPOCH_DAY} IN ({day_list})"
                for name, day_list in days_by_cte.items()
            )
            return " UNION ALL ".join(["SELECT * FROM no_layer", *selects])

        overlapping, disjoint = version.split(version.shared_days())
        order_by = ", ".join(f"{name} DESC" for name in [*self._newest_by, "layer"])
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by})"
        subquery = f"SELECT *, {rank_sql} AS place FROM ({build_union_sql(overlapping)}) UNION ALL SELECT *, 1 FROM ({build_union_sql(disjoint)})"
        output_columns = f"* EXCEPT (deleted, layer, {EPOCH_DAY}, place)"
        return f"WITH {', '.join(ctes)} SELECT {output_columns} FROM ({subquery}) WHERE place = 1 AND {_NOT_DELETED}"

    def _partitions(self, version: Version) -> dict[str, str]:
        """Map each partition column of a layer to its SQL expression."""
        day_partition = {
            EPOCH_DAY: f"int(least(greatest(floor(({self._second}) / {DAY}), {_FIRST_DAY}), {_LAST_DAY}))"
        }
        return (day_partition if self._second else {}) | (
            {GROUP: _mmsi_bucket_sql("mmsi", version)} if version.mmsi_groups else {}
        )

    def _stored_layers(self) -> list[str]:
        return [f"layers/{name}" for name in self.files.names("layers")]

    def _days_in(self, folder: str) -> list[int]:
        """List a layer's epoch days. A table that is not partitioned by day uses day 0 for all rows."""
        return sorted(
            {
                int(name.partition("=")[2]) if self._second else 0
                for name in self.files.names(folder)
            }
        )

    def _with_layer(self, version: Version, rows: DataFrame) -> Version:
        """Write ``rows`` and add them to ``version`` as its newest layer, unless empty. Keys must be unique."""
        folder = self.files.scratch_name("layers/")
        partitions = self._partitions(version)
        partition_exprs = (f"{expr} AS {name}" for name, expr in partitions.items())
        output_df = (
            conform_to_schema(rows, version.columns | _TOMBSTONE_FIELD)
            .selectExpr("*", *partition_exprs)
            .hint("rebalance", *partitions)
        )
        writer = output_df.sortWithinPartitions(
            *partitions, *self.keys
        ).write.partitionBy(*partitions)
        with use_small_partitions(rows.sparkSession) if partitions else nullcontext():
            writer.parquet(self.files.url(folder), compression="snappy")
        layer = Layer(
            self.files.size(folder), self._days_in(folder), len(version.columns)
        )
        if not layer.days:
            self.files.discard(folder)
        return (
            replace(version, layers=version.layers | {folder: layer})
            if layer.days
            else version
        )

    def _stored_columns(self, version: Version) -> Columns:
        return (
            version.columns
            | _TOMBSTONE_FIELD
            | dict.fromkeys(self._partitions(version), "int")
        )

    def _scan(self, version: Version, folder: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self._stored_columns(version))).parquet(
            self.files.url(folder)
        )
        return (
            df.filter(col(EPOCH_DAY).isin(version.layers[folder].days))
            if self._second
            else df
        )

    def _winners(self, version: Version, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row per key across ``layers``. Keys are unique within a layer, so there is no key skew."""
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("layer", lit(index)) for index, df in enumerate(layers)),
        )
        keys = [*self.keys, *self._partitions(version)]
        return last_per_key(union_df, keys, [*self._newest_by, "layer"]).drop("layer")

    def _current(
        self,
        version: Version,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest row or tombstone per key. ``key_filter`` can exclude keys as each layer is scanned."""
        subsets = version.split(version.shared_days())
        overlapping, disjoint = (
            [key_filter(self._scan(subset, folder)) for folder in subset.layers]
            for subset in subsets
        )
        dfs = disjoint + ([self._winners(version, overlapping)] if overlapping else [])
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, self._stored_columns(version))
        )

    def _matching(
        self, version: Version, lookup_df: DataFrame, on: Column | list[str]
    ) -> DataFrame:
        df = self._current(
            version, lambda layer_df: layer_df.join(lookup_df, on, "left_semi")
        )
        return df.filter(_NOT_DELETED).select(*version.columns)

    def _merge_newest(self, version: Version, count: int) -> Version:
        layers = list(version.layers.items())
        older_layers = dict(layers[:-count])
        merged_df = self._current(replace(version, layers=dict(layers[-count:])))
        return self._with_layer(
            replace(version, layers=older_layers),
            merged_df if older_layers else merged_df.filter(_NOT_DELETED),
        )

    def _commit(self, new_version: Version, operation: str) -> None:
        self._log.commit(new_version, operation)
        for name in self._names:
            self.register(name)


def _count_layers_to_compact(sizes: list[int]) -> int:
    """Count the newest layers eligible for compaction: each is at most twice the total size of the newer ones."""
    count = 1
    while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
        count += 1
    return count
