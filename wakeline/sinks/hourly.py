"""Record table stored as Parquet, partitioned as ``year=YYYY/month=MM/day=DD/hour=HH`` by UTC reception time."""

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    day,
    lit,
    lpad,
    month,
    pmod,
    struct,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    year,
)

from wakeline.functions.clock import (
    DAY,
    MIN_EPOCH_SECOND,
    HOUR,
    MAX_EPOCH_SECOND,
    period_number,
    utc_date,
)
from wakeline.runtime import checkpoint, lookup_table, use_small_partitions
from wakeline.schemas import STORED_RECORD, Columns, conform_to_schema, to_ddl
from wakeline.sinks.append_table import AppendTable

PARTITION_COLUMNS = ("year", "month", "day", "hour")
TARGET_FILE_BYTES = 64 * 1024 * 1024
RETENTION = timedelta(days=90)
HOURS_PER_COMMIT = 168

_ARCHIVES = "_archives"
_RECORD_KEY_COLUMNS = ["seq", "ingest_ts", "type24_joined"]


def record_time() -> Column:
    """Return the partitioning timestamp: reception time, or ingestion time if that is null or out of range."""
    received = col("received_timestamp")
    is_in_range = received.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    return when(is_in_range, timestamp_seconds(received)).otherwise(col("ingest_ts"))


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Add the four partition columns, as strings to preserve their zero padding."""
    epoch_second = unix_seconds(record_time())
    date = utc_date(epoch_second)
    hour = period_number(pmod(epoch_second, lit(DAY)), HOUR)
    column_specs = zip(
        PARTITION_COLUMNS, (year(date), month(date), day(date), hour), (4, 2, 2, 2)
    )
    return records.withColumns(
        {
            name: lpad(value.cast("string"), width, "0")
            for name, value, width in column_specs
        }
    )


def hour_path() -> Column:
    """Build a row's partition path from its partition columns. The paths sort chronologically."""
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in PARTITION_COLUMNS)
    ).alias("hour_path")


def get_partition_path(timestamp: datetime) -> str:
    """Return the path of the partition that contains ``timestamp``."""
    utc = timestamp.astimezone(timezone.utc)
    return f"year={utc.year:04d}/month={utc.month:02d}/day={utc.day:02d}/hour={utc.hour:02d}"


def _group_files_by_hour(files_df: DataFrame, target_bytes: int) -> DataFrame:
    """Return each hourly partition's file ``names`` and the target file count for their total size (``files``)."""
    target_file_count = ceil(F.sum("length") / target_bytes).alias("files")
    return files_df.groupBy("hour_path").agg(
        collect_list("name").alias("names"), target_file_count
    )


def _iter_commit_batches(hours: DataFrame) -> Iterator[list[Row]]:
    """Yield hourly partitions one commit at a time, so the driver never holds all file names at once."""
    hours, last_path = checkpoint(hours), ""
    while (
        batch := hours.filter(col("hour_path") > last_path)
        .orderBy("hour_path")
        .take(HOURS_PER_COMMIT)
    ):
        yield batch
        last_path = batch[-1].hour_path


def _file_names(hours: list[Row]) -> list[str]:
    return [name for hour in hours for name in hour.names]


def _find_missing_keys(keys_df: DataFrame, tiers: list[AppendTable]) -> DataFrame:
    """Return the record keys absent from every storage tier, checking only those records' hourly partitions."""
    # Dynamic partition pruning only applies if the join side that supplies the values has a filter.
    hours_df = lookup_table(
        with_partition_columns(keys_df).select(*PARTITION_COLUMNS).distinct()
    ).filter(hour_path() != "")
    missing_df = keys_df.select(*_RECORD_KEY_COLUMNS)
    for tier in tiers:
        missing_df = missing_df.join(
            tier.read().join(hours_df, list(PARTITION_COLUMNS), "left_semi"),
            _RECORD_KEY_COLUMNS,
            "left_anti",
        )
    return missing_df


class HourlyTable(AppendTable):
    """Records partitioned by hour, with range reads, compaction and archiving. Late rows go to their event hour."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns = STORED_RECORD
    ) -> None:
        super().__init__(
            spark,
            path,
            columns | dict.fromkeys(PARTITION_COLUMNS, "string"),
            PARTITION_COLUMNS,
        )

    def append(self, rows: DataFrame, commit: str | None = None) -> None:
        """Append records to their hourly partitions, unless a commit with this name already exists."""
        with use_small_partitions(rows.sparkSession):
            super().append(rows, commit)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns and shuffle by hour; adaptive query execution splits skewed partitions."""
        return super().arrange(with_partition_columns(rows))

    def append_missing(self, records: DataFrame) -> None:
        """Append records not yet in the table or its archives, reading only the keys of the relevant partitions.

        Keys are compared first, so full records are joined only if some, but not all, are already stored.
        """
        self.recover()
        if tiers := [tier for tier in self._tiers() if tier.files.names()]:
            keys_df = checkpoint(
                records.select(*_RECORD_KEY_COLUMNS, "received_timestamp")
            )
            missing_df = checkpoint(_find_missing_keys(keys_df, tiers))
            if not (missing_count := missing_df.count()):
                return
            if missing_count < keys_df.count():
                # Keys containing a null always count as missing. Struct comparison is null-safe, so their records are kept.
                key_structs_df = missing_df.select(
                    struct(*_RECORD_KEY_COLUMNS).alias("missing_key")
                )
                records = records.join(
                    key_structs_df,
                    struct(*_RECORD_KEY_COLUMNS) == col("missing_key"),
                    "left_semi",
                )
        self.append(records)

    def replace_where(
        self,
        condition: Column,
        records: DataFrame,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Replace the stored records matching ``condition`` with ``records``. Safe to rerun if interrupted.

        Only files with a matching record are rewritten, and each partition changes in one commit. Archives are not modified.
        """
        self.recover()
        for archive in self._tiers()[1:]:
            records = records.join(
                archive.read().filter(condition), _RECORD_KEY_COLUMNS, "left_anti"
            )
        records = checkpoint(records)
        affected_df = (
            self.read()
            .filter(condition)
            .select(self.file_name().alias("name"))
            .distinct()
        )
        for hours in _iter_commit_batches(
            _group_files_by_hour(
                self.data_files().join(affected_df, "name", "left_semi"), target_bytes
            )
        ):
            retained_df = self.read_files(_file_names(hours)).filter(
                ~condition.eqNullSafe(True)
            )
            new_df = with_partition_columns(records).filter(
                hour_path().isin([hour.hour_path for hour in hours])
            )
            self._rewrite(
                hours, retained_df.unionByName(conform_to_schema(new_df, self.columns))
            )
        self.append(
            records.join(
                self.read().filter(condition), _RECORD_KEY_COLUMNS, "left_anti"
            )
        )

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog. Call again after adding or removing partitions."""
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        self.files.make_folder()
        location = self.files.qualified_root().replace("\\", "\\\\").replace("'", "\\'")
        table_ddl = f"({to_ddl(self.columns)}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
        self.spark.sql(f"CREATE TABLE IDENTIFIER(:name) {table_ddl}", {"name": name})
        catalog.recoverPartitions(name)

    def data_files(self) -> DataFrame:
        """Return one row per data file with its ``hour_path``, ``name`` relative to the table root, and ``length``."""
        self.files.make_folder()
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.files.root)
        )
        name = self.file_name()
        partition_path = substring_index(name, "/", len(PARTITION_COLUMNS))
        return files_df.select(
            partition_path.alias("hour_path"), name.alias("name"), "length"
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions that have more files than their size requires. Safe to rerun if interrupted.

        Merged files are smaller than their inputs, which can lower the target file count, so this loops until it converges.
        """
        self.recover()
        converged = False
        while not converged:
            converged = True
            for hours in _iter_commit_batches(
                _group_files_by_hour(self.data_files(), target_bytes).filter(
                    "size(names) > files"
                )
            ):
                self._rewrite(hours, self.read_files(_file_names(hours)))
                converged &= all(hour.files == 1 for hour in hours)

    def _rewrite(self, hours: list[Row], rows: DataFrame) -> None:
        """Replace the files listed in ``hours`` with ``rows`` in one commit, using one task per output file."""
        *task_offsets, num_tasks = accumulate((hour.files for hour in hours), initial=0)
        hour_index = (
            array_position(lit([hour.hour_path for hour in hours]), hour_path()).cast(
                "int"
            )
            - 1
        )
        task_id = lit(task_offsets)[hour_index] + pmod(
            xxhash64("seq"), lit([hour.files for hour in hours])[hour_index]
        )
        self.write(
            rows.repartitionById(num_tasks, task_id.cast("int")),
            replacing=_file_names(hours),
        )

    def _tiers(self) -> list[AppendTable]:
        """Return this table followed by its archive tables."""
        archive_roots = (
            self.files.read_text(f"{_ARCHIVES}/{name}")
            for name in self.files.names(_ARCHIVES)
        )
        return [
            self,
            *(
                AppendTable(self.spark, root, self.columns, PARTITION_COLUMNS)
                for root in archive_roots
            ),
        ]

    def archive(
        self, archive: "HourlyTable", now: datetime, retention: timedelta = RETENTION
    ) -> None:
        """Move partitions that ended at least ``retention`` before ``now`` to a table on the same file system.

        No rows are read: directories are renamed, and a fully expired year, month or day is moved as a whole.
        The archive location is recorded so that a later backfill does not reinsert archived records.
        """
        self.recover()
        known_roots = [tier.files.qualified_root() for tier in self._tiers()]
        if archive.files.qualified_root() not in known_roots:
            self.files.create_text(
                f"{_ARCHIVES}/{len(known_roots)}", archive.files.qualified_root()
            )
        for folder in self._folders_before(get_partition_path(now - retention)):
            if archive.files.exists(folder):
                self.files.merge(folder, folder, archive.files)
            else:
                self.files.move(folder, folder, archive.files)

    def _folders_before(self, cutoff_path: str) -> Iterator[str]:
        parent = ""
        for boundary in cutoff_path.split("/"):
            prefix = boundary.partition("=")[0] + "="
            yield from (
                parent + name
                for name in self.files.names(parent)
                if prefix < name < boundary
            )
            parent += boundary + "/"


def filter_time_range(
    hourly_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter an hourly table to the range ``[start, end)``, pruning all other partitions."""
    partition_filter = hour_path().between(
        get_partition_path(start), get_partition_path(end - timedelta(microseconds=1))
    )
    return hourly_df.filter(partition_filter).filter(
        (record_time() >= lit(start)) & (record_time() < lit(end))
    )
