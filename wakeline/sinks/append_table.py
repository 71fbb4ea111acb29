"""A plain Parquet table that applies each named commit exactly once.

``foreachBatch`` may replay a batch, in which case a plain append would duplicate its rows. Instead, each commit is
written to a hidden staging directory, recorded in a journal and then moved into place. The next writer completes
any interrupted commit found in the journal; a commit that was never journaled leaves no visible data.

A commit that replaces files publishes all its new files first, so no row is ever missing. Until the old files are
removed, ``read`` excludes one of the two sets; reading the directory directly would return both.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from wakeline.files import Files
from wakeline.runtime import limit_codegen_method_size
from wakeline.schemas import Columns, conform_to_schema, to_ddl, create_empty_df

# A journal entry's directory tracks the commit state: publishing new files, archiving replaced files, or complete.
_PLACING = "_commits/pending"
_RETIRING = "_commits/retiring"
JOURNAL = "_commits/done"
_STAGING, _REPLACED = "_staging", "_replaced"

# These columns have high cardinality, so Parquet would build a dictionary per file only to fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("seq", "ingest_ts", "body")
}

# Tasks read whole row groups, so small row groups let streaming consumers spread a commit evenly across cores.
_STREAMED_ROW_GROUP_BYTES = 4 * 1024 * 1024


class AppendTable:
    """A Snappy-compressed Parquet table with schema ``columns`` and Hive-style partitioning on ``partition_by``."""

    # Whether every journal entry lists the commit's files, for streaming consumers of the table.
    lists_files = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.files = Files(spark, path)
        self.columns = columns
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read each committed row exactly once, even if a writer failed while replacing files."""
        if not self.files.exists():
            return create_empty_df(self.spark, self.columns)
        excluded_files = [
            name
            for entry in self._entries(_PLACING).values()
            if entry["replacing"]
            for name in entry["adding"]
        ]
        excluded_files += [
            name
            for entry in self._entries(_RETIRING).values()
            for name in entry["replacing"]
        ]
        df = self.spark.read.schema(to_ddl(self.columns)).parquet(self.files.root)
        return (
            df.filter(~self.file_name().isin(excluded_files)) if excluded_files else df
        )

    def read_files(
        self, file_names: Sequence[str], spark: SparkSession | None = None
    ) -> DataFrame:
        """Read the given data files, optionally using a different session."""
        spark = spark or self.spark
        reader = spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.files.root
        )
        return (
            reader.parquet(*map(self.files.url, file_names))
            if file_names
            else create_empty_df(spark, self.columns)
        )

    def file_name(self) -> Column:
        """Return a column with each row's source file path, relative to the table root."""
        return substring_index("_metadata.file_path", "/", -len(self.partition_by) - 1)

    def stream(self) -> DataFrame:
        """Read committed rows as a stream, with no ordering guarantee."""
        self.files.make_folder()
        return self.spark.readStream.schema(to_ddl(self.columns)).parquet(
            self.files.root
        )

    def append(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Append ``df`` unless ``commit_id`` has already been committed."""
        self.write(self.arrange(df), commit_id)

    def has_commit(self, commit_id: str) -> bool:
        """Return whether the commit is complete, with all its files published."""
        return self.files.exists(f"{JOURNAL}/{commit_id}")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance on any partition columns to avoid tiny or huge files."""
        conformed_df = conform_to_schema(df, self.columns)
        return (
            conformed_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else conformed_df
        )

    def write(
        self, df: DataFrame, commit_id: str | None = None, replacing: Sequence[str] = ()
    ) -> None:
        """Commit ``df`` without repartitioning it. Files listed in ``replacing`` are archived under ``_replaced``."""
        commit_id = commit_id or uuid.uuid4().hex
        self.recover()
        if self.files.exists(f"{JOURNAL}/{commit_id}"):
            return
        staging_dir = self.files.scratch_name(f"{_STAGING}/")
        writer = df.write.options(**_NO_DICTIONARY_OPTIONS).partitionBy(
            *self.partition_by
        )
        if self.lists_files:
            writer = writer.option("parquet.block.size", _STREAMED_ROW_GROUP_BYTES)
        with limit_codegen_method_size(df.sparkSession):
            writer.parquet(self.files.url(staging_dir), compression="snappy")
        added_files = (
            list(self.files.data_files(staging_dir))
            if replacing or self.lists_files
            else []
        )
        entry = {
            "staging": staging_dir,
            "adding": added_files,
            "replacing": list(replacing),
        }
        self.files.create_text(f"{_PLACING}/{commit_id}", json.dumps(entry))
        self._place(commit_id, entry)
        self.files.discard(staging_dir)

    def recover(self) -> None:
        """Complete any commits that a failed writer journaled but did not finish."""
        for commit_id, entry in self._entries(_RETIRING).items():
            self._retire(commit_id, entry)
        for commit_id, entry in self._entries(_PLACING).items():
            self._place(commit_id, entry)

    def _entries(self, state_dir: str) -> dict[str, dict]:
        """Return the journal entries in ``state_dir`` by commit ID, skipping any moved by a concurrent writer."""
        entries = {}
        for commit_id in self.files.names(state_dir):
            try:
                entries[commit_id] = json.loads(
                    self.files.read_text(f"{state_dir}/{commit_id}")
                )
            except OSError:
                if self.files.exists(f"{state_dir}/{commit_id}"):
                    raise
        return entries

    def _place(self, commit_id: str, entry: dict) -> None:
        self.files.merge(entry["staging"], "")
        self.files.move(
            f"{_PLACING}/{commit_id}",
            f"{_RETIRING if entry['replacing'] else JOURNAL}/{commit_id}",
        )
        if entry["replacing"]:
            self._retire(commit_id, entry)

    def _retire(self, commit_id: str, entry: dict) -> None:
        self.files.move_all(
            {
                name: f"{_REPLACED}/{commit_id}/{name.replace('/', ',')}"
                for name in entry["replacing"]
            }
        )
        self.files.move(f"{_RETIRING}/{commit_id}", f"{JOURNAL}/{commit_id}")
