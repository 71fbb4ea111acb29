"""Incrementally read an upstream job's output directory in commit order."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.sinks.append_table import JOURNAL, AppendTable

COMMITS_PER_BATCH = 10


@dataclass(frozen=True)
class CommitFeed:
    """A streaming source for a table whose journal lists each commit's files, optionally limited to ``folders``.

    The stream reads the table's journal rather than its data files, so a batch never contains a partial commit
    and a backlog is processed in bounded batches that preserve arrival order.
    """

    table: AppendTable
    commits_per_batch: int = COMMITS_PER_BATCH
    folders: Sequence[str] | None = None

    def entries(self) -> DataFrame:
        """Read the journal as a stream with one row per commit."""
        self.table.files.make_folder(JOURNAL)
        reader = self.table.spark.readStream.options(
            maxFilesPerTrigger=self.commits_per_batch, maxFileAge="36500d"
        )
        return reader.text(self.table.files.url(JOURNAL))

    def rows_of(self, entries_df: DataFrame) -> DataFrame:
        """Read the rows added by one micro-batch of commits."""
        added_files = [
            name
            for entry in entries_df.collect()
            for name in json.loads(entry.value)["adding"]
        ]
        selected_files = [
            name
            for name in added_files
            if self.folders is None or name.partition("/")[0] in self.folders
        ]
        return self.table.read_files(selected_files, entries_df.sparkSession)
