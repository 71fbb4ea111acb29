"""Run streaming queries in micro-batches, with automatic restarts and state persisted between batches.

Jobs that write to multiple outputs or chain stateful steps run in ``foreachBatch``. Batch operators work there
unchanged, so a hot key is split across tasks and late rows are never dropped.
"""

import json
import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wakeline.files import Files
from wakeline.runtime import (
    enable_adaptive_execution,
    cache,
    limit_codegen_method_size,
    limit_plan_string_length,
)
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.topics import Topic
from wakeline.sources.commits import CommitFeed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and restart policy. Without an interval, a job processes all available input and stops."""

    interval_seconds: float | None = None
    restart_attempts: int = 3
    restart_delay_seconds: float = 10


class MicroBatch:
    """One micro-batch of a stream, with the state that the previous batch saved in the checkpoint directory."""

    def __init__(
        self,
        rows: DataFrame,
        batch_id: int,
        checkpoint_files: Files,
        write_pool: Executor,
    ) -> None:
        self.rows = rows
        self.number = batch_id
        self._checkpoint = checkpoint_files
        self._writers = write_pool
        self._writes: list[Future] = []
        self._held: list[DataFrame] = []

    @cached_property
    def identity(self) -> tuple[str, int]:
        """The (query ID, batch ID) pair, which is stable across retries but changes with a new checkpoint."""
        return json.loads(self._checkpoint.read_text("metadata"))["id"], self.number

    def hold(self, rows: DataFrame) -> DataFrame:
        """Cache rows until the batch ends. Partitions lost with an executor are recomputed from the source."""
        self._held.append(cache(rows))
        return rows

    def append(self, output: Topic, rows: DataFrame) -> None:
        """Append rows to an output asynchronously, using a commit name that is stable across retries."""
        self._start(output.append, rows, self._commit_name())

    def is_stored(self, outputs: Iterable[Topic], state_names: Iterable[str]) -> bool:
        """Return whether a previous attempt at this batch saved all given states and committed to all given outputs."""
        is_saved = all(self._snapshot(name, self.number) for name in state_names)
        return is_saved and all(
            output.has_commit(self._commit_name()) for output in outputs
        )

    def carry(self, name: str, rows: DataFrame) -> None:
        """Asynchronously save a full snapshot of state ``name`` for the next batch.

        The previous snapshot remains available in case this batch is retried.
        """
        self._start(self._save_state, name, rows)

    def restore(self, name: str, template: DataFrame) -> DataFrame:
        """Load the previous batch's state ``name`` with the schema of ``template``. Empty for the first batch."""
        if self.number == 0:
            return template.limit(0)
        snapshot_dir = self._snapshot(name, self.number - 1)
        if snapshot_dir is None:
            raise FileNotFoundError(
                f"{self._checkpoint.root} lacks the state '{name}' of batch {self.number - 1}"
            )
        return template.sparkSession.read.schema(template.schema).parquet(
            self._checkpoint.url(snapshot_dir)
        )

    def finish(self) -> None:
        """Wait for all writes and raise if any failed. This must succeed before the stream commits its progress."""
        for future in self._writes:
            future.result()

    def release(self) -> None:
        """Unpersist cached DataFrames, derived ones first so that Spark does not replan them."""
        while self._held:
            self._held.pop().unpersist()

    def _commit_name(self) -> str:
        return "{}-{}".format(*self.identity)

    def _start(self, write_fn: Callable[..., None], *args) -> None:
        # The thread inherits the stream's job group, so that stopping the stream also cancels the thread's jobs.
        self._writes.append(
            self._writers.submit(
                inheritable_thread_target(self.rows.sparkSession)(write_fn), *args
            )
        )

    def _save_state(self, name: str, rows: DataFrame) -> None:
        if self._snapshot(name, self.number) is None:
            snapshot_url = self._checkpoint.url(
                self._checkpoint.scratch_name(f"carried/{name}/{self.number}-")
            )
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(snapshot_url)
        for stale_dir in self._attempts(name, self.number - 2):
            self._checkpoint.discard(stale_dir)

    def _attempts(self, name: str, batch_id: int) -> list[str]:
        state_dir = f"carried/{name}"
        return [
            f"{state_dir}/{entry}"
            for entry in self._checkpoint.names(state_dir)
            if entry.startswith(f"{batch_id}-")
        ]

    def _snapshot(self, name: str, batch_id: int) -> str | None:
        completed_dirs = (
            path
            for path in self._attempts(name, batch_id)
            if self._checkpoint.exists(f"{path}/_SUCCESS")
        )
        return next(completed_dirs, None)


def run_batches(
    source: DataFrame | CommitFeed,
    handler: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    schedule: Schedule = Schedule(),
    output_mode: str = "append",
) -> None:
    """Call ``handler`` for each micro-batch, resuming from ``checkpoint_dir``, which is kept when the job ends."""
    stream = source.entries() if isinstance(source, CommitFeed) else source
    checkpoint_files = Files(stream.sparkSession, checkpoint_dir)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with limit_codegen_method_size(rows.sparkSession), limit_plan_string_length(
            rows.sparkSession
        ), ThreadPoolExecutor() as write_pool:
            batch = MicroBatch(
                rows if stream is source else source.rows_of(rows),
                batch_id,
                checkpoint_files,
                write_pool,
            )
            try:
                handler(batch)
                batch.finish()
            finally:
                batch.release()
        log.info(
            "Batch %s of the stream at %s took %.1f s.",
            batch_id,
            checkpoint_dir,
            time.monotonic() - start_time,
        )

    run_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
        schedule,
    )


def run_into_table(
    aggregates: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    schedule: Schedule = Schedule(),
) -> KeyedTable:
    """Write a streaming aggregation to a table, upserting only the groups that changed in each batch."""

    def upsert_batch(batch: MicroBatch) -> None:
        # The state store only advances if the batch is fully evaluated, even when it is already committed to the table.
        if table.has_taken(batch.identity):
            batch.rows.write.format("noop").mode("append").save()
        with enable_adaptive_execution(batch.rows.sparkSession):
            table.upsert(batch.rows, batch.identity)

    run_batches(
        aggregates, upsert_batch, checkpoint_dir, schedule, output_mode="update"
    )
    return table


def run_query(
    writer: DataStreamWriter, checkpoint_dir: str, schedule: Schedule
) -> None:
    """Run a streaming query until it terminates, restarting it from its checkpoint after a failure."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if schedule.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(schedule.interval_seconds * 1000)} milliseconds"
        )
    for restarts_left in range(schedule.restart_attempts, -1, -1):
        try:
            writer.start().awaitTermination()
            return
        except StreamingQueryException:
            if not restarts_left:
                raise
            log.warning(
                "The stream at %s failed; restarting in %s s.",
                checkpoint_dir,
                schedule.restart_delay_seconds,
            )
            time.sleep(schedule.restart_delay_seconds)
