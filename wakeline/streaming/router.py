"""Router job (silver): route each JSON record, unchanged, to the output for its type or subject."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, unix_micros, when

from wakeline.files import Files
from wakeline.operators.json_records import fields_from_messages
from wakeline.operators.registry import DETAIL_COLUMNS, RegistryLookup
from wakeline.operators.routing import Routes, with_route
from wakeline.schemas import TABLES, TOPIC_MESSAGE, conform_to_schema, to_ddl
from wakeline.sinks.append_table import AppendTable
from wakeline.sinks.topics import Topic
from wakeline.sources.commits import COMMITS_PER_BATCH, CommitFeed
from wakeline.streaming.runner import MicroBatch


class RouteFolders(AppendTable):
    """A table with one independently readable ``route=<name>`` partition per route, all written in one commit."""

    lists_files = True

    def __init__(
        self, spark: SparkSession, path: str, with_details: bool = False
    ) -> None:
        detail_columns = {"mmsi": "bigint"} | DETAIL_COLUMNS if with_details else {}
        super().__init__(
            spark,
            path,
            TOPIC_MESSAGE | {"reason": "string"} | detail_columns | {"route": "string"},
            ["route"],
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema without a shuffle; there are few enough routes for every task to write to each."""
        return conform_to_schema(rows, self.columns)

    def feed(
        self, routes: Sequence[str], commits_per_batch: int = COMMITS_PER_BATCH
    ) -> CommitFeed:
        """Return a combined feed of the given routes' messages, as the source for a downstream job."""
        return CommitFeed(self, commits_per_batch, [f"route={name}" for name in routes])


class StoredRegistry:
    """A vessel registry backed by a Parquet file or directory. The lookup is rebuilt when its files have changed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._reader = spark.read.schema(to_ddl(TABLES["vessel_registry"]))
        self._files = Files(spark, path)
        self._state, self._lookup = None, None

    def enrich(self, records: DataFrame, as_of_micros: Column) -> DataFrame:
        """Enrich records with the vessel details valid at ``as_of_micros``, using the latest registry files."""
        registry = self._reader.parquet(self._files.root)
        fingerprint = (
            sorted(registry.inputFiles()),
            self._files.size(""),
            self._files.modified(""),
        )
        if fingerprint != self._state:
            self._state, self._lookup = fingerprint, RegistryLookup(registry)
        return self._lookup.enrich(records, as_of_micros)


@dataclass(frozen=True)
class RouterJob:
    """Routes micro-batches of topic messages. Unmatched messages go to the dead-letter route.

    With a ``registry``, routed records are also enriched with vessel details as of their ingest time.
    """

    routes: Routes
    output: Topic
    registry: RegistryLookup | StoredRegistry | None = None

    def __call__(self, batch: MicroBatch) -> None:
        routed = with_route(
            fields_from_messages(batch.rows, ["message_id", "mmsi"]), self.routes
        )
        if self.registry:
            routed = self.registry.enrich(
                routed, when(isnull("reason"), unix_micros("ingest_ts"))
            )
        batch.append(self.output, routed)
