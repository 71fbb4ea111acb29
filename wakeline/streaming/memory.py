"""State persisted across micro-batches, with time-based eviction.

A state row's validity always depends on its own arrival time. Eviction only reclaims space, so it is conservative:
neither a row with a bad timestamp nor a lagging topic may cause state that is still needed to be evicted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from wakeline.functions.clock import DAY, MICROS_PER_SECOND
from wakeline.streaming.runner import MicroBatch

# Allowed time drift between the partitions of a topic; rows are retained this long past their TTL.
LATENESS_SECONDS = 600

# Timestamps this far behind the batch median are treated as clock errors, so that they cannot block eviction.
MAX_LAG_SECONDS = DAY


@dataclass(frozen=True)
class ExpiringState:
    """Named micro-batch state whose rows have a TTL of ``limit_seconds`` and an optional ``topic`` column."""

    batch: MicroBatch
    name: str
    limit_seconds: int
    topic: str | None = None

    def recall(self, template: DataFrame) -> DataFrame:
        """Restore the state rows. Their extra ``overdue`` column must be included when passing them to ``keep``."""
        return self.batch.restore(self.name, template.withColumn("overdue", lit(False)))

    def together_with(self, rows: DataFrame) -> DataFrame:
        """Union new rows with the restored state."""
        return rows.withColumn("overdue", lit(False)).union(self.recall(rows))

    def keep(
        self, rows: DataFrame, arrived: DataFrame, since: str = "ingest_ts"
    ) -> None:
        """Save ``rows`` as state, evicting those found expired in two consecutive batches.

        A batch's watermark is the earliest ingest time in ``arrived``. It only applies to topics present there.
        """
        percentages = ", ".join(f"{percent / 100}D" for percent in range(51))
        percentiles_sql = (
            f"approx_percentile(unix_micros(ingest_ts), array({percentages}), 1000)"
        )
        watermark_sql = f"array_min(filter({percentiles_sql}, time -> time >= array_max({percentiles_sql}) - {MAX_LAG_SECONDS * MICROS_PER_SECOND}))"
        topic_sql = f"coalesce({self.topic}, '')" if self.topic else "''"
        batch_watermark = arrived.selectExpr(
            f"struct({watermark_sql} AS now, collect_set({topic_sql}) AS topics)"
        ).scalar()
        expired_sql = f"clock.now - unix_micros({since}) >= {(self.limit_seconds + LATENESS_SECONDS) * MICROS_PER_SECOND}"
        is_expired = expr(
            f"IF(array_contains(clock.topics, {topic_sql}), {expired_sql}, NULL)"
        )
        retained = (
            rows.withColumn("clock", batch_watermark)
            .withColumn("idle", is_expired)
            .filter("(overdue AND idle) IS NOT TRUE")
        )
        self.batch.carry(
            self.name,
            retained.withColumn("overdue", coalesce("idle", "overdue")).select(
                rows.columns
            ),
        )
