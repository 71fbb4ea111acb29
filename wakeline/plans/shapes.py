"""Helpers for converting operator output into flat query results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from wakeline.operators.code_lists import CURRENT_RULE_SET, CodeLists
from wakeline.runtime import new_work_folder
from wakeline.schemas import Columns
from wakeline.sinks.append_table import AppendTable
from wakeline.sources.replay import staged
from wakeline.sources.tables import read_table
from wakeline.streaming.runner import MicroBatch, run_batches


def join_array(column_name: str) -> Column:
    """Convert an array column to a comma-separated string column with the same name."""
    return array_join(col(column_name).cast("array<string>"), ",").alias(column_name)


def load_code_lists(
    spark: SparkSession, folder: str, rule_set: str = CURRENT_RULE_SET
) -> CodeLists:
    """Load the code lists for one rule set from the ``rule_enums`` table."""
    return CodeLists(read_table(spark, folder, "rule_enums"), rule_set)


def replay_in_batches(
    df: DataFrame,
    transform_batch: Callable[[MicroBatch], DataFrame],
    output_schema: Columns,
) -> DataFrame:
    """Replay ``df`` in arrival order, append each transformed micro-batch to a new table, and return its rows."""
    spark = df.sparkSession
    work_dir = new_work_folder(spark, "streamed")
    output_table = AppendTable(spark, f"{work_dir}/output", output_schema)
    with staged(df) as feed:
        run_batches(
            feed.stream(spark),
            lambda batch: batch.append(output_table, transform_batch(batch)),
            f"{work_dir}/checkpoint",
        )
    return output_table.read()
