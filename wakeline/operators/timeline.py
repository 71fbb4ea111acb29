"""Time-ordered window operations per vessel that avoid sending a vessel's full history to a single task.

Rows have an ``mmsi`` and an epoch ``second`` that is unique per vessel. Windows are partitioned by vessel and
day, so a partition holds at most 86,400 rows regardless of the transmission rate. State is carried across
days by a second window over one summary row per vessel and day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, struct, when

from wakeline.functions.clock import DAY, period_number

_BLOCK_KEYS = ["mmsi", "block"]


def _build_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return the window over a block's rows and the window over a vessel's blocks."""
    return Window.partitionBy(*_BLOCK_KEYS).orderBy(
        "current.second"
    ), Window.partitionBy("mmsi").orderBy("block")


def _partition_by_block(df: DataFrame, block_length: int) -> DataFrame:
    """Pack each row into the struct ``current`` and repartition by vessel and time block.

    Spark reuses this shuffle for the windows and the summaries only if it is identical in both plans. The struct
    prevents them from pruning different columns, and the non-nullable block from inferring different filters.
    """
    block = coalesce(period_number(col("second"), block_length), lit(0))
    current = struct("second", *df.drop("mmsi", "second").columns)
    return df.select(
        "mmsi", block.alias("block"), current.alias("current")
    ).repartition(*_BLOCK_KEYS)


def with_previous(df: DataFrame, block_length: int = DAY) -> DataFrame:
    """Add the struct ``previous`` with the vessel's preceding row, if any. Pass only the required columns."""
    partitioned_df = _partition_by_block(df, block_length)
    block_window, vessel_window = _build_windows()
    last_rows_df = partitioned_df.groupBy(*_BLOCK_KEYS).agg(
        F.max("current").alias("tail")
    )
    boundaries_df = last_rows_df.select(
        *_BLOCK_KEYS, lag("tail").over(vessel_window).alias("before")
    )
    lagged_df = partitioned_df.withColumn("previous", lag("current").over(block_window))
    joined_df = lagged_df.join(boundaries_df.hint("merge"), _BLOCK_KEYS)
    return joined_df.select(
        "mmsi", "current.*", coalesce("previous", "before").alias("previous")
    )


def assign_run_numbers(
    df: DataFrame, is_new_run: Callable[[Column, Column], Column], output_col: str
) -> DataFrame:
    """Sessionize each vessel's rows into runs, numbered from 1 in ``output_col``.

    ``is_new_run(previous, current)`` returns whether a new run starts between two rows. Also adds ``previous``,
    as in ``with_previous``, and the flag ``starts_run``.
    """
    block_window, vessel_window = _build_windows()
    previous = col("previous")
    previous_block_tail = col("before")
    lagged_df = (
        _partition_by_block(df, DAY)
        .withColumn("previous", lag("current").over(block_window))
        .withColumn(
            "inner_break", previous.isNotNull() & is_new_run(previous, col("current"))
        )
    )
    summaries_df = lagged_df.groupBy(*_BLOCK_KEYS).agg(
        F.min("current").alias("head"),
        F.max("current").alias("tail"),
        count_if("inner_break").alias("inner_breaks"),
    )
    cumulative_runs = F.sum(col("inner_breaks") + col("opens").cast("int")).over(
        vessel_window
    )
    boundaries_df = (
        summaries_df.withColumn("before", lag("tail").over(vessel_window))
        .withColumn(
            "opens",
            previous_block_tail.isNull() | is_new_run(previous_block_tail, col("head")),
        )
        .select(
            *_BLOCK_KEYS,
            "before",
            "opens",
            (cumulative_runs - col("inner_breaks")).alias("first_run")
        )
    )
    cumulative_breaks = count_if("inner_break").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lagged_df.withColumn("breaks_so_far", cumulative_breaks)
        .join(boundaries_df.hint("merge"), _BLOCK_KEYS)
        .select(
            "mmsi",
            "current.*",
            coalesce(previous, previous_block_tail).alias("previous"),
            when(previous.isNull(), col("opens"))
            .otherwise(col("inner_break"))
            .alias("starts_run"),
            (col("first_run") + col("breaks_so_far")).cast("int").alias(output_col),
        )
    )
