"""Compute exact quantiles for groups of any size without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from wakeline.runtime import lookup_table

VALUES_PER_TASK = 1_000_000

# The initial bins are log-scaled: each spans about 0.1% of its value, so about 90,000 cover the 64-bit range.
# A bin that still holds too many values is split into equal-width sub-bins.
_BINS_PER_LOG_UNIT = 1024
_SUB_BINS_PER_BIN = 4096


def _build_histogram(
    df: DataFrame, keys: Sequence[str], bin_number: Column
) -> DataFrame:
    """Return each bin's ``count`` and ``low``/``high`` values, the count ``below`` it and the group ``total``."""
    group_window = Window.partitionBy(*keys)
    bins_df = df.groupBy(*keys, bin_number).agg(
        count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    count_below = F.sum("count").over(group_window.orderBy("low")) - col("count")
    return bins_df.withColumns(
        {"below": count_below, "total": F.sum("count").over(group_window)}
    )


def _find_target_bins(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bins that contain the target rank ``place``, with the rank made relative to the bin."""
    bins_df = histogram_df.withColumn("place", col("place") - col("below")).filter(
        "place BETWEEN 1 AND count"
    )
    return lookup_table(
        bins_df.select(*keys, "percent", "place", "count", "low", "high")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group of non-null ``keys``, with a quantile of ``column`` for each name in ``percentiles``.

    Quantiles use the nearest-rank method (rank rounded up) over the group's non-null values.
    Histograms narrow down the candidate range, usually in one pass, and only the values in that range are ranked.
    """
    value = col("value")
    values_df = df.select(*keys, col(column).alias("value")).filter(value.isNotNull())
    coarse_histogram_df = (
        _build_histogram(
            values_df,
            keys,
            floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT),
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("place", expr("(total * percent + 99) DIV 100"))
    )
    target_bins_df = _find_target_bins(coarse_histogram_df, keys)
    quantile_keys = [*keys, "percent", "place"]
    while True:
        candidates_df = values_df.join(target_bins_df, list(keys)).filter(
            "value >= low AND value <= high"
        )
        if target_bins_df.filter(f"count > {values_per_task} AND low < high").isEmpty():
            break
        sub_bin = floor(expr("try_divide(value - low, high - low)") * _SUB_BINS_PER_BIN)
        target_bins_df = _find_target_bins(
            _build_histogram(candidates_df, quantile_keys, sub_bin), keys
        )

    quantiles_df = _build_histogram(candidates_df, quantile_keys, value).filter(
        "place - below BETWEEN 1 AND count"
    )
    aggs = (
        F.max(when(col("percent") == pct, col("low"))).alias(name)
        for name, pct in percentiles.items()
    )
    return quantiles_df.groupBy(*keys).agg(*aggs)
