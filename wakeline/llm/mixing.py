"""Mix sources to target weights, filling each source's word budget with whole documents.

Documents are counted by exact length. Full passes over a source and a sample stratified by length fill most of
its budget; a bounded knapsack over the length counts fills the remainder. A seeded ordering then selects the
required number of documents of each length. Only ids and lengths are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from wakeline.llm.arrays import counts_to_offsets
from wakeline.llm.frames import join_as_struct, with_row_number, row_key
from wakeline.llm.words import NON_WHITESPACE
from wakeline.runtime import checkpoint, lookup_table

# The minimum word budget reserved for the knapsack, and the maximum document length it handles. Together they
# limit its dynamic programming table to about a million cells.
KNAPSACK_WORDS = 20_000
MAX_ITEM_LENGTH = 150_000


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: scale all weights up until the uncapped sources absorb the excess budget."""
    size = col("source_size")
    weight = col("weight")
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = size * max_repeats <= weight * scale
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least((size * max_repeats).cast("double"), weight * scale)
            )
        scale = max(
            scale, (share * total_size - max_repeats * capped_size) / uncapped_weight
        )
        prev_capped_count = capped_count


def _binary_split_counts(
    counts: np.ndarray, order: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... and a remainder, so any smaller count is a sum of bundles."""
    remaining, size = counts.copy(), 1
    while len(order := order[remaining[order] > 0]):
        for length_idx in order:
            bundle_size = min(size, remaining[length_idx])
            remaining[length_idx] -= bundle_size
            yield length_idx, bundle_size
        size *= 2


def solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray
) -> np.ndarray:
    """Return how many items of each length, up to ``counts``, give the sum closest to ``budget``.

    Ties go to the lower sum. The table records the bundle that first reached each sum, for backtracking to zero.
    """
    table_size = 2 * budget + 1
    reachable = np.arange(table_size) == 0
    backpointers = np.zeros((table_size, 2), np.int32)
    for length_idx, bundle_size in _binary_split_counts(
        np.minimum(counts, (table_size - 1) // lengths), order
    ):
        if reachable[budget]:
            break
        step = bundle_size * lengths[length_idx]
        new_sums = step + np.flatnonzero(reachable[:-step] & ~reachable[step:])
        reachable[new_sums], backpointers[new_sums] = True, (length_idx, bundle_size)

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros_like(counts)
    while total:
        length_idx, bundle_size = backpointers[total]
        quotas[length_idx] += bundle_size
        total -= bundle_size * lengths[length_idx]
    return quotas


def _fit_items(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    order = rng.permutation(len(lengths))
    proportional_budget = max(0, budget - max(KNAPSACK_WORDS, 2 * int(lengths[-1])))
    # Round cumulative counts; rounding each count separately would bias the sample against rare lengths.
    cumulative = (
        np.cumsum(counts) * (proportional_budget / (counts @ lengths)) + rng.random()
    )
    quotas = np.minimum(np.diff(cumulative.astype(np.int64), prepend=0), counts)
    return quotas + solve_subset_sum(
        lengths, counts - quotas, max(0, budget - int(quotas @ lengths)), order
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to sample to meet the word ``budget``. ``lengths`` must ascend."""
    rng = np.random.default_rng(seed)
    quotas = np.zeros_like(counts)
    n_short = np.searchsorted(lengths, MAX_ITEM_LENGTH, "right")
    cumulative_words = counts_to_offsets(lengths * counts)
    # Allocate documents too long for the knapsack first, rounding so that shorter ones can make up the difference.
    for length_idx in reversed(range(n_short, len(lengths))):
        expected_count = (
            min(budget / cumulative_words[length_idx + 1], 1) * counts[length_idx]
        )
        rounded_counts = np.array(
            [expected_count + rng.random(), expected_count, np.ceil(expected_count)]
        ).astype(np.int64)
        remainders = budget - rounded_counts * lengths[length_idx]
        quotas[length_idx] = rounded_counts[
            np.argmin(
                np.abs(
                    remainders - np.clip(remainders, 0, cumulative_words[length_idx])
                )
            )
        ]
        budget = max(0, budget - quotas[length_idx] * lengths[length_idx])
    if n_short:
        quotas[:n_short] = _fit_items(
            lengths[:n_short],
            counts[:n_short],
            min(budget, cumulative_words[n_short]),
            rng,
        )
    return quotas


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the ``quota`` per source and length. A source of n words has fewer than sqrt(2n) distinct lengths."""

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("length")
        quotas = fit_budget(
            table["length"].to_numpy(),
            table["count"].to_numpy(),
            table["rest"][0].as_py(),
            seed,
        )
        return table.select(["pool", "length"]).append_column("quota", pa.array(quotas))

    return length_counts.groupBy("pool").applyInArrow(
        compute_source_quotas, "pool string, length bigint, quota bigint"
    )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "pool"
    )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(f"{NON_WHITESPACE}+")), lit(0)).cast(
        "bigint"
    )
    return docs.select(
        row_key(_source_join_key(), "text").alias("key"),
        "source",
        _source_join_key(),
        word_count.alias("size"),
    )


def _plan_copies(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return each distinct input row's ``key``, occurrence count (``rows``) and output ``copies`` per occurrence."""
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "The share must not be negative, and max_repeats must be at least 1."
        )
    distinct_docs = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    distinct_docs = checkpoint(distinct_docs.withColumn("length", expr("size * rows")))

    valid_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = (
        distinct_docs.groupBy("pool")
        .agg(F.sum("length").alias("source_size"))
        .join(valid_weights, "pool", "left")
    )
    sources = _with_targets(checkpoint(sources.fillna(0, "weight")), share, max_repeats)
    sources = sources.withColumn(
        "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    sources = lookup_table(
        sources.withColumn("rest", expr("bigint(round(target)) - passes * source_size"))
    )

    length_counts = distinct_docs.filter("length > 0").groupBy("pool", "length").count()
    quotas = lookup_table(
        _compute_quotas(
            length_counts.join(sources.select("pool", "rest"), "pool"), seed
        )
    )
    ranked_docs = with_row_number(
        distinct_docs, ["pool", "length"], [xxhash64(lit(seed), "key"), "key"]
    )
    copies = expr("IF(length = 0, 0, passes + int(number < quota))")
    return (
        ranked_docs.join(sources, "pool")
        .join(quotas, ["pool", "length"], "left")
        .withColumn("copies", copies)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs``, given (``source``, ``weight``) rows.

    A budget of ``share`` times the total word count is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Returns ``doc_id``, ``size``
    (whitespace-delimited words), ``source_size``, ``target``, ``taken`` (sampled words, including repeats),
    ``copies`` and ``source``. Only the seed breaks ties, so the result is independent of partitioning.

    Null is treated as a source of its own. Sources without a positive weight and documents without words are never
    sampled. Duplicate rows all count and are selected or dropped together. Rows with a null id are also eligible.
    """
    doc_sizes = checkpoint(_compute_doc_sizes(docs))
    plan = doc_sizes.select("key").join(
        _plan_copies(doc_sizes, weights, share, max_repeats, seed), "key"
    )
    return plan.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the dataset described by ``plan_mix``, emitting each row once per planned copy.

    ``copy_number`` numbers a row's copies from 1 and overwrites any existing column of that name.
    """
    copy_counts = (
        _plan_copies(_compute_doc_sizes(docs), weights, share, max_repeats, seed)
        .filter("copies > 0")
        .select("key", "copies")
    )
    joined, plan_col = join_as_struct(
        docs, row_key(_source_join_key(), "text"), lookup_table(copy_counts), "inner"
    )
    return joined.withColumn(
        "copy_number", explode(sequence(lit(1), col(plan_col)["copies"]))
    ).drop(plan_col)
