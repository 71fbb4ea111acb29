"""Detect and remove documents with verbatim benchmark overlap, using suffix arrays of the training texts.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every
benchmark suffix that meets the minimum match length. Texts are never shuffled. Words are runs of digits,
letters and non-ASCII characters, compared as exact strings after ASCII lowercasing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wakeline.llm.arrays import (
    bounded_slices,
    to_list_array,
    flag_run_starts,
    expand_ranges,
)
from wakeline.llm.frames import (
    Arrays,
    join_as_struct,
    map_pieces,
    row_key,
    broadcast_by_value,
)
from wakeline.llm.suffix_array import STOP, SuffixArray
from wakeline.llm.words import ALPHANUMERIC, Words
from wakeline.runtime import checkpoint, lookup_table

SHARD_BYTES = 4 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024

_MATCHES = "array<struct<start: int, length: int, item_id: string, item_start: int>>"


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded benchmark items, with each window's position, length, item index and offset in the item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> "_Block":
        words = Words.of(table["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = words.spellings().dictionary_encode()
        counts = words.counts()
        lengths = np.clip(counts, 1, window)
        items, starts = expand_ranges(np.zeros_like(counts), counts - lengths + 1)
        symbols = np.insert(encoded.indices.to_numpy(), words.offsets[1:], STOP)
        item_ids = table["item_id"].combine_chunks()
        positions = words.offsets[items] + items + starts
        return cls(
            item_ids,
            encoded.dictionary,
            symbols,
            positions,
            lengths[items],
            items,
            starts,
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_Block]:
    """Hash-partition the benchmark into blocks of about ``block_bytes`` and collect them one at a time."""
    items = checkpoint(
        benchmark.selectExpr(
            "string(item_id) AS item_id", "string(text) AS text"
        ).distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block_id in range(num_blocks):
        block = items.filter("text != ''").filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        )
        yield _Block.of(block.toArrow(), window)


def _drop_suffix_matches(matches: np.ndarray, block: _Block) -> np.ndarray:
    """Drop (position, length, window) rows that are a suffix of another match with the same item."""
    matches = matches[np.lexsort((matches[:, 0], block.items[matches[:, 2]]))]
    return matches[
        flag_run_starts(block.items[matches[:, 2]], matches[:, 0] + matches[:, 1])
    ]


def _find_longest_matches(index: SuffixArray, block: _Block) -> np.ndarray:
    """Return (training position, length, window) rows for each item's longest match at every window occurrence."""
    low, high = index.search(block.places, block.lengths)
    items, low, high = np.unique(
        np.column_stack([block.items, low, high])[low < high], axis=0
    ).T
    keys = block.items << 32 | index.test_ranks[block.places]
    order = np.argsort(keys)

    matches = [np.empty((0, 3), np.int64)]
    for chunk in bounded_slices(high - low, 500_000):
        range_ids, suffix_indices = expand_ranges(low[chunk], (high - low)[chunk])
        positions, hit_items = index.suffixes[suffix_indices], items[chunk][range_ids]
        # An item's longest common prefix with a training suffix comes from one of its two suffixes nearest in rank.
        insert_at = np.searchsorted(
            keys[order], hit_items << 32 | index.training_ranks[positions]
        )
        neighbours = (
            order[np.maximum(insert_at - 1, 0)],
            order[np.minimum(insert_at, len(order) - 1)],
        )
        lcp_lo, lcp_hi = (
            index.match_lengths(positions, block.places[idx])
            * (block.items[idx] == hit_items)
            for idx in neighbours
        )
        longest = np.column_stack(
            [
                positions,
                np.maximum(lcp_lo, lcp_hi),
                np.where(lcp_lo >= lcp_hi, *neighbours),
            ]
        )
        matches.append(_drop_suffix_matches(longest, block))
    return _drop_suffix_matches(np.concatenate(matches), block)


def _search_shard(shard: pa.RecordBatch, shared_block: Broadcast) -> Arrays:
    block = shared_block.value
    words = Words.of(shard["text"], ALPHANUMERIC, lower=True)
    # An out-of-vocabulary word terminates a match, just like a document boundary.
    symbols = (
        pc.index_in(words.spellings(), block.vocabulary).fill_null(STOP).to_numpy()
    )
    matches = _find_longest_matches(
        SuffixArray(np.insert(symbols, words.offsets[1:], STOP), block.symbols), block
    )
    positions, lengths, windows = matches[np.argsort(matches[:, 0])].T
    doc_starts = words.offsets + np.arange(len(words.offsets))
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    doc_matches = to_list_array(
        doc_indices,
        len(shard),
        start=positions - doc_starts[doc_indices],
        length=lengths,
        item_id=block.item_ids.take(block.items[windows]),
        item_start=block.item_starts[windows],
    )
    return {"key": shard["key"], "n_words": words.counts(), "matches": doc_matches}


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return ``key``, ``n_words`` and ``matches`` for every row, scanning ``docs`` once per benchmark block."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = docs.select(row_key("text").alias("key"), col("text").cast("string"))
    schema = f"key struct<doc_id: bigint, content: bigint>, n_words bigint, matches {_MATCHES}"
    broadcasts = (
        broadcast_by_value(docs.sparkSession, block)
        for block in _iter_benchmark_blocks(benchmark, window, block_bytes)
    )
    scans = (
        map_pieces(texts, partial(_search_shard, shared_block=b), schema, SHARD_BYTES)
        for b in broadcasts
    )
    result = next(scans)
    if other_scans := [
        checkpoint(scan.select("key", explode("matches").alias("match")))
        for scan in scans
    ]:
        extra = (
            reduce(DataFrame.union, other_scans)
            .groupBy("key")
            .agg(collect_set("match").alias("more"))
        )
        result = result.join(extra, "key", "left").withColumn(
            "matches", expr("matches || coalesce(more, array())")
        )
    return result.select("key", "n_words", sort_array("matches").alias("matches"))


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), covered_words.alias("words"))

    return aggregate(
        matches, expr("named_struct('end', 0, 'words', 0L)"), merge_interval
    )["words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report overlap with ``benchmark`` (``item_id``, ``text``) for every row of ``docs``, including null ids.

    A match is a maximal run of at least ``window`` words, or an entire item if the item is shorter than that.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``longest_match`` (0 if none),
    ``item_ids`` (distinct, sorted as strings) and ``matches``, whose positions are zero-based word offsets.

    Items with no words never match, and duplicate items count once. An item with a null id can match, but is
    omitted from ``item_ids``.
    """
    matches = col("matches")
    return _search(docs, benchmark, window, block_bytes).select(
        "key.doc_id",
        "n_words",
        _count_covered_words(matches).alias("n_hit"),
        coalesce(array_max(matches["length"]), lit(0)).alias("longest_match"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("item_ids"),
        matches,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match."""
    contaminated_keys = (
        _search(docs, benchmark, window, block_bytes)
        .filter("size(matches) > 0")
        .select("key")
    )
    return join_as_struct(
        docs, row_key("text"), lookup_table(contaminated_keys), "left_anti"
    )[0]
