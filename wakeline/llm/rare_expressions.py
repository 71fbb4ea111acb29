"""Join texts with the counts of their rare n-grams, a table that may be too large to broadcast.

Each task probes a fixed-size Bloom filter for the unigrams and bigrams that may be in the table, and only those are
joined. False positives increase as the filter fills up, but there are no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from wakeline.llm.frames import (
    Arrays,
    join_as_struct,
    map_pieces,
    row_key,
    broadcast_by_value,
)
from wakeline.llm.kneser_ney import RareOccurrences, extract_ngrams, split_words
from wakeline.llm.words import Words
from wakeline.runtime import lookup_table

# A prime, so that the bit index depends on both words of a bigram. The filter takes 8 MB.
_BLOOM_FILTER_BITS = 2**26 - 5

_OCCURRENCES_SCHEMA = "array<struct<place: int, is_pair: boolean, evidence: double, counts: array<bigint>>>"


def _build_bloom_filter(rare_ngrams: DataFrame) -> np.ndarray:
    slots = rare_ngrams.select(
        (col("gram") % _BLOOM_FILTER_BITS).cast("int").alias("slot")
    )
    masks = (
        slots.groupBy(expr("slot div 64 AS block"))
        .agg(expr("bit_or(1L << slot % 64) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64 + 1, np.int64)
    bloom_filter[masks["block"].to_numpy()] = masks["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(piece: pa.RecordBatch, sieve: Broadcast) -> Arrays:
    words, symbols = split_words(piece["text"])
    ngrams = extract_ngrams(words, symbols)
    blocks, bits = np.divmod(ngrams % _BLOOM_FILTER_BITS, 64)
    hits = np.flatnonzero(sieve.value[blocks] >> bits & 1)
    positions = hits % max(len(words), 1)
    doc_indices = words.owners()[positions]
    return {
        "key": piece["key"].take(doc_indices),
        "gram": ngrams[hits],
        "place": positions - words.offsets[doc_indices],
    }


def join_rare_occurrences(
    docs: DataFrame, rare_ngrams: DataFrame
) -> tuple[DataFrame, Column]:
    """Return ``docs``, possibly with an extra column, and each row's rare n-gram occurrences for ``read_occurrences``."""
    if rare_ngrams.isEmpty():
        return docs, lit(None).cast(_OCCURRENCES_SCHEMA)
    texts = docs.select(row_key("text").alias("key"), col("text").cast("string"))
    probe = partial(
        _probe_bloom_filter,
        sieve=broadcast_by_value(docs.sparkSession, _build_bloom_filter(rare_ngrams)),
    )
    candidates = map_pieces(
        texts,
        probe,
        "key struct<doc_id: bigint, content: bigint>, gram bigint, place int",
    )
    occurrences = collect_set(struct("place", "is_pair", "evidence", "counts")).alias(
        "uses"
    )
    matches = (
        candidates.join(lookup_table(rare_ngrams), "gram")
        .groupBy("key")
        .agg(occurrences)
    )
    joined, struct_column = join_as_struct(
        docs, row_key("text"), lookup_table(matches), "left"
    )
    return joined, col(struct_column)["uses"]


def read_occurrences(occurrences: pa.ListArray, words: Words) -> RareOccurrences:
    """Flatten a batch's occurrence lists, converting per-text positions to indices into ``words``."""
    positions, is_bigram, evidence, counts = occurrences.flatten().flatten()
    starts = np.repeat(
        words.offsets[:-1], occurrences.value_lengths().fill_null(0).to_numpy()
    )
    counts = counts.flatten().to_numpy().reshape(-1, 2)
    return RareOccurrences(
        starts + positions.to_numpy(),
        is_bigram.to_numpy(zero_copy_only=False),
        evidence.to_numpy(),
        counts,
    )
