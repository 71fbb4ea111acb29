"""Word shingle sets, their MinHash signatures, and exact Jaccard comparison of a bounded number of sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import (
    combine_hashes,
    mix64,
    counts_to_offsets,
    flag_run_starts,
    segment_sums,
)
from wakeline.llm.words import WHITESPACE_DELIMITED, Words

_CHUNK_SHINGLES = 4096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch; those of text ``t`` start at ``offsets[t]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Shingle lower-cased, whitespace-delimited words. A shorter text with at least one word yields one shingle."""
        words = Words.of(texts, WHITESPACE_DELIMITED, lower=True)
        hashes = words.hashes()
        remaining = words.remaining()
        counts = words.counts()
        shingles = hashes
        for offset in range(1, shingle_words):
            shingles = combine_hashes(
                shingles, np.roll(hashes, -offset) * (remaining > offset)
            )
        is_complete = remaining >= np.repeat(np.minimum(counts, shingle_words), counts)
        shingles = shingles[is_complete]
        doc_indices = words.owners()[is_complete]
        for doc_shingles in np.split(
            shingles, np.flatnonzero(np.diff(doc_indices)) + 1
        ):
            doc_shingles.sort()
        is_first = flag_run_starts(doc_indices, shingles)
        return cls(
            shingles[is_first],
            np.searchsorted(doc_indices[is_first], np.arange(len(texts) + 1)),
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each set."""
        return np.diff(self.offsets)

    def split(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per set."""
        return np.split(self.values, self.offsets[1:-1])

    def fingerprints(self) -> np.ndarray:
        """Return one 128-bit fingerprint row per set; equal sets have equal fingerprints."""
        return np.column_stack(
            [
                segment_sums(combine_hashes(self.values, salt), self.offsets)
                for salt in range(2)
            ]
        )

    def signatures(self, num_hashes: int, seed: int) -> np.ndarray:
        """Return a row of ``num_hashes`` MinHash values per set, rehashed so that every bit is unbiased."""
        non_empty = self.sizes() > 0
        starts = self.offsets[:-1][non_empty]
        values = combine_hashes(self.values, seed).astype(np.uint32) | np.uint32(1)
        min_hashes = np.zeros((num_hashes, len(non_empty)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes.T)


def find_similar_pairs(
    sets: list[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of non-empty sets whose Jaccard similarity, as a percentage, is at least ``percent``.

    Intersection sizes are products of a membership matrix, built in chunks over the shingles found in multiple sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_first = flag_run_starts(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    chunk_offsets = counts_to_offsets(np.bincount(columns // _CHUNK_SHINGLES))
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        membership = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        membership[set_indices[start:end], columns[start:end] - columns[start]] = 1
        intersections += membership @ membership.T
    return np.nonzero(
        np.tril(
            100 * intersections >= percent * (sizes[:, None] + sizes - intersections),
            -1,
        )
    )
