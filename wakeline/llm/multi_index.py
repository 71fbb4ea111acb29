"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over one shard of binary codes.

Codes are split into m segments, each with its own hash table. Two codes at Hamming distance d differ by at most
d / m bits in some segment. Probing the tables round-robin with increasing radius therefore extends the searched
distance by one per probe. A query finishes once its k-th best verified distance is within the searched distance.
"""

import math

import numpy as np

from wakeline.llm.arrays import (
    bounded_slices,
    counts_to_offsets,
    flag_run_starts,
    expand_ranges,
)

# Number of buckets or candidates processed per vectorized operation.
_CHUNK_SIZE = 1_000_000


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start)


def first_indices_per_code(codes: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the first ``count`` rows per code; later duplicates cannot be among the nearest."""
    words = _to_uint64_words(codes)
    order = np.lexsort(words.T)
    return np.sort(order[_positions_in_runs(flag_run_starts(*words[order].T)) < count])


def _extract_segment(codes: np.ndarray, start: int, end: int) -> np.ndarray:
    values = np.zeros(len(codes), np.int64)
    for byte in range(start // 8, math.ceil(end / 8)):
        values = values << 8 | codes[:, byte]
    return values >> (-end % 8) & (1 << (end - start)) - 1


class _SegmentTable:
    """A hash table that buckets a shard's rows by bits ``start`` to ``end`` of their codes."""

    def __init__(self, codes: np.ndarray, start: int, end: int):
        self.start, self.end = start, end
        values = _extract_segment(codes, start, end)
        self.rows = np.argsort(values).astype(np.int32)
        self.offsets = counts_to_offsets(
            np.bincount(values, minlength=1 << (end - start))
        )

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``radius`` bits of the segment."""
        return np.flatnonzero(
            np.bitwise_count(np.arange(len(self.offsets) - 1)) == radius
        )


class MultiIndex:
    """An index over a non-empty matrix of code bytes. Segments are sized for about one row per bucket."""

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._bits = 8 * codes.shape[1]
        n_segments = math.ceil(self._bits / max(len(codes).bit_length(), 4))
        bounds = [i * self._bits // n_segments for i in range(n_segments + 1)]
        self._tables = [
            _SegmentTable(codes, start, end) for start, end in zip(bounds, bounds[1:])
        ]

    def _verify(
        self,
        top_k: np.ndarray,
        query_words: np.ndarray,
        query_ids: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Merge candidates into ``top_k`` in place. Entries pack ``distance << 32 | row`` to sort in that order."""
        entries = (
            np.bitwise_count(query_words[query_ids] ^ self._words[rows]).sum(
                axis=1, dtype=np.int64
            )
            << 32
            | rows
        )
        is_better = entries < top_k[query_ids, -1]
        updated_queries = np.unique(query_ids[is_better])
        query_ids = np.concatenate(
            [query_ids[is_better], np.repeat(updated_queries, top_k.shape[1])]
        )
        entries = np.concatenate([entries[is_better], top_k[updated_queries].ravel()])
        order = np.lexsort((entries, query_ids))
        order = order[flag_run_starts(query_ids[order], entries[order])]
        ranks = _positions_in_runs(flag_run_starts(query_ids[order]))
        top_k[updated_queries] = entries[order[ranks < top_k.shape[1]]].reshape(
            -1, top_k.shape[1]
        )

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and distances of up to ``k`` nearest codes per query, breaking ties by lowest index."""
        k = min(k, len(self._words))
        query_words = _to_uint64_words(queries)
        active = np.arange(len(queries))
        top_k = np.tile((self._bits + 1) << 32 | np.arange(k), (len(queries), 1))
        for distance in range(self._bits + 1):
            radius, table_idx = divmod(distance, len(self._tables))
            table = self._tables[table_idx]
            masks = table.flips(radius)
            for query_slice in bounded_slices(
                np.full(len(active), len(masks)), _CHUNK_SIZE
            ):
                buckets = (
                    _extract_segment(
                        queries[active[query_slice]], table.start, table.end
                    )[:, None]
                    ^ masks
                ).ravel()
                query_ids = np.repeat(active[query_slice], len(masks))
                starts = table.offsets[buckets]
                sizes = table.offsets[buckets + 1] - starts
                for bucket_slice in bounded_slices(sizes, _CHUNK_SIZE):
                    probes, positions = expand_ranges(
                        starts[bucket_slice], sizes[bucket_slice]
                    )
                    self._verify(
                        top_k,
                        query_words,
                        query_ids[bucket_slice][probes],
                        table.rows[positions],
                    )
            active = active[top_k[active, -1] >> 32 > distance]
            if not len(active):
                break
        return top_k & 0xFFFFFFFF, top_k >> 32
