"""A suffix array over one shard of training words, with binary search for test suffixes."""

import numpy as np

from wakeline.llm.arrays import counts_to_offsets, flag_run_starts

# End-of-text sentinel. It matches no symbol, including itself, so matches cannot cross text boundaries.
STOP = -1


def _rank_prefixes(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling: level k uses their first 2^k symbols, and the last level has no ties.

    A rank is the number of smaller suffixes, so each round needs to sort only those that are still tied.
    """
    stops = np.flatnonzero(symbols == STOP)
    tied = np.flatnonzero(symbols != STOP)
    ranks = np.empty(len(symbols), np.int32)
    ranks[stops] = np.arange(len(stops))
    ranks[tied] = (
        len(stops) + counts_to_offsets(np.bincount(symbols[tied]))[symbols[tied]]
    )
    levels = [ranks]
    while len(tied):
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + 2 ** (len(levels) - 1)]
        order = np.argsort(keys)
        tied, keys, positions = tied[order], keys[order], np.arange(len(tied))
        is_run_start = flag_run_starts(keys)
        ranks = ranks.copy()
        ranks[tied] += np.maximum.accumulate(
            positions * is_run_start
        ) - np.maximum.accumulate(positions * flag_run_starts(keys >> 32))
        levels.append(ranks)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
    return levels


class SuffixArray:
    """The sorted ``suffixes`` of the training symbols. Both input sequences must end with ``STOP``.

    Test and training suffixes are ranked together, so a comparison takes logarithmic time for any match length.
    """

    def __init__(self, training: np.ndarray, test: np.ndarray):
        self._levels = _rank_prefixes(np.concatenate([training, test]))
        self._test_start = len(training)
        ranks = self._levels[-1]
        order = np.empty(len(ranks), np.int32)
        order[ranks] = np.arange(len(ranks))
        self.suffixes = order[order < len(training)]
        self.training_ranks = ranks[: len(training)]
        self.test_ranks = ranks[len(training) :]

    def match_lengths(
        self, training_positions: np.ndarray, test_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of training and test positions."""
        lengths = np.zeros(len(test_positions), np.int64)
        test_positions = test_positions + self._test_start
        for level, ranks in reversed(list(enumerate(self._levels))):
            lengths += (
                ranks[training_positions + lengths] == ranks[test_positions + lengths]
            ) * 2**level
        return lengths

    def search(
        self, test_positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each test suffix, return the half-open range of ``suffixes`` sharing its first ``lengths`` symbols."""

        def binary_search(
            should_match: bool, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                found = (
                    self.match_lengths(self.suffixes[middle], test_positions[active])
                    >= lengths[active]
                ) == should_match
                high[active[found]], low[active[~found]] = (
                    middle[found],
                    middle[~found] + 1,
                )
            return low

        insertion_points = np.searchsorted(
            self.training_ranks[self.suffixes], self.test_ranks[test_positions]
        )
        return (
            binary_search(
                True, np.zeros_like(insertion_points), insertion_points.copy()
            ),
            binary_search(
                False,
                insertion_points,
                np.full_like(insertion_points, len(self.suffixes)),
            ),
        )
