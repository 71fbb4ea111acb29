"""Recompression: merge runs and pairs of symbols in rounds, so that equal passages get the same interior parse.

A symbol's name is a hash of its children, and one bit of that hash makes it the left or right side of a pair. All tasks
therefore compute the same hashes without sharing a dictionary. Each symbol tracks its context, the word span that
determined it. The symbol recurs wherever its context does, and is interior to any window that contains that context.
"""

from dataclasses import dataclass

import numpy as np

from wakeline.llm.arrays import combine_hashes, flag_run_starts

NUM_ROUNDS = 10

# A symbol of this many words rarely recurs by chance, so extra length does not improve its anchor score.
_DISTINCTIVE_WORD_COUNT = 7
_CONTEXT_BITS, _NAME_BITS = 6, 55


@dataclass(frozen=True)
class Symbols:
    """A symbol sequence; ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``, with context ``lows[i]`` to ``highs[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray) -> "Symbols":
        """Create one symbol per word hash."""
        bounds = np.arange(len(word_hashes) + 1, dtype=np.int32)
        return cls(word_hashes, bounds, bounds[:-1], bounds[1:])

    def _merged(
        self,
        splits: np.ndarray,
        hashes: np.ndarray,
        needs_prev: np.ndarray,
        needs_next: np.ndarray,
    ) -> "Symbols":
        """Merge the symbols between ``splits``. A symbol that depends on a neighbour inherits its context too."""
        lows = np.insert(self.lows, 0, -1)
        highs = np.append(self.highs, self.bounds[-1] + 1)
        return Symbols(
            hashes,
            self.bounds[splits],
            lows[splits[:-1] + ~needs_prev],
            highs[splits[1:] - ~needs_next],
        )

    def name_runs(self, word_hashes: np.ndarray) -> tuple["Symbols", np.ndarray]:
        """Merge each maximal run of a repeated symbol. Return the sequence and the indices of the new symbols."""
        splits = np.flatnonzero(np.append(flag_run_starts(self.names), True))
        hashes = self.names[splits[:-1]]
        new_indices = np.flatnonzero(np.diff(splits) > 1)
        hashes[new_indices] = combine_hashes(
            hashes[new_indices], splits[new_indices + 1] - splits[new_indices]
        )

        # One word beyond the run is usually enough to show that the neighbouring symbol cannot extend it.
        before = word_hashes[self.bounds[splits] - 1]
        after = word_hashes.take(self.bounds[splits], mode="clip")
        runs = self._merged(
            splits, hashes, before[:-1] == before[1:], after[:-1] == after[1:]
        )
        lows = np.minimum(runs.lows, runs.bounds[:-1] - 1)
        highs = np.maximum(runs.highs, runs.bounds[1:] + 1)
        return Symbols(hashes, runs.bounds, lows, highs), new_indices

    def name_pairs(self, round_number: int) -> tuple["Symbols", np.ndarray]:
        """Merge each adjacent left-right pair of symbols. Return the sequence and the indices of the new symbols."""
        is_left = self.names & np.uint64(1 << round_number) > 0
        splits = np.flatnonzero(
            np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
        )
        hashes = self.names[splits[:-1]]
        new_indices = np.flatnonzero(np.diff(splits) > 1)
        hashes[new_indices] = combine_hashes(
            hashes[new_indices], self.names[splits[new_indices] + 1]
        )
        return (
            self._merged(
                splits, hashes, ~is_left[splits[:-1]], is_left[splits[1:] - 1]
            ),
            new_indices,
        )


def _update_best_symbols(
    best: np.ndarray, symbols: Symbols, indices: np.ndarray, window: int
) -> None:
    """Record new symbols for the windows they are interior to; ``best[k, i]`` covers the 2^k windows from ``i``."""
    indices = indices[symbols.highs[indices] - symbols.lows[indices] <= window]
    indices = indices[
        (symbols.lows[indices] >= 0) & (symbols.highs[indices] <= best.shape[1])
    ]
    lows = symbols.lows[indices]
    highs = symbols.highs[indices]
    length = np.minimum(
        symbols.bounds[indices + 1] - symbols.bounds[indices], _DISTINCTIVE_WORD_COUNT
    )
    score = length << _CONTEXT_BITS | np.maximum(
        2**_CONTEXT_BITS - 1 - (highs - lows), 0
    )
    anchors = score.astype(np.uint64) << np.uint64(_NAME_BITS) | symbols.names[
        indices
    ] >> np.uint64(64 - _NAME_BITS)

    first_windows = np.maximum(highs - window, 0)
    levels = np.frexp(lows + 1 - first_windows)[1].astype(np.int64) - 1
    for starts in (first_windows, lows + 1 - (1 << levels)):
        np.maximum.at(best.ravel(), levels * best.shape[1] + starts, anchors)


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the highest-scoring interior symbol of the window starting at each word, or 0 if it has none.

    Equal windows get equal anchors regardless of the surrounding text. Longer symbols are preferred, with ties broken
    by shortest context, since those symbols cover the most windows.
    """
    best = np.zeros((window.bit_length(), len(word_hashes)), np.uint64)
    symbols = Symbols.of(word_hashes)
    for round_number in range(NUM_ROUNDS if len(word_hashes) else 0):
        symbols, new_indices = symbols.name_runs(word_hashes)
        _update_best_symbols(best, symbols, new_indices, window)
        symbols, new_indices = symbols.name_pairs(round_number)
        _update_best_symbols(best, symbols, new_indices, window)

    for level in range(len(best) - 1, 0, -1):
        parent = best[level]
        child = best[level - 1]
        half = 2 ** (level - 1)
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return best[0].view(np.int64)
