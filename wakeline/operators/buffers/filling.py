"""Buffer the rows of one partition's Arrow batches, sorted by ``SORT_COLUMNS``. Times are epoch microseconds."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SORT_COLUMNS = ["key", "micros", "seq"]


def continues_buffer(previous, current, limit: int):
    """Return whether ``current`` can extend the buffer of ``previous``. Accepts single rows or aligned arrays."""
    return (current["key"] == previous["key"]) & (
        current["micros"] - previous["micros"] < limit
    )


def row_at(batch: pa.RecordBatch, index: int) -> dict:
    """Return the key and timestamp of one row, as needed by ``continues_buffer``."""
    return {name: batch[name][index].as_py() for name in ("key", "micros")}


def iter_linked_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with a mask of the rows that can extend the previous row's buffer.

    The mask is always true for the first row of the partition.
    """
    last_row = None
    for batch in batches:
        keys = batch["key"].dictionary_encode().indices.to_numpy()
        micros = batch["micros"].to_numpy()
        can_extend = continues_buffer(
            {"key": keys[:-1], "micros": micros[:-1]},
            {"key": keys[1:], "micros": micros[1:]},
            limit,
        )
        yield batch, np.append(
            last_row is None or continues_buffer(last_row, row_at(batch, 0), limit),
            can_extend,
        )
        last_row = row_at(batch, -1)


def compute_fill_levels(
    quotas: np.ndarray, can_extend: np.ndarray, n_pending: int
) -> tuple[np.ndarray, int]:
    """Return the buffer size after each row is added, and the number of rows pending after the last.

    For every row, a binary search finds where the next buffer would start if one started at that row. The actual
    starts form a chain of these pointers, which is traversed by pointer doubling.
    """
    n_rows = len(quotas)
    positions = np.arange(len(quotas))
    # Each row completes any buffer that started at or before this position.
    latest_start = np.maximum.accumulate(positions + 1 - np.maximum(quotas, 1))
    reset_positions = np.append(np.flatnonzero(~can_extend), n_rows)

    def find_next_start(starts: np.ndarray | int) -> np.ndarray:
        next_reset = reset_positions[
            np.searchsorted(reset_positions[:-1], starts, "right")
        ]
        return np.minimum(np.searchsorted(latest_start, starts) + 1, next_reset)

    starts, jump_table = np.array([find_next_start(-n_pending)]), find_next_start(
        np.arange(n_rows + 1)
    )
    while starts[-1] < n_rows:
        starts, jump_table = (
            np.append(starts, jump_table[starts]),
            jump_table[jump_table],
        )
    starts = np.append(-n_pending, starts)
    fill_levels = (
        positions + 1 - starts[np.searchsorted(starts, positions, "right") - 1]
    )
    return fill_levels, int(fill_levels[-1]) if fill_levels[-1] < quotas[-1] else 0


def _align_batches_to_buffers(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Add the fill ``level`` column and rebatch the rows so that no buffer is split across batches."""
    pending_batches, n_pending = [], 0
    for batch, can_extend in iter_linked_batches(batches, limit):
        fill_levels, n_pending = compute_fill_levels(
            batch["quota"].to_numpy(), can_extend, n_pending
        )
        batch, last_start = (
            batch.append_column("level", pa.array(fill_levels)),
            len(batch) - fill_levels[-1],
        )
        if last_start > 0:
            yield pa.concat_batches([*pending_batches, batch[:last_start]])
            pending_batches, batch = [], batch[last_start:]
        pending_batches.append(batch)
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def _get_buffer_outcomes(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last row index, size and completion flag of each buffer in a buffer-aligned batch."""
    fill_levels = batch["level"].to_numpy()
    last_indices = np.flatnonzero(np.append(fill_levels[1:] == 1, True))
    return (
        last_indices,
        fill_levels[last_indices],
        fill_levels[last_indices] >= batch["quota"].to_numpy()[last_indices],
    )


def complete_buffers(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one list of ``rows`` per complete buffer, assuming the partition starts with an empty buffer."""
    for batch in _align_batches_to_buffers(batches, limit):
        _, sizes, is_complete = _get_buffer_outcomes(batch)
        offsets = np.append(0, np.cumsum(sizes[is_complete])).astype(np.int32)
        yield pa.record_batch(
            {
                "rows": pa.ListArray.from_arrays(
                    offsets, batch["row"].filter(is_complete.repeat(sizes))
                )
            }
        )


def unfinished_rows(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of incomplete buffers with the buffer's id (its first row's ``place``) and last arrival time."""
    for batch in _align_batches_to_buffers(batches, limit):
        last_indices, sizes, is_complete = _get_buffer_outcomes(batch)
        first_indices = (last_indices - sizes + 1).repeat(sizes)
        last_indices = last_indices.repeat(sizes)
        buffer_columns = {
            "buffer": batch["place"].take(first_indices),
            "last_micros": batch["micros"].take(last_indices),
        }
        yield pa.record_batch({"row": batch["row"]} | buffer_columns).filter(
            ~is_complete.repeat(sizes)
        )
