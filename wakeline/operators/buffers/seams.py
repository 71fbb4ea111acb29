"""Find the buffers that cross partition boundaries.

The only state a partition needs from earlier ones is the number of rows pending at its start. One pass computes its
outcome for each such count, holding one Arrow batch at a time. The summaries, one per partition, are then chained.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.operators.buffers.filling import (
    continues_buffer,
    compute_fill_levels,
    iter_linked_batches,
    row_at,
)

# A valid sentence has a single-digit fragment total. Outcomes for larger pending counts are computed on demand.
_COMMON_PENDING_COUNTS = range(10)

# Given ``waiting`` pending rows before a partition: how many more rows their buffer consumes (``takes``), its minimum
# remaining capacity (``room``), its last arrival time, and how many rows are pending after the partition (``leaves``).
_OUTCOME_TYPE = pa.struct(
    dict.fromkeys(["waiting", "takes", "room", "last_micros", "leaves"], pa.int64())
)
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["slice", "start", "size", "enough"], pa.int64())
    | dict.fromkeys(
        ["head", "tail"], pa.struct({"key": pa.string(), "micros": pa.int64()})
    )
    | {"outcomes": pa.list_(_OUTCOME_TYPE)}
)


def _new_summary(batch: pa.RecordBatch, counts: Sequence[int]) -> dict:
    # With at least this many pending rows, the partition's first row completes their buffer.
    completion_threshold = max(batch["quota"][0].as_py() - 1, 1)
    outcomes = [
        {"waiting": n, "takes": 0, "room": completion_threshold, "leaves": n}
        for n in counts
        if n <= completion_threshold
    ]
    partition_info = {
        "slice": batch["slice"][0].as_py(),
        "start": batch["place"][0].as_py(),
        "size": 0,
    }
    return partition_info | {
        "enough": completion_threshold,
        "head": row_at(batch, 0),
        "outcomes": outcomes,
    }


def _summarise_slice(
    batches: Iterable[pa.RecordBatch], limit: int, counts: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch, can_extend in iter_linked_batches(batches, limit):
        summary, quotas = (
            summary or _new_summary(batch, counts),
            batch["quota"].to_numpy(),
        )
        waiting = {outcome["leaves"] for outcome in summary["outcomes"]}
        fill_results = {
            count: compute_fill_levels(quotas, can_extend, count) for count in waiting
        }
        for outcome in summary["outcomes"]:
            fill_levels, outcome["leaves"] = fill_results[outcome["leaves"]]
            n_appended = int(np.argmax(np.append(fill_levels, 1) == 1))
            if n_appended and outcome["takes"] == summary["size"]:
                outcome["takes"] += n_appended
                outcome["room"] = min(
                    outcome["room"], int((quotas - fill_levels)[:n_appended].min())
                )
                outcome["last_micros"] = row_at(batch, n_appended - 1)["micros"]
        summary |= {"size": summary["size"] + len(batch), "tail": row_at(batch, -1)}
    if summary:
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _summaries(sliced: DataFrame, limit: int, counts: Sequence[int]) -> list[dict]:
    summarise_partition = partial(_summarise_slice, limit=limit, counts=counts)
    rows = (
        sliced.drop("row")
        .mapInArrow(summarise_partition, from_arrow_schema(_SUMMARY_SCHEMA))
        .collect()
    )
    return [
        row.asDict(recursive=True) for row in sorted(rows, key=lambda row: row.slice)
    ]


def _resolve_slice_outcome(
    sliced: DataFrame, limit: int, summary: dict, waiting: int
) -> dict:
    """Return the outcome of a partition that starts with ``waiting`` pending rows.

    The partition is rescanned only if an oversized buffer completes in it.
    """
    waiting = min(waiting, summary["enough"])
    precomputed = summary["outcomes"]
    if waiting < len(precomputed):
        return precomputed[waiting]
    if waiting <= precomputed[1]["room"]:
        return precomputed[1] | (
            {"leaves": waiting + summary["size"]}
            if precomputed[1]["takes"] == summary["size"]
            else {}
        )
    return _summaries(sliced.where(col("slice") == summary["slice"]), limit, [waiting])[
        0
    ]["outcomes"][0]


def find_crossing_spans(sliced: DataFrame, limit: int) -> pa.Table:
    """Return the ``place`` ranges of cross-partition buffers in each partition, with each buffer's final state."""
    summaries = (
        _summaries(sliced, limit, _COMMON_PENDING_COUNTS)
        if sliced.rdd.getNumPartitions() > 1
        else []
    )
    spans = []
    buffer_states = {}
    buffer_id = None
    waiting = 0
    for summary, next_summary in pairwise([*summaries, None]):
        outcome = _resolve_slice_outcome(sliced, limit, summary, waiting)
        start = summary["start"]
        end = summary["start"] + summary["size"]
        if waiting:
            spans.append((summary["slice"], start, start + outcome["takes"], buffer_id))
            buffer_states[buffer_id] = (outcome["room"] <= 0, outcome["last_micros"])
        waiting = (
            outcome["leaves"]
            if next_summary
            and continues_buffer(summary["tail"], next_summary["head"], limit)
            else 0
        )
        if waiting and outcome["takes"] < summary["size"]:
            buffer_id = end - waiting
            spans.append((summary["slice"], buffer_id, end, buffer_id))
    column_names = [
        "span_slice",
        "span_start",
        "span_end",
        "buffer",
        "complete",
        "last_micros",
    ]
    return pa.Table.from_pylist(
        [dict(zip(column_names, span + buffer_states[span[-1]])) for span in spans]
    )
