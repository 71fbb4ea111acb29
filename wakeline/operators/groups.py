"""Apply a vectorized function to many small groups at once, which is much cheaper than one call per group."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func(batch, start_mask)`` to batches of complete, sorted groups. The mask flags each group's first row.

    The ``keys`` must be non-null integer columns, and the caller must ensure that group sizes are bounded.
    """

    def build_start_mask(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            True,
            np.any([np.diff(batch[name].to_numpy()) != 0 for name in keys], axis=0),
        )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            buffer = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            start_mask = build_start_mask(buffer)
            last_group_start = np.flatnonzero(start_mask)[-1]
            if last_group_start:
                yield func(buffer[:last_group_start], start_mask[:last_group_start])
            pending_group = buffer[last_group_start:]
        if pending_group is not None:
            yield func(pending_group, build_start_mask(pending_group))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )
