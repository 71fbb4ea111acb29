"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.llm.arrays import bounded_slices
from wakeline.runtime import checkpoint

# Bytes of text passed to a vectorized function per call. Its intermediate arrays are tens of times larger.
PIECE_BYTES = 1024 * 1024

# Spark defaults to 64 MB batches, and the JVM and each worker hold several copies of a batch in memory.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", 8 * PIECE_BYTES)

Arrays = Mapping[str, np.ndarray | pa.Array | list]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(doc_id(), col("text").cast("string").alias("text"))


def row_key(*content: Column | str) -> Column:
    """Build a non-null join key shared only by duplicate rows, even when ids are null or reused."""
    return struct(doc_id(), xxhash64(*content).alias("content"))


def text_slices(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Split a batch into chunks of whole texts to bound the memory usage of vectorized functions."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is explicitly configured."""
    if spark.conf.get(_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_BATCH_BYTES)


def map_pieces(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Arrays],
    schema: str,
    max_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``df``, sized by ``text``. It returns column arrays with any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], max_bytes):
                yield pa.record_batch(dict(func(batch[chunk])), arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_text(
    text: Column | str, func: Callable[..., Arrays], schema: str, *extra_cols: Column
) -> Column:
    """Build a struct column by applying ``func`` to chunks of ``text`` in an Arrow UDF.

    ``func`` receives the texts, then the matching rows of ``extra_cols``, and returns one value per field and text.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def map_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*[column[chunk] for column in columns])
            for chunk in text_slices(columns[0])
        )
        return pa.concat_batches(
            [pa.record_batch(dict(result), arrow_schema) for result in results]
        ).to_struct_array()

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(map_batch, return_type)(text, *extra_cols)


class _PickleByValue:
    """Wrapper that serializes its content with cloudpickle, including the class definitions."""

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._content),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. A plain broadcast would need this package installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def join_as_struct(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` on its ``key`` column as a uniquely named struct. Return the result and the struct's name."""
    name = "facts" + "_" * max(map(len, docs.columns))
    return (
        docs.join(
            lookup_df.select(struct("*").alias(name)), join_key == col(name)["key"], how
        ),
        name,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once however often ``body`` references it, even inside other lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``number``, a zero-based row number per group, without shuffling a whole group into one task.

    Rows are numbered within evenly sized range partitions. The window only sees one count per partition and group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    position_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    partitioned = checkpoint(partitioned.withColumns(position_cols))
    counts = partitioned.groupBy(*group_cols, "range").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - col("rows")
    offsets = counts.select(
        *group_cols, "range", (preceding_rows - col("first")).alias("shift")
    )
    return partitioned.join(offsets, [*group_cols, "range"]).select(
        *df.columns, expr("serial + shift AS number")
    )
