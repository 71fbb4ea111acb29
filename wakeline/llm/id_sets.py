"""Filter documents by id sets packed into bitmasks, with one row per 64 consecutive ids.

A set that is small enough is broadcast, which avoids shuffling the texts. With dense ids, packing makes this
possible for tens of millions of documents. Larger sets fall back to a shuffle join, with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, getbit, shiftright, when

from wakeline.llm.frames import doc_id
from wakeline.runtime import lookup_table

_BIT_POSITION = "int(bigint(doc_id) & 63)"


def _build_bitmasks(ids: DataFrame, **subsets: Column) -> DataFrame:
    """Build a ``members`` bitmask per ``block`` of ids, plus one bitmask for each condition in ``subsets``."""
    bit = expr(f"shiftleft(1L, {_BIT_POSITION})")
    masks = [
        bit_or(when(condition, bit).otherwise(0)).alias(name)
        for name, condition in subsets.items()
    ]
    blocks = ids.groupBy(shiftright(doc_id(), 6).alias("block"))
    return lookup_table(blocks.agg(bit_or(bit).alias("members"), *masks))


def _get_bit(mask: Column) -> Column:
    return getbit(mask, expr(_BIT_POSITION)).cast("int")


def _join_bitmasks(docs: DataFrame, masks: DataFrame, how: str) -> DataFrame:
    return docs.join(
        masks,
        (shiftright(doc_id(), 6) == masks["block"]) & (_get_bit(masks["members"]) == 1),
        how,
    )


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``. Null ids never match."""
    return _join_bitmasks(docs, _build_bitmasks(ids), "left_semi")


def not_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``ids``."""
    return _join_bitmasks(docs, _build_bitmasks(ids), "left_anti")


def join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join texts with their 0/1 ``labels``, returning ``doc_id``, ``text`` and ``label``."""
    masks = _build_bitmasks(labels, ones=col("label") == 1)
    return _join_bitmasks(texts, masks, "inner").select(
        "doc_id", "text", _get_bit(masks["ones"]).alias("label")
    )
