"""Exact top-k search over binary codes, using sharded incremental multi-index hashing.

The corpus is hash-partitioned into shards by id, so duplicate codes cause no skew, and queries into blocks. Each
(block, shard) pair is searched in one task of bounded size, and the exact local results are merged into a global top k.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    expr,
    isnan,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from wakeline.llm.arrays import binary_to_matrix
from wakeline.llm.multi_index import MultiIndex, first_indices_per_code
from wakeline.runtime import checkpoint, compute_task_count

SHARD_ROWS = 2_000_000
BLOCK_QUERIES = 100_000

_ROWS_WORTH_A_SHARD = 10_000
_QUERIES_WORTH_A_BLOCK = 1000
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.int32()}
)


def sign_code(vector: Column) -> Column:
    """Quantize a vector to one bit per component (1 if positive), zero-padded to whole bytes.

    Null and NaN components map to 0. Returns null for a null or empty vector.
    """
    bits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [_RESULT_SCHEMA.empty_table()]
    for length in np.intersect1d(
        pc.binary_length(block["code"]), pc.binary_length(shard["code"])
    ):
        queries, corpus = (
            table.filter(pc.equal(pc.binary_length(table["code"]), length))
            for table in (block, shard)
        )
        corpus = corpus.sort_by("vec_id")
        codes = binary_to_matrix(corpus["code"].combine_chunks())
        indexed = first_indices_per_code(codes, k)
        hits, distances = MultiIndex(codes[indexed]).nearest(
            binary_to_matrix(queries["code"].combine_chunks()), k
        )
        query_ids = queries["vec_id"].to_numpy().repeat(hits.shape[1])
        vec_ids = corpus["vec_id"].to_numpy()[indexed]
        results.append(
            pa.table(
                [query_ids, vec_ids[hits.ravel()], distances.ravel().astype(np.int32)],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _distinct_codes(df: DataFrame) -> DataFrame:
    deduped = (
        df.selectExpr("bigint(vec_id) AS vec_id", "code")
        .groupBy("vec_id")
        .agg(F.min("code").alias("code"))
    )
    return checkpoint(deduped.filter("vec_id IS NOT NULL AND length(code) > 0"))


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find each query's ``k`` nearest ``corpus`` rows by Hamming distance. Both inputs need ``vec_id`` and ``code``.

    Returns ``query_id``, ``vec_id``, ``distance`` and a one-based ``rank``. Ties are broken by lowest id, and
    self-matches are included. Rows with a missing id or code are ignored, and rows are deduplicated by id.
    Only codes of equal length are compared, so a query with too few candidates gets fewer than ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    corpus = _distinct_codes(corpus)
    queries = _distinct_codes(queries)
    n_shards = compute_task_count(
        corpus.sparkSession, corpus.count(), _ROWS_WORTH_A_SHARD, shard_rows
    )
    n_blocks = compute_task_count(
        corpus.sparkSession, queries.count(), _QUERIES_WORTH_A_BLOCK, block_queries
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_id = explode(sequence(expr("0L"), lit(n_replicas - 1))).alias(
            replica_col
        )
        return df.select(
            "*", pmod(xxhash64("vec_id"), n_buckets).alias(bucket_col), replica_id
        ).groupBy("block", "shard")

    tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(corpus, "shard", n_shards, "block", n_blocks)
    )
    candidates = tiles.applyInArrow(
        lambda a, b: _search_tile(a, b, k),
        "query_id bigint, vec_id bigint, distance int",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
