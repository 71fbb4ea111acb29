"""Tests for multi-index Hamming search, checked against a brute-force scan."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns
from tests.support import make_df
from wakeline.llm import queries
from wakeline.llm.hamming_search import find_nearest_codes, sign_code
from wakeline.llm.multi_index import MultiIndex

COLUMNS = ["query_id", "vec_id", "distance", "rank"]


def make_codes_df(spark, rows):
    return make_df(
        spark,
        {"vec_id": "bigint", "code": "binary"},
        [{"vec_id": vec_id, "code": code} for vec_id, code in rows],
    )


def test_nearest_embeddings_match_brute_force(spark, folder, table):
    signs = {
        row["vec_id"]: [(value or 0) > 0 for value in row["embedding"] or []]
        for row in table("embeddings")
    }
    codes = {
        vec_id: np.packbits(bits).tobytes() for vec_id, bits in signs.items() if bits
    }
    result = queries.nearest_embeddings(spark, folder)
    assert result.columns == COLUMNS
    query_codes = {vec_id: code for vec_id, code in codes.items() if vec_id % 20 == 0}
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force.nearest(
        codes, query_codes, 10
    )


@pytest.mark.parametrize(
    ("rows", "width", "k"),
    [(1, 1, 3), (300, 1, 5), (2000, 3, 10), (500, 8, 1), (200, 33, 7)],
)
def test_index_is_exact_for_any_width_and_distance(rows, width, k):
    rng = np.random.default_rng(rows)
    codes, query_codes = (
        rng.integers(256, size=(count, width), dtype=np.uint8) for count in (rows, 40)
    )
    indices, distances = MultiIndex(codes).nearest(query_codes, k)
    pairwise_distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    assert np.array_equal(
        indices, np.argsort(pairwise_distances, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(distances, np.sort(pairwise_distances, axis=1)[:, :k])


def test_search_is_exact_across_shards_and_blocks_with_skewed_codes(spark):
    rng = random.Random(0)
    codes = {
        vec_id: b"same" if vec_id % 3 == 0 else rng.randbytes(4)
        for vec_id in range(900)
    }
    query_codes = {vec_id: codes[vec_id] for vec_id in range(0, 900, 20)}
    result = find_nearest_codes(
        make_codes_df(spark, codes.items()),
        make_codes_df(spark, query_codes.items()),
        5,
        shard_rows=200,
        block_queries=16,
    )
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force.nearest(
        codes, query_codes, 5
    )


def test_edge_case_rows(spark):
    valid_codes = {1: b"\x00", 2: b"\x01", 3: b"\x00\x00"}
    df = with_conflicting_columns(
        make_codes_df(
            spark,
            [*valid_codes.items(), (1, b"\x00"), (4, None), (5, b""), (None, b"\x00")],
        )
    )
    assert collect_sorted_tuples(
        find_nearest_codes(df, df), *COLUMNS
    ) == brute_force.nearest(valid_codes, valid_codes, 10)
    assert (
        find_nearest_codes(make_codes_df(spark, []), df).count()
        == find_nearest_codes(df, make_codes_df(spark, [])).count()
        == 0
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 2.0], [], None]
    df = make_df(
        spark, {"vector": "array<float>"}, [{"vector": vector} for vector in vectors]
    )
    assert collect_sorted_tuples(
        df.select(sign_code(col("vector")).alias("code")), "code"
    ) == [(None,), (None,), (b"\x87\x80",)]
