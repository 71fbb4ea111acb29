"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_leading_columns,
    collect_by_id,
    make_documents_df,
    random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df
from wakeline.llm import queries
from wakeline.llm.decontamination import drop_contaminated, find_contamination
from wakeline.llm.suffix_array import STOP, SuffixArray

TOKEN_LISTS = st.lists(st.integers(0, 2), min_size=1, max_size=30)


def items(rows: list[tuple]) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in rows]


def make_benchmark_df(spark, rows: list[tuple]):
    return make_df(spark, {"item_id": "bigint", "text": "string"}, items(rows))


def test_contamination_report_matches_brute_force(spark, folder, texts, table):
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in brute_force.measure_contamination(
            texts, table("benchmark"), 10
        ).items()
    }
    columns = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert_leading_columns(
        queries.contamination_report(spark, folder), expected, columns
    )


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_binary_search_finds_every_occurrence(training, test, length):
    index = SuffixArray(np.array([*training, STOP]), np.array([*test, STOP]))
    assert [training[start:] for start in index.suffixes] == sorted(
        training[start:] for start in index.suffixes
    )
    ngrams = brute_force.windows(test, length)
    for ngram, low, high in zip(
        ngrams, *index.search(np.arange(len(ngrams)), np.full(len(ngrams), length))
    ):
        positions = [
            start
            for start, other in enumerate(brute_force.windows(training, length))
            if other == ngram
        ]
        assert sorted(index.suffixes[low:high]) == positions


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_repetitive_texts_and_short_items_match_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(random_words(doc_id, rng.randrange(60), vocabulary=3))
        for doc_id in range(200)
    }
    rows = [
        (item_id, ", ".join(random_words(-item_id, rng.randint(4, 14), vocabulary=4)))
        for item_id in range(1, 30)
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, rows),
            6,
            block_bytes,
        )
    )
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute_force.measure_contamination(texts, items(rows), 6)


def test_matches_are_maximal_with_offsets_and_never_span_documents(spark):
    words = [f"w{i}" for i in range(30)]
    texts = {
        1: "So: " + "-".join(words[5:22]).upper() + " end",
        2: " ".join(words[:9]),
        3: " ".join(words[9:18]),
    }
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts, 1),
            make_benchmark_df(spark, [(7, " ".join(words))]),
        )
    )
    assert rows_by_id[1]["matches"] == [
        {"start": 1, "length": 17, "item_id": "7", "item_start": 5}
    ]
    assert [rows_by_id[doc_id]["longest_match"] for doc_id in (1, 2, 3)] == [17, 0, 0]


def test_matches_long_item_in_long_document(spark):
    words = random_words(0, 200_000)
    result = find_contamination(
        make_documents_df(spark, {1: " ".join(words)}),
        make_benchmark_df(spark, [(1, " ".join(words[50_000:]))]),
    )
    assert collect_sorted_tuples(result, "n_hit", "longest_match") == [
        (150_000, 150_000)
    ]


def test_edge_case_rows_in_documents_and_benchmark(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, "x"),
                (None, "z"),
                (9, "a b"),
                (9, "a b"),
            ],
        )
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(
            spark, [(1, None), (2, "?!"), (3, "X"), (3, "X"), (None, "a b")]
        )
    )
    contaminated_df = find_contamination(docs, benchmark_df).filter("n_hit > 0")
    assert collect_sorted_tuples(contaminated_df, "doc_id", "item_ids") == [
        (3, ["3"]),
        (9, []),
        (9, []),
        (None, ["3"]),
    ]
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert (filtered_df.columns, collect_sorted_tuples(filtered_df, "doc_id")) == (
        docs.columns,
        [(0,), (1,), (2,), (4,), (5,), (6,), (None,)],
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, {1: "a"}), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
