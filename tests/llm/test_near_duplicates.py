"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_leading_columns,
    make_documents_df,
    random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import near_duplicates, queries
from wakeline.llm.lsh_forest import LSHForest
from wakeline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wakeline.llm.shingles import ShingleSets

COLUMNS = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.randrange(3)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def test_near_duplicate_groups_match_brute_force(spark, folder, texts):
    assert_leading_columns(
        queries.near_duplicate_groups(spark, folder),
        brute_force.near_duplicates(texts, 2),
        COLUMNS,
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(100)]
    first, second = ShingleSets.of(
        pa.array([" ".join(words[:90]), " ".join(words[10:])]), 1
    ).signatures(8000, seed=0)
    assert (first == second).mean() == pytest.approx(0.8, abs=0.02)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, end, prefix):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts = {
        5: make_text(0, 80, "a"),
        3: make_text(0, 100, "a"),
        9: make_text(0, 125, "A"),
        1: make_text(0, 79, "b"),
        2: make_text(0, 100, "b"),
    }
    result = find_near_duplicates(make_documents_df(spark, texts), shingle_words=1)
    assert collect_sorted_tuples(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (5, 3),
        (9, 3),
    ]


def test_dense_cluster_near_threshold_is_resolved_exactly_across_blocks(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    base = random_words(0, 100)
    passage = random_words(1, 60)
    variants = [apply_random_edits(base, rng.randint(1, 9), rng) for _ in range(400)]
    variants += [
        apply_random_edits(rng.choice(variants), 4, rng) for _ in range(150)
    ] + [base] * 200
    variants += [
        passage + random_words(seed, rng.randint(3, 60)) for seed in range(2, 250)
    ]
    rng.shuffle(variants)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(variants)}
    result = find_near_duplicates(
        make_documents_df(spark, texts), shingle_words=2, block_documents=40
    )
    assert_leading_columns(result, brute_force.near_duplicates(texts, 2), COLUMNS)


def test_templated_pages_are_not_compared_across_blocks(spark, monkeypatch):
    calls = []
    original_confirm = near_duplicates._confirm
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda *args: calls.append(1) or original_confirm(*args),
    )
    pages = {
        doc_id: " ".join(random_words(0, 100) + random_words(doc_id, 16))
        for doc_id in range(1, 3000)
    }
    assert find_near_duplicates(make_documents_df(spark, pages)).filter(
        "kept"
    ).count() == len(pages)
    assert len(calls) == 1


def test_candidate_pairs_cross_range_partition_boundaries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, bytes([7, doc_id]), bytes(32)) for doc_id in range(16)]
    signatures_df = spark.createDataFrame(
        rows, "doc_id bigint, paths binary, sketch binary"
    )
    edges, reachable = collect_sorted_tuples(
        LSHForest(trees=1, depth=2, reach=1).candidates(signatures_df, 80),
        "doc_id",
        "partner",
    ), {0}
    for _ in rows:
        reachable |= {node for edge in edges if reachable & set(edge) for node in edge}
    assert reachable == set(range(16))


def test_edge_case_rows(spark):
    words = random_words(0, 150_000, vocabulary=10**6)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "X",
                "a b",
                "A\tB",
                "b a",
                " ".join(words),
                " ".join(words[5:]),
            ]
        )
    )
    result = find_near_duplicates(make_documents_df(spark, texts))
    assert_leading_columns(result, brute_force.near_duplicates(texts, 5), COLUMNS)


def test_duplicate_ids_get_same_result_and_null_ids_are_kept(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "a b"), (1, "a b"), (2, "a b"), (2, "a b"), (None, "a b")]
        )
    )
    components = collect_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id"
    )
    assert components == [(1, 1), (1, 1), (2, 1), (2, 1), (None, None)]
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns,
        collect_sorted_tuples(deduplicated_df, "doc_id"),
    ) == (docs.columns, [(1,), (1,), (None,)])


def test_empty_table_has_no_groups(spark):
    assert_leading_columns(
        find_near_duplicates(make_documents_df(spark, [])), {}, COLUMNS
    )
