"""Tests for resampling sources to target weights."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of
from wakeline.llm import queries
from wakeline.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    solve_subset_sum,
    plan_mix,
)


def weights(spark, weight_by_source: dict):
    rows = [
        {"source": source, "weight": weight}
        for source, weight in weight_by_source.items()
    ]
    return make_df(spark, {"source": "string", "weight": "double"}, rows)


def sum_by_group(rows: list[dict], column: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row["source"]] += row[column]
    return sums


def test_every_corpus_source_meets_its_target(spark, folder, texts):
    result = queries.source_mix(spark, folder)
    assert [dtype for _, dtype in result.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    rows = rows_of(result)
    assert sorted((row["doc_id"], row["size"]) for row in rows) == [
        (doc_id, len(brute_force.split_on_whitespace(text)))
        for doc_id, text in sorted(texts.items())
    ]
    sizes = sum_by_group(rows, "size")
    sampled_sizes = sum_by_group(rows, "taken")
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sorted_sources, itertools.cycle([1, 2, 3])))
    )
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
    assert all(
        abs(sampled_sizes[source] - target) <= max(0.5, target / 100)
        for source, target in targets.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
@settings(deadline=None, database=None)
def test_subset_sum_finds_total_closest_to_budget(count_by_length, budget):
    lengths = np.array(list(count_by_length))
    counts = np.array(list(count_by_length.values()))
    selected_counts = solve_subset_sum(
        lengths, counts, budget, np.arange(len(count_by_length))
    )
    sums = {
        int(lengths @ choice)
        for choice in itertools.product(*[range(count + 1) for count in counts])
    }
    assert selected_counts @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3001)
    counts = np.full(3000, 1_000_000)
    budget = int(lengths @ counts) // 3 + 7
    selected_counts = fit_budget(lengths, counts, budget, seed=1)
    assert selected_counts @ lengths == budget
    assert np.abs(selected_counts - counts / 3).max() < 100


@pytest.mark.parametrize("seed", range(4))
def test_huge_documents_do_not_require_larger_subset_sum_table(seed):
    lengths = np.array([3, 7, 10**10, 10**12])
    counts = np.array([1000, 1000, 3, 1])
    assert (
        fit_budget(lengths, counts, 10**12 + 3 * 10**10 + 500, seed) @ lengths
        == 10**12 + 3 * 10**10 + 500
    )
    assert fit_budget(lengths, counts, 2 * 10**10 + 17, seed).tolist() == [1, 2, 2, 0]
    assert fit_budget(lengths[3:], counts[3:], 6 * 10**11, seed).tolist() == [1]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 1, "b": 10, "c": 200, None: 89}
    docs = make_documents_df(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    assert dict(
        collect_sorted_tuples(
            assign_cyclic_weights(docs, [1, 2, 3]), "source", "weight"
        )
    ) == {"a": 1, "b": 2, "c": 3, None: 1}
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3]))
    assert collect_sorted_tuples(plan, "doc_id", "target", "taken") == [
        (0, 3.0, 3),
        (1, 30.0, 30),
        (2, 200.25, 200),
        (3, 66.75, 89),
    ]


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, "the same four words", "hot") for doc_id in range(2000)]

    def sample_ids(num_partitions, seed):
        plan = plan_mix(
            make_documents_df(spark, rows, num_partitions),
            weights(spark, {"hot": 1}),
            share=0.25,
            seed=seed,
        )
        return collect_sorted_tuples(plan.filter("taken > 0"), "doc_id")

    baseline = sample_ids(1, seed=0)
    assert len(baseline) == 500
    assert baseline == sample_ids(7, seed=0) != sample_ids(1, seed=1)


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "a b", "a"),
        (20, "a b", "a"),
        (None, "no id", "a"),
        (21, "w " * 200_000, "unweighted"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights_df = weights(spark, {"a": 1, "absent": 5, None: None})
    plan = collect_sorted_tuples(plan_mix(docs, weights_df), "doc_id", "copies")
    expected = [(doc_id, 0) for doc_id in (0, 1, 2, 21)] + [
        (doc_id, 3) for doc_id in (3, 4, 5, 6, 20, 20, None)
    ]
    assert plan == sorted(expected, key=repr)
    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.columns == [*docs.columns, "copy_number"]
    passthrough_values = ("mine",) * len(CONFLICTING_COLUMNS)
    assert collect_sorted_tuples(mixed_df, "doc_id", *CONFLICTING_COLUMNS) == [
        (doc_id, *passthrough_values) for doc_id, copies in plan for _ in range(copies)
    ]


def test_empty_table_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3])).count() == 0
