"""Tests for substring deduplication against a brute-force reference that enumerates all windows."""

import random

import numpy as np
import pytest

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
from wakeline.llm import queries
from wakeline.llm.arrays import mix64, flag_run_starts
from wakeline.llm.recompression import compute_window_anchors
from wakeline.llm.substrings import remove_repeated_passages


def assert_substrings_deduplicated(spark, texts: dict, window: int) -> None:
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window)
    )
    for doc_id, expected_words in brute_force.deduplicate_substrings(
        texts, window
    ).items():
        assert (
            brute_force.split_on_whitespace(rows_by_id[doc_id]["text"])
            == expected_words
        )
        assert rows_by_id[doc_id]["n_words"] - rows_by_id[doc_id]["n_removed"] == len(
            expected_words
        )


def test_repeated_passage_report_matches_reference(spark, folder, texts):
    word_counts = {
        doc_id: len(brute_force.split_on_whitespace(text))
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in brute_force.deduplicate_substrings(
            texts, 50
        ).items()
    }
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert_leading_columns(
        queries.repeated_passage_report(spark, folder), expected, schema
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 10, 1000])
@pytest.mark.parametrize("window", [1, 7, 32, 50])
def test_equal_windows_have_equal_anchors_in_any_context(vocabulary, window):
    rng = np.random.default_rng(vocabulary)
    passages = [
        np.tile(rng.integers(vocabulary, size=period), 120 // period)
        for period in (120, 120, 2, 3, 8)
    ]
    excerpts = [
        passages[rng.integers(5)][rng.integers(60) : 60 + rng.integers(60)]
        for _ in range(300)
    ]
    words = np.concatenate(excerpts)
    anchor_by_ngram = {}
    for ngram, anchor in zip(
        brute_force.windows(words.tolist(), window),
        compute_window_anchors(mix64(words), window),
    ):
        assert anchor_by_ngram.setdefault(ngram, anchor) == anchor


def test_anchors_are_sparse_and_rarely_collide():
    anchors = compute_window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 100_000)), 50
    )[:-49]
    run_anchors = anchors[flag_run_starts(anchors)]
    assert len(run_anchors) < len(anchors) / 15
    assert len(set(run_anchors)) > 0.99 * len(run_anchors)


@pytest.mark.parametrize("window", [3, 50])
def test_deduplicates_overlapping_periodic_and_frequent_passages(spark, window):
    rng = random.Random(0)
    passages = [
        random_words(0, 130),
        random_words(1, 130, vocabulary=2),
        ["la"] * 130,
        ["a", "b"] * 65,
    ]

    def make_text(seed):
        excerpts = [
            rng.choice(passages)[rng.randrange(60) : rng.randrange(60, 130)]
            for _ in range(2)
        ]
        return " ".join(
            excerpts[0] + random_words(seed, rng.randrange(4)) + excerpts[1]
        )

    assert_substrings_deduplicated(
        spark, {seed - 100: make_text(seed) for seed in range(400)}, window
    )


def test_default_window_is_fifty_words_and_first_document_keeps_internal_repeats(spark):
    passage = " ".join(random_words(0, 50))
    texts = {
        1: f"{passage} and {passage}",
        2: f"Before\n{passage}\t after",
        3: passage.partition(" ")[2] + " end",
    }
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts | {4: passage.upper()}))
    )
    assert [rows_by_id[doc_id]["n_removed"] for doc_id in (1, 2, 3, 4)] == [0, 50, 0, 0]
    assert (rows_by_id[2]["text"], rows_by_id[2]["removed"]) == (
        "Before\n\t after",
        [{"start": 1, "end": 51}],
    )
    assert rows_by_id[1]["text"] == texts[1]


def test_texts_are_shuffled_once(spark, folder, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = remove_repeated_passages(queries.read_corpus_table(spark, folder))
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


def test_deduplicates_very_long_texts(spark):
    words = random_words(0, 200_000)
    assert_substrings_deduplicated(
        spark,
        {
            1: " ".join(words[-80:]),
            2: " ".join(words),
            3: " ".join(["new", *words[1000:]]),
        },
        50,
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 10))
    passage = "one two three four"
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*edge_case_rows, (None, passage), *[(1, passage), (2, passage)] * 2]
        )
    )
    expected = [*edge_case_rows, (None, passage), *[(1, passage), (2, "")] * 2]
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, window=4), "doc_id", "text"
    ) == sorted(expected, key=repr)


def test_duplicate_id_with_different_texts_does_not_affect_other_documents(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "z"), (3, "p q r s")]
    assert (
        collect_by_id(
            remove_repeated_passages(make_documents_df(spark, rows, 1), window=2)
        )[3]["text"]
        == "p q r s"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
