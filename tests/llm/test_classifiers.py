"""Tests for the toxicity and quality classifiers, evaluated on held-out rows. The insults are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of
from wakeline.llm import queries
from wakeline.llm.arrays import sigmoid
from wakeline.llm.kneser_ney import (
    NATS_PER_UNIT,
    build_ngram_counts,
    extract_ngrams,
    split_words,
)
from wakeline.llm.network import fit_temperature, fit_network
from wakeline.llm.quality import fit_quality, learn_word_vectors, score_quality
from wakeline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


@pytest.fixture(scope="module")
def large_folder(table_sets) -> str:
    """Return the path to a dataset with enough labels to measure accuracy."""
    return str(table_sets / "sf0.1")


def labels(spark, rows: list[tuple]):
    return make_df(
        spark,
        LABEL_SCHEMA,
        [
            {"doc_id": doc_id, "toxic": label, "quality": label}
            for doc_id, label in rows
        ],
    )


def make_toxicity_sample(doc_id: int, words: int = 60) -> str:
    """Generate text with a toxic bigram for every fourth ID, and the same two words non-adjacent otherwise."""
    tokens = random_words(doc_id, words, vocabulary=200)
    tokens.insert(
        random.Random(doc_id).randrange(words),
        "soggy turnip" if doc_id % 4 == 0 else "turnip or soggy",
    )
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy_on_corpus(spark, large_folder, query, column, threshold):
    result = query(spark, large_folder)
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    rows_by_id = collect_by_id(result)
    assert (
        len(rows_by_id)
        == pq.read_table(
            f"{large_folder}/documents.parquet", columns=["doc_id"]
        ).num_rows
    )
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    label_rows = pq.read_table(f"{large_folder}/labels.parquet").to_pylist()
    held_out = [row for row in label_rows if rows_by_id[row["doc_id"]]["held_out"]]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]]["predicted"] == label
                    for row in held_out
                    if row[column] == label
                ]
            )
            >= 0.85
        )


def test_language_model_probabilities_sum_to_one_in_every_context(spark):
    rows = [
        (make_toxicity_sample(doc_id), int(doc_id % 4 == 0)) for doc_id in range(200)
    ]
    examples = spark.createDataFrame(rows, "text string, label int")
    counts, _ = build_ngram_counts(
        examples, [150, 50], [150 * 63, 50 * 62], max_grams=5000
    )
    contexts, next_words = np.divmod(np.arange(counts.size**2), counts.size)
    bigrams = counts.grams.get_indexer(
        counts.grams.to_numpy()[contexts] << 32 | counts.grams.to_numpy()[next_words]
    )
    for level in (0.0, 16.0, np.inf):
        log_probs = counts.smooth(level).log_probabilities(
            contexts, next_words, bigrams - counts.size
        )
        probabilities = np.exp(log_probs * NATS_PER_UNIT).reshape(
            counts.size, counts.size, 2
        )
        assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert np.array_equal(
        log_probs[:, 0], log_probs[:, 1]
    ), "Without evidence, both models have only shared counts."


def test_toxicity_uses_word_order_even_at_end_of_long_document(spark):
    docs = make_documents_df(
        spark, {doc_id: make_toxicity_sample(doc_id) for doc_id in range(400)}
    )
    model = fit_toxicity(
        docs, labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)])
    )
    long_text = " ".join(random_words(0, 200_000, vocabulary=200))
    test_df = with_conflicting_columns(
        docs.filter("doc_id >= 300").union(
            make_documents_df(spark, {400: f"{long_text} soggy turnip", 401: long_text})
        )
    )
    filtered_df = drop_toxic(test_df, model)
    assert filtered_df.columns == test_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(300, 402) if doc_id % 4
    ]


def test_detects_toxic_ngrams_too_rare_for_broadcast_model(spark):
    insults = ["nitwort", "dunderpate", "soggy turnip", "limp radish"]

    def make_text(doc_id: int) -> str:
        words = [
            *random_words(doc_id, 60, vocabulary=40),
            "turnip or soggy",
            "radish or limp",
        ]
        random.Random(doc_id).shuffle(words)
        words.insert(doc_id % 59, insults[doc_id // 4 % 4] if doc_id % 4 == 0 else "")
        return " ".join(words)

    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)])
    model = fit_toxicity(
        make_documents_df(spark, {doc_id: make_text(doc_id) for doc_id in range(800)}),
        labels_df,
        max_grams=150,
    )
    toxic_ngrams = {
        extract_ngrams(*split_words(pa.array([insult])))[-1 if " " in insult else 0]
        for insult in insults
    }
    assert toxic_ngrams <= {row["gram"] for row in rows_of(model.rare)} - set(
        model.tables.value[0].grams
    )

    test_rows = [
        (doc_id, make_text(doc_id)) for doc_id in [*range(800, 864), 800, 801]
    ] + [(None, make_text(900)), *enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(make_documents_df(spark, test_rows))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    expected = [
        (doc_id,)
        for doc_id, _ in test_rows
        if doc_id is not None and (doc_id < 800 or doc_id % 4)
    ]
    assert collect_sorted_tuples(filtered_df, "doc_id") == sorted(expected, key=repr)


def test_words_in_similar_contexts_get_similar_vectors(spark):
    texts = [f"the {pet} eats food" for pet in ("cat", "dog")] + [
        "we sail ships at dawn"
    ]
    vectors = learn_word_vectors(make_documents_df(spark, dict(enumerate(texts * 5))))
    cat, dog, ships = vectors.pool(pa.array(["cat", "dog", "ships"]))[:, :-2]
    assert cat @ dog > 0.99 and abs(cat @ ships) < 0.4


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:2000], targets[:2000], hidden_units=16, seed=0)
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_edge_case_scores_are_independent_of_partitioning(spark, fit, score):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(doc_id, make_toxicity_sample(doc_id)) for doc_id in range(8, 40)],
        (8, make_toxicity_sample(8)),
        (None, "no id"),
    ]
    rows.append((40, make_toxicity_sample(40, words=200_000)))
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(30)] + [
        (None, 1),
        (31, None),
        (32, 7),
        (8, 0),
        (99, 1),
    ]

    def fit_and_score(num_partitions):
        docs = with_conflicting_columns(make_documents_df(spark, rows, num_partitions))
        return collect_sorted_tuples(
            score(docs, fit(docs, with_conflicting_columns(labels(spark, label_rows)))),
            "doc_id",
            "score",
        )

    baseline = fit_and_score(1)
    assert len(baseline) == len(rows) and all(0 <= value <= 1 for _, value in baseline)
    assert dict(baseline)[0] == dict(baseline)[1]
    assert dict(baseline) == pytest.approx(dict(fit_and_score(5)), abs=1e-8)


@pytest.mark.parametrize(
    ("fit", "score", "default"), [(*CLASSIFIERS[0], 0.018), (*CLASSIFIERS[1], 0.5)]
)
def test_empty_tables(spark, fit, score, default):
    model = fit(make_documents_df(spark, []), labels(spark, []))
    assert rows_of(score(make_documents_df(spark, []), model)) == []
    assert rows_of(score(make_documents_df(spark, {1: "some text"}), model))[0][
        "score"
    ] == pytest.approx(default, abs=1e-3)
