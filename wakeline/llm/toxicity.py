"""Score toxicity by comparing a text's likelihood under toxic and non-toxic Kneser-Ney language models.

Per-word log-likelihoods are compared over the whole text and over its most toxic passage, so a long text does not
dilute a few insults. A logistic regression fitted on held-out texts converts the two differences into a
probability. The same held-out set selects the evidence threshold for treating an n-gram as class-specific.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wakeline.llm.arrays import combine_hashes, counts_to_offsets, sigmoid, segment_sums
from wakeline.llm.frames import Arrays, map_text, broadcast_by_value, select_texts
from wakeline.llm.id_sets import join_labels, not_among
from wakeline.llm.kneser_ney import (
    BASE_EVIDENCE_FACTOR,
    NATS_PER_UNIT,
    Counts,
    build_ngram_counts,
    split_words,
)
from wakeline.llm.labels import seeded_sample, clean_labels
from wakeline.llm.rare_expressions import join_rare_occurrences, read_occurrences
from wakeline.llm.words import ALPHANUMERIC, Words
from wakeline.runtime import checkpoint

PASSAGE_WORDS = 32

# An n-gram keeps its class-specific counts if its G statistic reaches factor * log(number of n-grams).
# Calibration selects the factor from this grid; ties go to the earliest entry.
EVIDENCE_FACTOR_GRID = (BASE_EVIDENCE_FACTOR, 2, 3, 5, 10, 30, 150)

# Under the prior, a passage must be e^4 times more likely under the toxic model to push the score past 0.5.
_PRIOR_WEIGHTS = np.array([-4.0, 1.0, PASSAGE_WORDS])
_PRIOR_PRECISION = np.array([0.1, 0.1, 1 / PASSAGE_WORDS**2])


def _compare_log_likelihoods(
    words: Words, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's non-toxic and toxic per-word log-likelihoods and their maximum difference in a passage."""
    counts = words.counts()
    ordinary_ll, toxic_ll = (
        segment_sums(column, words.offsets) / np.maximum(counts, 1)
        for column in log_probs.T
    )
    cumulative_diffs = counts_to_offsets(log_probs[:, 1] - log_probs[:, 0])
    passage_diffs = (
        cumulative_diffs[
            np.arange(len(words)) + np.minimum(words.remaining(), PASSAGE_WORDS)
        ]
        - cumulative_diffs[:-1]
    )
    max_passage_diff = np.zeros(len(counts))
    max_passage_diff[counts > 0] = (
        np.maximum.reduceat(passage_diffs, words.offsets[:-1][counts > 0])
        / PASSAGE_WORDS
    )
    return (
        ordinary_ll * NATS_PER_UNIT,
        toxic_ll * NATS_PER_UNIT,
        max_passage_diff * NATS_PER_UNIT,
    )


def _build_features(
    ordinary_ll: np.ndarray, toxic_ll: np.ndarray, max_passage_diff: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(max_passage_diff)), toxic_ll - ordinary_ll, max_passage_diff]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit by Newton's method with step halving, regularized toward the prior. Return the loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _PRIOR_PRECISION @ (weights - _PRIOR_WEIGHTS) ** 2 / 2
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    weights = _PRIOR_WEIGHTS
    for _ in range(25):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _PRIOR_PRECISION * (
            weights - _PRIOR_WEIGHTS
        )
        step = np.linalg.solve(
            (features.T * scores * (1 - scores)) @ features + np.diag(_PRIOR_PRECISION),
            gradient,
        )
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return loss(weights), weights


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast counts and language models, rare n-grams, regression weights and the selected evidence threshold."""

    tables: Broadcast
    rare: DataFrame
    weights: np.ndarray
    least_evidence: float

    def judge(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``docs``, possibly with an added helper column, and a prediction column for that DataFrame.

        The prediction is a struct of ``score``, both per-word log-likelihoods, and their maximum passage difference.
        """
        tables, weights = self.tables, self.weights

        def score_batch(texts: pa.Array, occurrences: pa.Array) -> Arrays:
            counts, models = tables.value
            words, symbols = split_words(texts)
            log_probs = models.log_probabilities(
                *counts.look_up(words, symbols), read_occurrences(occurrences, words)
            )
            ordinary_ll, toxic_ll, max_passage_diff = _compare_log_likelihoods(
                words, log_probs
            )
            return {
                "score": sigmoid(
                    (
                        _build_features(ordinary_ll, toxic_ll, max_passage_diff)
                        * weights
                    ).sum(axis=1)
                ),
                "toxic_log_likelihood": toxic_ll,
                "ordinary_log_likelihood": ordinary_ll,
                "passage_difference": max_passage_diff,
            }

        schema = "score double, toxic_log_likelihood double, ordinary_log_likelihood double, passage_difference double"
        joined, rare_occurrences = join_rare_occurrences(docs, self.rare)
        return joined, map_text("text", score_batch, schema, rare_occurrences)


def _fingerprint_texts(texts: pa.Array) -> Arrays:
    """Return each text's word count and ``family``, a MinHash fingerprint that near-duplicates usually share."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    doc_indices = words.owners()
    bigram_hashes = combine_hashes(
        hashes, np.where(words.remaining() > 1, np.roll(hashes, -1), 0)
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for seed in range(3):
        min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, doc_indices, combine_hashes(bigram_hashes, seed))
        fingerprints = combine_hashes(fingerprints, min_hashes)
    return {"family": fingerprints.view(np.int64), "n_words": words.counts()}


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one id per fingerprint and label, so heavily duplicated texts do not bias their class's counts."""
    fingerprinted = labelled.withColumn(
        "text", map_text("text", _fingerprint_texts, "family bigint, n_words bigint")
    )
    deduplicated = fingerprinted.groupBy("text.family", "label").agg(
        F.min(struct("doc_id", "text.n_words")).alias("first")
    )
    return checkpoint(deduplicated.select("first.*", "label"))


def _calibrate(
    examples: DataFrame, counts: Counts, rare_ngrams: DataFrame
) -> tuple[float, np.ndarray]:
    """Return the evidence threshold with the lowest logistic loss on ``examples``, and its fitted weights."""
    thresholds = [factor * np.log(len(counts.grams)) for factor in EVIDENCE_FACTOR_GRID]
    tables = broadcast_by_value(
        examples.sparkSession,
        (counts, [counts.smooth(threshold) for threshold in thresholds]),
    )

    def extract_features(texts: pa.Array, occurrences: pa.Array) -> Arrays:
        words, symbols = split_words(texts)
        entries = *tables.value[0].look_up(words, symbols), read_occurrences(
            occurrences, words
        )
        features = [
            _build_features(
                *_compare_log_likelihoods(words, models.log_probabilities(*entries))
            )
            for models in tables.value[1]
        ]
        return {"features": list(np.hstack(features))}

    examples, rare_occurrences = join_rare_occurrences(examples, rare_ngrams)
    features = map_text(
        "text", extract_features, "features array<double>", rare_occurrences
    )["features"].alias("features")
    table = (
        examples.select("doc_id", "label", features)
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    tables.destroy()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(thresholds), 3)
    )
    fits = [
        _fit_logistic_regression(feature_matrix, table["label"].to_numpy())
        for feature_matrix in features.swapaxes(0, 1)
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return thresholds[best_index], fits[best_index][1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_grams: int = 500_000,
    max_calibration_rows: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks 0 (non-toxic) or 1 (toxic); other labels are ignored.

    After near-duplicate removal, 20% of them (at most ``max_calibration_rows``) are held out for calibration and the
    rest supply the n-gram counts. ``max_grams`` bounds the broadcast model: n-grams rarer than one in ``max_grams``
    words across both classes are looked up with a join instead. With no labels, every text scores near 0.
    """
    labelled = checkpoint(
        join_labels(select_texts(docs), clean_labels(labels, label_column))
    )
    texts = labelled.drop("label")
    examples = _deduplicate_examples(labelled)
    n_examples = examples.count()
    calibration_set = checkpoint(
        seeded_sample(
            examples, n_examples, min(n_examples // 5, max_calibration_rows), seed
        )
    )
    training_set = not_among(examples, calibration_set)

    class_sizes = np.zeros((2, 2), np.int64)
    for label, *size in (
        training_set.groupBy("label").agg(count("*"), F.sum("n_words")).collect()
    ):
        class_sizes[:, label] = size
    counts, rare_ngrams = build_ngram_counts(
        join_labels(texts, training_set), *class_sizes.tolist(), max_grams
    )
    min_evidence, weights = _calibrate(
        join_labels(texts, calibration_set), counts, rare_ngrams
    )
    tables = broadcast_by_value(
        docs.sparkSession, (counts, counts.smooth(min_evidence))
    )
    return ToxicityModel(
        tables,
        rare_ngrams.filter(col("evidence") >= float(min_evidence)),
        weights,
        min_evidence,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the ``ToxicityModel.judge`` fields for every row, including rows with a null id.

    A text with no words gets log-likelihoods of 0 and the baseline score of a text with no evidence for either class.
    """
    joined, prediction = model.judge(select_texts(docs))
    return joined.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    joined, prediction = model.judge(docs)
    return joined.filter(prediction["score"] < threshold).drop(
        *joined.columns[len(docs.columns) :]
    )
