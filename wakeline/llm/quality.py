"""Classify document quality with pooled random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. Its context vector is the sum of its neighbours' index vectors
over the whole corpus, so words used in similar contexts get similar vectors. Document features are pooled from these
vectors. Case is preserved, and runs of punctuation and line breaks count as words, since they signal low-quality text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from wakeline.llm.arrays import combine_hashes, mix64
from wakeline.llm.frames import (
    PIECE_BYTES,
    Arrays,
    map_pieces,
    map_text,
    broadcast_by_value,
    text_slices,
    select_texts,
)
from wakeline.llm.labels import seeded_sample, clean_labels
from wakeline.llm.network import MLPClassifier, fit_network
from wakeline.llm.words import WITH_PUNCTUATION, Words
from wakeline.runtime import checkpoint

# A word has a separate index vector per context offset, each with these non-zero entries at random coordinates.
CONTEXT_OFFSETS = (-2, -1, 1, 2)
_INDEX_ENTRIES = (1, -1, 1, -1)

# Out-of-vocabulary words share one vector per word shape (first byte and length bucket).
_NUM_LENGTH_BUCKETS = 8
_NUM_WORD_SHAPES = 256 * _NUM_LENGTH_BUCKETS

_CHUNK_WORDS = 2048


def _lookup_vector_indices(words: Words, vocabulary: pd.Index) -> np.ndarray:
    """Return each word's row index in the vector table, whose first rows hold the out-of-vocabulary word shapes."""
    vocab_indices = vocabulary.get_indexer(words.hashes().view(np.int64))
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts].astype(np.int64)
    shapes = first_bytes * _NUM_LENGTH_BUCKETS + np.minimum(
        (words.ends - words.starts) // 3, _NUM_LENGTH_BUCKETS - 1
    )
    return np.where(vocab_indices >= 0, _NUM_WORD_SHAPES + vocab_indices, shapes)


@dataclass(frozen=True)
class WordVectors:
    """A vocabulary of frequent word hashes, and a unit vector for each word shape and vocabulary word."""

    vocabulary: pd.Index
    vectors: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The number of features that ``pool`` returns per text."""
        return self.vectors.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, its norm, and the mean cosine similarity of words two positions apart.

        The last two features are high for repetitive text. A text without words gets all zeros.
        """
        words = Words.of(texts, WITH_PUNCTUATION)
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        for sums, indices in zip(
            pooled,
            np.split(
                _lookup_vector_indices(words, self.vocabulary), words.offsets[1:-1]
            ),
        ):
            for start in range(0, len(indices), _CHUNK_WORDS):
                vectors = self.vectors.take(
                    indices[start : start + _CHUNK_WORDS + 2], axis=0
                )
                sums[:-2] += vectors[:_CHUNK_WORDS].sum(axis=0)
                sums[-1] += np.vdot(vectors[:-2], vectors[2:])
        pooled /= np.maximum(words.counts(), 1)[:, None]
        pooled[:, -2] = np.linalg.norm(pooled[:, :-2], axis=1)
        return pooled


def _count_words(piece: pa.RecordBatch) -> Arrays:
    hashes, counts = np.unique(
        Words.of(piece["text"], WITH_PUNCTUATION).hashes().view(np.int64),
        return_counts=True,
    )
    return {"word": hashes, "uses": counts}


def _build_vocabulary(texts: DataFrame, max_words: int) -> pd.Index:
    """Return hashes of words with a relative frequency of at least ``1 / max_words``, which caps the vocabulary size."""
    counts = map_pieces(
        texts, _count_words, "word bigint, uses bigint", 4 * PIECE_BYTES
    )
    counts = checkpoint(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    total = counts.agg(F.sum("uses")).first()[0] or 0
    frequent_words = counts.where(col("uses") >= max(5, total / max_words)).select(
        "word"
    )
    return pd.Index(np.sort(frequent_words.toArrow()["word"].to_numpy()))


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 96, max_words: int = 50_000, seed: int = 0
) -> WordVectors:
    """Learn word vectors by random indexing. Each task emits one integer sum per word, so the result is reproducible.

    ``max_words`` caps the vocabulary: a word with a relative frequency below ``1 / max_words`` uses its shape's vector.
    """
    texts = select_texts(docs).select("text")
    vocabulary = _build_vocabulary(texts, max_words)
    num_vectors = _NUM_WORD_SHAPES + len(vocabulary)

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = combine_hashes(
            mix64(np.arange(len(CONTEXT_OFFSETS) * len(_INDEX_ENTRIES) * num_vectors)),
            seed,
        ) % np.uint64(dimensions)
        index_vectors = draws.astype(np.int32).reshape(
            len(CONTEXT_OFFSETS), len(_INDEX_ENTRIES), num_vectors
        )
        sums = np.zeros((num_vectors, dimensions), np.int64)
        for piece in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in text_slices(batch["text"])
        ):
            words = Words.of(piece, WITH_PUNCTUATION)
            indices = _lookup_vector_indices(words, vocabulary)
            remaining = words.remaining()
            for offset, coordinates in zip(CONTEXT_OFFSETS, index_vectors):
                left = np.flatnonzero(remaining > abs(offset))
                row_starts = indices[left - min(offset, 0)] * dimensions
                neighbours = indices[left + max(offset, 0)]
                for entry, coordinate in zip(_INDEX_ENTRIES, coordinates):
                    np.add.at(sums.ravel(), row_starts + coordinate[neighbours], entry)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "sums": pa.array(list(sums[nonzero_rows]), pa.list_(pa.int64())),
            }
        )

    totals = expr(
        f"array({', '.join(f'sum(sums[{dim}])' for dim in range(dimensions))}) AS sums"
    )
    table = (
        texts.mapInArrow(sum_contexts, "row bigint, sums array<bigint>")
        .groupBy("row")
        .agg(totals)
        .toArrow()
    )
    vectors = np.zeros((num_vectors, dimensions), np.float32)
    vectors[table["row"].to_numpy()] = (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return WordVectors(
        vocabulary,
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1),
    )


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors and the classifier trained on their pooled features."""

    word_vectors: Broadcast
    network: MLPClassifier

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality."""
        word_vectors = self.word_vectors
        network = self.network

        def score_batch(texts: pa.Array) -> Arrays:
            return {
                "score": network.probabilities(word_vectors.value.pool(texts)).round(9)
            }

        return map_text(text, score_batch, "score double")["score"]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    word_vectors: WordVectors | None = None,
    hidden_units: int = 64,
    max_training_rows: int = 50_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on the documents labelled 0 (poor) or 1 (good) in ``labels``; other labels are ignored.

    Unless provided, word vectors are learned from all documents, labelled or not. The network is fitted on a seeded
    sample of at most ``max_training_rows`` labelled documents. If there are no labels, every text scores 0.5.
    """
    texts = select_texts(docs)
    word_vectors = word_vectors or learn_word_vectors(docs, seed=seed)
    vectors_bc = broadcast_by_value(docs.sparkSession, word_vectors)
    labelled = checkpoint(
        clean_labels(labels, label_column).join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
    )
    sample = broadcast(
        seeded_sample(labelled, labelled.count(), max_training_rows, seed)
    )

    pooled = map_text(
        "text",
        lambda piece: {"pooled": list(vectors_bc.value.pool(piece))},
        "pooled array<float>",
    )
    examples = texts.join(sample, "doc_id").select(
        "doc_id", "label", pooled["pooled"].alias("pooled")
    )
    table = examples.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = (
        table["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, word_vectors.pooled_width)
    )
    return QualityModel(
        vectors_bc, fit_network(features, table["label"].to_numpy(), hidden_units, seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row, including null ids. A text without words is scored as the zero vector."""
    return select_texts(docs).select("doc_id", model.score("text").alias("score"))
