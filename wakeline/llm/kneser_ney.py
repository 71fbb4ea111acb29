"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

Spark counts all unigrams and bigrams in the training texts. Frequent n-grams form a model of bounded size.
Rare but discriminative n-grams stay in a table that grows with the corpus. The remaining probability mass
goes to a back-off distribution shared by both classes. Arrays have one column per class.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from wakeline.llm.arrays import flag_run_starts
from wakeline.llm.frames import PIECE_BYTES, Arrays, map_pieces
from wakeline.llm.words import ALPHANUMERIC, Words
from wakeline.runtime import checkpoint

DISCOUNT = 0.75

# Across N n-grams, the G statistic can reach about this factor times log(N) by chance alone.
BASE_EVIDENCE_FACTOR = 1.3

# Log-probabilities are quantized to multiples of this, so their sums do not depend on how rows are batched.
NATS_PER_UNIT = 2.0**-20

# Reserved token ids; all others are 31-bit hashes. A 64-bit bigram id stores its first word in the upper 32 bits.
START, UNKNOWN = 1, 2
_WORD_MASK = 2**32 - 1
_MIN_OCCURRENCES = 2

_USES = ["uses_0", "uses_1"]
_TEXTS = ["texts_0", "texts_1"]
_PREDECESSOR_COLUMNS = ["predecessors_0", "predecessors_1", "predecessors"]


def split_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize texts and return the lowercased words and their hashed token ids."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    return words, np.maximum(words.hashes() >> np.uint64(33), UNKNOWN + 1).astype(
        np.int64
    )


def _lag_values(values: np.ndarray, words: Words, fill_value: int) -> np.ndarray:
    lagged = np.roll(values, 1)
    lagged[words.offsets[:-1][words.counts() > 0]] = fill_value
    return lagged


def extract_ngrams(words: Words, token_ids: np.ndarray) -> np.ndarray:
    """Return all unigram ids, followed by the id of the bigram ending at each word."""
    return np.concatenate(
        [token_ids, _lag_values(token_ids, words, START) << 32 | token_ids]
    )


def _count_piece(piece: pa.RecordBatch) -> Arrays:
    words, token_ids = split_words(piece["text"])
    grams = extract_ngrams(words, token_ids)
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    doc_indices = np.tile(words.owners(), 2)[order]
    is_first = flag_run_starts(grams)
    bins = 2 * (np.cumsum(is_first) - 1) + piece["label"].to_numpy()[doc_indices]
    freq = np.bincount(bins, minlength=2 * is_first.sum())
    doc_freq = np.bincount(
        bins[is_first | flag_run_starts(doc_indices)], minlength=len(freq)
    )
    return {"gram": grams[is_first]} | dict(
        zip(_USES + _TEXTS, [freq[::2], freq[1::2], doc_freq[::2], doc_freq[1::2]])
    )


def _sum_by_ngram(df: DataFrame) -> DataFrame:
    return df.groupBy("gram").agg(
        *[F.sum(name).alias(name) for name in df.columns if name != "gram"]
    )


def _pool_unknown_words(counts: DataFrame, keep: Column) -> DataFrame:
    """Keep the n-grams matching ``keep``, merge all other unigrams into ``UNKNOWN`` and drop all other bigrams."""
    gram = col("gram")
    return _sum_by_ngram(
        counts.where(keep | (gram <= _WORD_MASK)).withColumn(
            "gram", when(keep, gram).otherwise(UNKNOWN)
        )
    )


def _count_ngrams(examples: DataFrame, keep: Column) -> DataFrame:
    """Count the unigrams and bigrams matching ``keep``, merging all other unigrams into ``UNKNOWN``."""
    schema = ", ".join(f"{name} bigint" for name in ["gram", *_USES, *_TEXTS])
    grams = _sum_by_ngram(
        map_pieces(
            examples.select("text", "label"), _count_piece, schema, 2 * PIECE_BYTES
        )
    )
    gram = col("gram")
    freq = [col(name) for name in _USES]

    # Every distinct bigram, however rare, adds one to the continuation count of its second word.
    zero = lit(0).cast("bigint")
    gram_row = [gram, *map(col, _USES + _TEXTS), *[zero] * 3]
    continuation_row = [
        gram.bitwiseAND(_WORD_MASK),
        *[zero] * 4,
        *[least(n, zero + 1) for n in freq],
        zero + 1,
    ]
    gram_row, continuation_row = (
        struct(
            *[
                value.alias(name)
                for name, value in zip(grams.columns + _PREDECESSOR_COLUMNS, values)
            ]
        )
        for values in (gram_row, continuation_row)
    )
    bigram_rows = when(keep, array(gram_row, continuation_row)).otherwise(
        array(continuation_row)
    )
    count_rows = when(gram <= _WORD_MASK, array(gram_row)).otherwise(bigram_rows)
    return _pool_unknown_words(_sum_by_ngram(grams.select(inline(count_rows))), keep)


def _g_statistic(docs_per_class: list[int]) -> Column:
    """Compute the G-test statistic for independence between a document's class and the presence of an n-gram."""
    present = [col(name) for name in _TEXTS]
    absent = [
        greatest(size - doc_freq, lit(0))
        for size, doc_freq in zip(docs_per_class, present)
    ]
    priors = [size / max(sum(docs_per_class), 1) for size in docs_per_class]
    cells = [
        (observed, (row[0] + row[1]) * prior)
        for row in (present, absent)
        for observed, prior in zip(row, priors)
    ]
    return 2 * sum(
        n * log(greatest(n, lit(1)) / greatest(expected, lit(1e-9)))
        for n, expected in cells
    )


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.rint(np.log(probabilities) / NATS_PER_UNIT), np.int32
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


@dataclass(frozen=True)
class RareOccurrences:
    """End positions, G statistics and counts of rare n-grams (bigram frequencies or unigram continuation counts)."""

    places: np.ndarray
    is_pair: np.ndarray
    evidence: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters for smoothing rare n-gram counts the same way as the model's frequent n-grams."""

    least_evidence: float
    telling_words: np.ndarray
    word_scales: np.ndarray
    uniform_counts: np.ndarray
    word_totals: np.ndarray
    pair_scales: np.ndarray
    context_totals: np.ndarray

    def put_in(
        self,
        rare: RareOccurrences,
        contexts: np.ndarray,
        back_offs: np.ndarray,
        log_probs: np.ndarray,
    ) -> None:
        """Update ``log_probs`` in place for rare n-grams, which were initially scored as unknown."""
        significant = rare.evidence >= self.least_evidence
        unigram_mask = significant & ~rare.is_pair
        positions = rare.places[unigram_mask]
        continuations = (
            np.maximum(rare.counts[unigram_mask] * self.word_scales - DISCOUNT, 0)
            + self.uniform_counts
        )
        log_probs[positions] = back_offs[contexts[positions]] + _quantize_log_probs(
            continuations / self.word_totals
        )

        prefixes = contexts[rare.places]
        redundant = self.telling_words[prefixes] | (
            (prefixes > 0) & np.isin(rare.places - 1, positions)
        )
        bigram_mask = significant & rare.is_pair & ~redundant
        positions = rare.places[bigram_mask]
        totals = self.context_totals[prefixes[bigram_mask]]
        freq = np.maximum(rare.counts[bigram_mask] * self.pair_scales - DISCOUNT, 0)
        log_probs[positions] = _quantize_log_probs(
            (freq + totals * np.exp(log_probs[positions] * NATS_PER_UNIT))
            / (freq + totals)
        )


@dataclass(frozen=True)
class LanguageModels:
    """Unigram and bigram log-probabilities and per-word log back-off weights for both classes."""

    words: np.ndarray
    back_offs: np.ndarray
    pairs: np.ndarray
    smoothing: SmoothingParams

    def log_probabilities(
        self,
        contexts: np.ndarray,
        unigrams: np.ndarray,
        bigrams: np.ndarray,
        rare: RareOccurrences | None = None,
    ) -> np.ndarray:
        """Return each word's log-probability given its context, using the indices from ``Counts.look_up``."""
        log_probs = self.back_offs.take(contexts, axis=0) + self.words.take(
            unigrams, axis=0
        )
        known = np.flatnonzero(bigrams >= 0)
        log_probs[known] = self.pairs.take(bigrams[known], axis=0)
        if rare is not None:
            self.smoothing.put_in(rare, contexts, self.back_offs, log_probs)
        return log_probs


@dataclass(frozen=True)
class Counts:
    """N-gram counts sorted by id: ``START``, ``UNKNOWN``, unigrams, then bigrams starting at index ``size``."""

    grams: pd.Index
    size: int
    uses: np.ndarray
    evidence: np.ndarray
    predecessors: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, docs_per_class: list[int]) -> "Counts":
        """Collect a bounded number of n-gram counts to the driver."""
        table = (
            counts.withColumn("evidence", _g_statistic(docs_per_class))
            .toArrow()
            .to_pandas()
            .set_index("gram")
        )
        table = table.reindex(np.union1d(table.index, [START, UNKNOWN]), fill_value=0)
        table.loc[START, _USES] = docs_per_class
        table.loc[[START, UNKNOWN], "evidence"] = 0
        vocab_size = int(np.searchsorted(table.index, _WORD_MASK))
        freq, evidence, predecessors = (
            table[names].to_numpy()
            for names in (_USES, "evidence", _PREDECESSOR_COLUMNS)
        )
        return cls(table.index, vocab_size, freq, evidence, predecessors[:vocab_size])

    def look_up(
        self, words: Words, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's context, unigram and bigram indices. Unknown bigrams get a negative index."""
        unigrams = np.maximum(self.grams.get_indexer(token_ids), 1)
        bigrams = self.grams.get_indexer(
            _lag_values(token_ids, words, START) << 32 | token_ids
        )
        return _lag_values(unigrams, words, 0), unigrams, bigrams - self.size

    def smooth(self, min_evidence: float) -> LanguageModels:
        """Estimate both models, pooling counts across classes for n-grams with a G statistic below ``min_evidence``.

        Other n-grams keep their per-class counts, scaled to the pooled total. Bigrams back off to continuation
        counts, which follow the same pooling rule and in turn back off to a uniform distribution.
        """
        vocab_size = self.size
        bigrams = self.grams.to_numpy()[self.size :]
        prefixes = self.grams.get_indexer(bigrams >> 32)
        suffixes = self.grams.get_indexer(bigrams & _WORD_MASK)
        significant = (self.evidence >= min_evidence)[:, None]

        per_class = self.predecessors[:, :2]
        pooled = self.predecessors[:, 2:] + 1
        word_scales = pooled.sum() / np.maximum(per_class.sum(axis=0), 1)
        continuations = np.where(
            significant[:vocab_size], per_class * word_scales, pooled
        )
        discounts = np.minimum(continuations, DISCOUNT)
        uniform = discounts.mean(axis=0)
        word_totals = continuations.sum(axis=0)
        unigrams = (continuations - discounts + uniform) / word_totals

        words_per_class = self.uses[1:vocab_size].sum(axis=0)
        pooled = self.uses.sum(axis=1, keepdims=True)
        # A bigram that starts with a significant word would double-count that word's evidence.
        use_class_counts = significant[suffixes] | (
            significant[vocab_size:] & ~significant[prefixes]
        )
        pair_scales = words_per_class.sum() / np.maximum(words_per_class, 1)
        freq = np.where(
            use_class_counts, self.uses[vocab_size:] * pair_scales, pooled[vocab_size:]
        )
        discounts = np.minimum(freq, DISCOUNT)
        pruned = np.maximum(
            pooled[:vocab_size]
            - _sum_by_group(prefixes, pooled[vocab_size:], vocab_size),
            1,
        )
        totals = pruned + _sum_by_group(prefixes, freq, vocab_size)
        back_offs = (pruned + _sum_by_group(prefixes, discounts, vocab_size)) / totals
        bigrams = (freq - discounts) / totals[prefixes] + back_offs[
            prefixes
        ] * unigrams[suffixes]
        smoothing = SmoothingParams(
            min_evidence,
            significant[:vocab_size, 0],
            word_scales,
            uniform,
            word_totals,
            pair_scales,
            totals,
        )
        return LanguageModels(
            *map(_quantize_log_probs, (unigrams, back_offs, bigrams)), smoothing
        )


def build_ngram_counts(
    examples: DataFrame,
    docs_per_class: list[int],
    words_per_class: list[int],
    max_grams: int,
) -> tuple[Counts, DataFrame]:
    """Count the n-grams in (``text``, ``label``) rows, given each class's document and word counts.

    The first result holds n-grams whose relative frequency exceeds ``1 / max_grams`` in either class, so at most
    ``4 * max_grams`` rows are collected to the driver regardless of corpus size. The second holds all rarer n-grams
    that differ significantly between classes, with columns ``gram``, ``is_pair``, ``evidence`` and ``counts``.
    """
    gram = col("gram")
    freq = [col(name) for name in _USES]
    evidence = _g_statistic(docs_per_class)
    repeated = freq[0] + freq[1] >= _MIN_OCCURRENCES
    frequent = repeated & (
        (freq[0] > words_per_class[0] / max_grams)
        | (freq[1] > words_per_class[1] / max_grams)
    )
    significant = repeated & (
        evidence >= BASE_EVIDENCE_FACTOR * math.log(2 + sum(words_per_class))
    )
    ngram_counts = checkpoint(_count_ngrams(examples, frequent | significant))

    is_bigram = gram > _WORD_MASK
    counts = when(is_bigram, array(*_USES)).otherwise(array(*_PREDECESSOR_COLUMNS[:2]))
    rare = ngram_counts.where(~frequent & (gram != UNKNOWN))
    rare = rare.select(
        gram,
        is_bigram.alias("is_pair"),
        evidence.alias("evidence"),
        counts.alias("counts"),
    )
    return Counts.of(_pool_unknown_words(ngram_counts, frequent), docs_per_class), rare
