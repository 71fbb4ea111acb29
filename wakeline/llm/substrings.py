"""Remove long passages that duplicate an earlier document, using recompression symbols to find candidates.

1. Anchor each word window on one of its interior symbols. Consecutive windows share an anchor, so only about one
   row per twenty words is shuffled.
2. Skip windows whose anchor occurs in only one document. The remaining windows are duplicate candidates.
3. Verify candidates with 96-bit fingerprints of all their words. Windows are deduplicated to their first occurrence
   before and after the shuffle, so a passage costs one row per task regardless of how many copies it has.
4. Keep the candidate windows that first occur in a document, and remove the words of its other candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr, struct

from wakeline.llm.arrays import (
    combine_hashes,
    range_mask,
    to_list_array,
    counts_to_offsets,
    flag_run_starts,
    segment_sums,
)
from wakeline.llm.frames import Arrays, map_pieces, select_texts
from wakeline.llm.recompression import compute_window_anchors
from wakeline.llm.words import WHITESPACE_DELIMITED, Words
from wakeline.runtime import checkpoint

_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def _extract_anchor_runs(piece: pa.RecordBatch, window: int) -> Arrays:
    """Return one row per run of windows sharing an anchor; ``stretch`` packs the run's start and length."""
    words = Words.of(piece["text"], WHITESPACE_DELIMITED)
    positions = np.flatnonzero(words.remaining() >= window)
    anchors = compute_window_anchors(words.hashes(), window)[positions]
    doc_indices = words.owners()[positions]
    run_starts = np.flatnonzero(flag_run_starts(doc_indices, anchors))
    packed_runs = (
        positions[run_starts] - words.offsets[doc_indices[run_starts]]
    ) << 32 | np.diff(run_starts, append=len(positions))
    return {
        "anchor": anchors[run_starts],
        "doc_id": piece["doc_id"].take(doc_indices[run_starts]),
        "stretch": packed_runs,
    }


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's window runs (``stretches``) whose anchor also occurs in another document."""
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    schema = "anchor bigint, doc_id bigint, stretch bigint"
    anchor_runs = checkpoint(
        map_pieces(texts_with_id, partial(_extract_anchor_runs, window=window), schema)
    )
    doc_id_ranges = anchor_runs.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    # Checkpointing both sides lets adaptive execution split the skewed partition of a frequent anchor.
    candidates = anchor_runs.join(
        checkpoint(doc_id_ranges.filter("first < last").select("anchor")),
        "anchor",
        "left_semi",
    )
    return candidates.groupBy("doc_id").agg(collect_set("stretch").alias("stretches"))


def _window_hashes(
    hashes: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Hash the windows at ``positions``, doubling the hashed width until two overlapping spans cover a window."""
    width = 1
    while 2 * width < window:
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width = 2 * width
    return combine_hashes(hashes[positions], hashes[positions + window - width])


def _candidate_windows(
    piece: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of a batch's candidate windows and the 64-bit and 32-bit parts of their fingerprints."""
    packed_runs = piece["stretches"].flatten().to_numpy()
    doc_indices = piece["stretches"].value_parent_indices().to_numpy()
    starts = np.minimum(
        words.offsets[doc_indices] + (packed_runs >> 32), words.offsets[doc_indices + 1]
    )
    ends = np.minimum(
        starts + (packed_runs & 0xFFFFFFFF), words.offsets[doc_indices + 1]
    )
    positions = np.flatnonzero(
        range_mask(starts, ends, len(words)) & (words.remaining() >= window)
    )
    in_window = range_mask(positions, positions + window, len(words))
    hash64, hash32 = (
        _window_hashes(
            words.hashes(seed)[in_window],
            counts_to_offsets(in_window)[positions],
            window,
        )
        for seed in range(2)
    )
    return positions, hash64.view(np.int64), hash32.astype(np.int32)


def _fingerprint(piece: pa.RecordBatch, window: int) -> Arrays:
    """Return each candidate window's first occurrence in a batch, so no document emits it twice, even on retry."""
    piece = piece.filter(piece["stretches"].is_valid()).sort_by("doc_id")
    words = Words.of(piece["text"], WHITESPACE_DELIMITED)
    positions, hash64, hash32 = _candidate_windows(piece, words, window)
    order = np.lexsort((hash32, hash64))
    first_indices = np.sort(order[flag_run_starts(hash64[order], hash32[order])])
    doc_indices = words.owners()[positions[first_indices]]
    starts = positions[first_indices] - words.offsets[doc_indices]
    return {
        "long": hash64[first_indices],
        "short": hash32[first_indices],
        "doc_id": piece["doc_id"].take(doc_indices),
        "start": starts,
    }


def _find_first_occurrences(with_candidates: DataFrame, window: int) -> DataFrame:
    """Return ``firsts`` per document: 64-word bitmaps marking a start of each candidate window first seen there."""
    schema = "long bigint, short int, doc_id bigint, start int"
    by_fingerprint = map_pieces(
        with_candidates, partial(_fingerprint, window=window), schema
    ).groupBy("long", "short")
    first_occurrences = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), expr("min_by(start, doc_id) AS start")
    )
    bitmaps = first_occurrences.groupBy("doc_id", expr("start div 64 AS block")).agg(
        expr("bit_or(1L << start % 64) AS bits")
    )
    return bitmaps.groupBy("doc_id").agg(
        collect_list(struct("block", "bits")).alias("firsts")
    )


def _flag_repeated_words(
    piece: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Flag the words of candidate windows whose first occurrence is not in the same document."""
    bitmaps = piece["firsts"].flatten()
    doc_indices = piece["firsts"].value_parent_indices().to_numpy()
    bits = np.unpackbits(
        bitmaps.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    bitmap_indices, bit_offsets = np.divmod(np.flatnonzero(bits), 64)
    first_positions = (
        words.offsets[doc_indices[bitmap_indices]]
        + 64 * bitmaps.field("block").to_numpy()[bitmap_indices]
        + bit_offsets
    )
    is_first = np.zeros(len(words), bool)
    is_first[
        first_positions[
            first_positions < words.offsets[doc_indices[bitmap_indices] + 1]
        ]
    ] = True

    positions, hash64, hash32 = _candidate_windows(piece, words, window)
    _, group_ids = np.unique(
        combine_hashes(
            combine_hashes(hash64.view(np.uint64), hash32), words.owners()[positions]
        ),
        return_inverse=True,
    )
    duplicate_starts = positions[
        np.bincount(group_ids, is_first[positions])[group_ids] == 0
    ]
    return range_mask(duplicate_starts, duplicate_starts + window, len(words))


def _remove_repeated_words(piece: pa.RecordBatch, window: int) -> Arrays:
    words = Words.of(piece["text"], WHITESPACE_DELIMITED)
    is_removed = _flag_repeated_words(piece, words, window)
    doc_indices = words.owners()
    bounds = np.flatnonzero(np.append(flag_run_starts(doc_indices, is_removed), True))
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    doc_indices = doc_indices[starts]
    byte_starts = words.starts[starts]
    byte_ends = words.ends[ends - 1]

    retained_bytes = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(words.data)])
    )
    offsets = (
        words.text_offsets
        - counts_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(doc_indices, np.arange(len(piece) + 1))
        ]
    )
    buffers = [
        piece["text"].is_valid().buffers()[1],
        pa.py_buffer(offsets),
        pa.py_buffer(retained_bytes),
    ]
    return {
        "doc_id": piece["doc_id"],
        "text": pa.Array.from_buffers(pa.large_string(), len(piece), buffers),
        "n_words": words.counts(),
        "n_removed": segment_sums(is_removed, words.offsets),
        "removed": to_list_array(
            doc_indices,
            len(piece),
            start=starts - words.offsets[doc_indices],
            end=ends - words.offsets[doc_indices],
        ),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are whitespace-delimited and compared verbatim, and all windows are matched against the original input.
    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` spans (zero-based,
    half-open word ranges) for every row. Whitespace outside the spans is preserved, and a null text stays null.

    Duplicates within the first document containing a passage are kept. Rows with a null id are left unchanged and
    do not cause removals from other rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = select_texts(docs)
    # Verification and removal share this join so that Spark shuffles the texts only once.
    with_candidates = texts.join(_find_candidate_runs(texts, window), "doc_id", "left")
    with_first_occurrences = with_candidates.join(
        _find_first_occurrences(with_candidates, window), "doc_id", "left"
    )
    return map_pieces(
        with_first_occurrences,
        partial(_remove_repeated_words, window=window),
        _RESULT_SCHEMA,
    )
