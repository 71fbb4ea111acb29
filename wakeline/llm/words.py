"""Tokenize a batch of texts and hash the words, working directly on UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import combine_hashes, mix64, counts_to_offsets, expand_ranges

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_LETTER_OR_DIGIT = r"[0-9A-Za-z\x80-\xFF]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_class_table(*patterns: str) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next((n for n, pattern in indexed_patterns if re.match(pattern, chr(byte))), 0)
        for byte in range(256)
    )


# Tokenization modes. A word is a maximal run of bytes with the same nonzero class.
WHITESPACE_DELIMITED = _build_byte_class_table(NON_WHITESPACE)
ALPHANUMERIC = _build_byte_class_table(_LETTER_OR_DIGIT)
WITH_PUNCTUATION = _build_byte_class_table(_LETTER_OR_DIGIT, NON_WHITESPACE, r"\n")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored in one contiguous buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans the words from ``offsets[t]`` to ``offsets[t + 1]``
    and the bytes from ``text_offsets[t]`` to ``text_offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes, lower: bool = False) -> "Words":
        """Tokenize texts, treating nulls as empty. ``lower`` lowercases ASCII letters only."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, bounds, content = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
        data = content[bounds[0] : bounds[-1]].to_pybytes()
        bounds = bounds - bounds[0]

        byte_classes = np.frombuffer(
            b"\0" + data.translate(class_table) + b"\0", np.uint8
        )
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary & (byte_classes[1:] > 0))
        ends = np.flatnonzero(is_boundary & (byte_classes[:-1] > 0))
        return cls(
            data.lower() if lower else data,
            starts,
            ends,
            np.searchsorted(starts, bounds),
            bounds,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self))

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        chunks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths + (seed << 32),
        )

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices, chunk_indices = expand_ranges(
            np.ones(len(long_words), np.int64), n_tail_chunks
        )
        chunk_starts = self.starts[long_words][word_indices] + 8 * chunk_indices
        tail_chunks = (
            chunks[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(self.ends[long_words][word_indices] - chunk_starts, 8)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            combine_hashes(mix64(tail_chunks), ~(chunk_indices + (seed << 32))),
            counts_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes
