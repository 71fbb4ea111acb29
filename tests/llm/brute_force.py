"""Brute-force reference implementations of the corpus operators. ``texts`` maps document IDs to texts."""

import hashlib
import re
from collections import defaultdict


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: list[str], size: int) -> list[tuple]:
    return (
        [tuple(words[start : start + size]) for start in range(len(words) - size + 1)]
        if words
        else []
    )


def compute_mix_targets(
    sizes: dict, weights: dict, share: float = 1.0, max_repeats: int = 3
) -> dict:
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        limits = {source: max_repeats * sizes[source] for source in remaining}
        capped = {
            source: limit
            for source, limit in limits.items()
            if scale * weights[source] > limit
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def near_duplicates(texts: dict, shingle_words: int, percent: int = 80) -> dict:
    """Map each document ID to its distinct shingle count, connected component ID and whether it is kept."""
    tokens = {
        doc_id: split_on_whitespace(lower(text))
        for doc_id, text in sorted(texts.items())
    }
    shingles = {
        doc_id: set(windows(words, min(shingle_words, len(words))))
        for doc_id, words in tokens.items()
    }
    components = {}
    for root_id in shingles:
        stack = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        while stack:
            left = shingles[stack.pop()]
            for doc_id, right in shingles.items():
                if (
                    left
                    and doc_id not in components
                    and 100 * min(len(left), len(right)) >= percent * len(left)
                ):
                    overlap = len(left & right)
                    if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                        components[doc_id] = root_id
                        stack.append(doc_id)
    return {
        doc_id: (
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    }


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_contamination(texts: dict, items: list[dict], window: int) -> dict:
    """Map each document ID to its word count, contaminated word count and sorted matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        words = normalized_words(item["text"])
        for ngram in windows(words, min(window, len(words))):
            item_ids_by_ngram[ngram].add(item["item_id"])
    result = {}
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        words, matched_positions, matched_ids = normalized_words(text), set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return result


def deduplicate_substrings(texts: dict, window: int) -> dict:
    """Map each document ID to the words left after removing every n-gram that occurs in an earlier document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_on_whitespace(text)
        ngrams = windows(words, window)
        removed = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + window)
        }
        result[doc_id] = [word for pos, word in enumerate(words) if pos not in removed]
        seen.update(ngrams)
    return result


def nearest(codes: dict, queries: dict, k: int) -> list[tuple]:
    """Return each query's k nearest neighbours by Hamming distance as (query_id, vec_id, distance, rank) rows."""
    rows = []
    for query_id, query_code in queries.items():
        candidates = {
            vec_id: int(code.hex(), 16)
            for vec_id, code in codes.items()
            if len(code) == len(query_code)
        }
        distances = [
            ((int(query_code.hex(), 16) ^ code).bit_count(), vec_id)
            for vec_id, code in candidates.items()
        ]
        rows += [
            (query_id, vec_id, distance, rank)
            for rank, (distance, vec_id) in enumerate(sorted(distances)[:k], 1)
        ]
    return sorted(rows, key=repr)
