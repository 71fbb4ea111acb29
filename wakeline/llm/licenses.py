"""Detect license notices and SPDX tags with a single Aho-Corasick automaton, and score their restrictiveness.

The automaton makes one pass over each batch of documents, normalized to lowercase words, so matching ignores case,
punctuation and line breaks. When a tag matches, the rest of its line is parsed as an SPDX expression.
"""

import re
from collections.abc import Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    flatten,
    lit,
    sort_array,
)

from wakeline.llm.arrays import counts_to_offsets
from wakeline.llm.frames import Arrays, map_text, select_texts
from wakeline.llm.license_expressions import (
    UNRECOGNISED,
    LicenseTerms,
    evaluate_expression,
    get_restriction_score,
)
from wakeline.llm.words import ALPHANUMERIC, Words

SPDX_TAG = "spdx license identifier"

# Common license notice phrases, mapped to their labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_FINDINGS_SCHEMA = "findings array<struct<word: bigint, phrase: string, labels: array<string>, restriction: double>>"

# Stop each value at the next tag so that a line with many tags is scanned only once.
_TAG_VALUE = re.compile(rb"[ \t]*:((?:(?!spdx[\W_]+license)[\w \t().:+-])*)")


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton that yields (phrase, word count, terms). Phrases are space-padded to match whole words."""
    automaton = ahocorasick.Automaton()
    phrases = {
        phrase: LicenseTerms(frozenset([label]), get_restriction_score(label))
        for phrase, label in notices.items()
    }
    for phrase, terms in (phrases | {SPDX_TAG: None}).items():
        if (
            words := Words.of(pa.array([phrase]), ALPHANUMERIC, lower=True)
            .spellings()
            .to_pylist()
        ):
            automaton.add_word(
                f" {b' '.join(words).decode('latin-1')} ", (phrase, len(words), terms)
            )
    automaton.make_automaton()
    return automaton


def _parse_tag_terms(data: bytes, pos: int, text_end: int) -> LicenseTerms | None:
    """Parse the value of the SPDX tag whose name ends at ``pos``, or return None if no colon follows."""
    if not (match := _TAG_VALUE.match(data, pos, text_end)):
        return None
    try:
        return evaluate_expression(match[1].decode("ascii"))
    except ValueError:
        return LicenseTerms(frozenset(["malformed-tag"]), UNRECOGNISED)


def _find_licenses(texts: pa.Array, automaton: ahocorasick.Automaton) -> Arrays:
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words.spellings())
    joined_text = (
        pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0]
        .as_py()
        .decode("latin-1")
    )
    space_offsets = counts_to_offsets(words.ends - words.starts + 1)

    findings = [[] for _ in range(len(texts))]
    for match_end, (phrase, n_words, terms) in automaton.iter(f" {joined_text} "):
        end = np.searchsorted(space_offsets, match_end)
        doc_idx = np.searchsorted(words.offsets, end) - 1
        word_idx = end - n_words - words.offsets[doc_idx]
        if word_idx >= 0 and (
            terms := terms
            or _parse_tag_terms(
                words.data, words.ends[end - 1], words.text_offsets[doc_idx + 1]
            )
        ):
            findings[doc_idx].append(
                (word_idx, phrase, sorted(terms.labels), terms.restriction)
            )
    return {
        "n_words": words.counts(),
        "findings": [sorted(doc_findings) for doc_findings in findings],
    }


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, sorted distinct ``labels`` and ``restriction`` for every row.

    Each finding holds its zero-based starting ``word`` index, the matched ``phrase``, its ``labels`` and its
    ``restriction``. All findings are listed in order, including overlapping ones. A document's restriction (0 to 1)
    is the maximum over its findings, or 0 if it has none. Unparseable tags are labeled malformed-tag and scored as
    an unknown license. Rows with a null id are scanned too. No shuffle is required.
    """
    scan_col = map_text(
        "text",
        partial(_find_licenses, automaton=_build_automaton(notices)),
        f"n_words bigint, {_FINDINGS_SCHEMA}",
    )
    scanned = select_texts(docs).select("doc_id", scan_col.alias("scan"))
    return scanned.select(
        "doc_id",
        "scan.*",
        sort_array(array_distinct(flatten("scan.findings.labels"))).alias("labels"),
        coalesce(array_max("scan.findings.restriction"), lit(0.0)).alias("restriction"),
    )
