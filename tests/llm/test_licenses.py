"""Tests for license notice detection, SPDX tags and license expressions."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_leading_columns,
    collect_by_id,
    make_documents_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import license_expressions as terms
from wakeline.llm import queries
from wakeline.llm.licenses import scan_licenses

LICENSE_BY_PHRASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_license_report_matches_brute_force(spark, folder, texts):
    def build_expected_row(text):
        words = brute_force.normalized_words(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_BY_PHRASE.items()
            for start, ngram in enumerate(
                brute_force.windows(words, len(phrase.split()))
            )
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    result = queries.license_report(spark, folder)
    columns = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string"
    assert_leading_columns(
        result,
        {doc_id: build_expected_row(text) for doc_id, text in texts.items()},
        columns,
    )
    assert result.dtypes[6:] == [("labels", "string"), ("score", "double")]
    for base_labels, labels, score in collect_sorted_tuples(
        result, "base_labels", "labels", "score"
    ):
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


@pytest.mark.parametrize(
    ("line", "labels", "restriction"),
    [
        ("mit */", {"mit"}, terms.PERMISSIVE),
        ("gpl-3.0-or-later or mit. and so on", {"gpl-3", "mit"}, terms.PERMISSIVE),
        ("cc0-1.0 or mit and gpl-2.0+", {"cc0-1", "mit", "gpl-2"}, terms.PUBLIC_DOMAIN),
        ("(cc0-1.0 or mit) and gpl-2.0+", {"cc0-1", "mit", "gpl-2"}, terms.COPYLEFT),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            {"mit", "gpl-2"},
            terms.WEAK_COPYLEFT,
        ),
        ("gpl-2.0 with my-own-exception", {"gpl-2"}, terms.COPYLEFT),
        ("mitre-1.1 applies here", {"mitre-1.1"}, terms.UNRECOGNISED),
        pytest.param(
            "(" * 5000 + "mit" + ")" * 5000,
            {"mit"},
            terms.PERMISSIVE,
            id="deep brackets",
        ),
    ],
)
def test_evaluates_license_expressions(line, labels, restriction):
    assert terms.evaluate_expression(line) == terms.LicenseTerms(
        frozenset(labels), restriction
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "mit or",
        "and mit",
        "(mit",
        "mit)",
        "()",
        "mit or or isc",
        "mit with (a or b)",
    ],
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        terms.evaluate_expression(line)


def test_notices_match_whole_words_within_one_document(spark):
    texts = [
        "é UNDER the\nMIT-license; CC BY-NC cc_by_nc",
        "thunder the mit license, under the mit licenses",
    ]
    texts += ["cc by", "nc"]
    rows_by_id = collect_by_id(
        scan_licenses(
            make_documents_df(spark, dict(enumerate(texts)), 1).sortWithinPartitions(
                "doc_id"
            )
        )
    )
    assert [finding["word"] for finding in rows_by_id[0]["findings"]] == [1, 5, 8]
    assert (rows_by_id[0]["labels"], rows_by_id[0]["restriction"]) == (
        ["cc-by-nc", "mit"],
        terms.NON_COMMERCIAL,
    )
    assert [rows_by_id[doc_id]["labels"] for doc_id in (1, 2, 3)] == [[], [], []]


def test_spdx_tag_extends_to_end_of_line_or_document(spark):
    texts = [
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nand zlib",
        "SPDX-License-Identifier: ISC",
        " or mit",
    ]
    texts += [
        "# SPDX-License-Identifier: MIT AND",
        "Add an SPDX license identifier to each file.",
    ]
    rows_by_id = collect_by_id(
        scan_licenses(
            make_documents_df(spark, dict(enumerate(texts)), 1).sortWithinPartitions(
                "doc_id"
            )
        )
    )
    assert [rows_by_id[doc_id]["labels"] for doc_id in range(5)] == [
        ["gpl-2", "mit"],
        ["isc"],
        [],
        ["malformed-tag"],
        [],
    ]
    assert rows_by_id[0]["restriction"] == terms.PERMISSIVE


def test_many_tags_on_one_line(spark):
    result = scan_licenses(
        make_documents_df(spark, {1: "spdx license identifier: mit " * 50_000})
    )
    assert collect_sorted_tuples(
        result.selectExpr("size(findings) AS tags", "labels"), "tags", "labels"
    ) == [(50_000, ["mit"])]


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "w " * 600_000 + "cc by nc"),
        *[(None, "All rights reserved")] * 2,
    ]
    expected = [
        *[(doc_id, 0.0) for doc_id in range(len(EDGE_CASE_TEXTS))],
        (8, terms.NON_COMMERCIAL),
        (None, 1.0),
        (None, 1.0),
    ]
    assert (
        collect_sorted_tuples(
            scan_licenses(with_conflicting_columns(make_documents_df(spark, rows))),
            "doc_id",
            "restriction",
        )
        == expected
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
