"""Tests for secret scanning and redaction. All credentials are synthetic."""

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_leading_columns,
    collect_by_id,
    make_documents_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import queries
from wakeline.llm.secrets import OwnershipConfig, redact_secrets, scan_secrets

HEX_SECRET = "9f3c07b1e5d2486a0c7e41b8"
AWS_ACCESS_KEY = "AKIA" + "Q7MADE2UP4FORTST"
OPAQUE_TOKEN = "mAde7Up3fOr9thE2teSt5onLy"


def high_confidence_spans(row: dict) -> list[tuple]:
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
        if finding["certain"]
    ]


def test_secret_report_matches_reference(spark, folder, texts):
    def build_expected_row(text):
        spans = brute_force.find_secret_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, brute_force.sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )

    result_df = queries.secret_report(spark, folder)
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    assert_leading_columns(
        result_df,
        {doc_id: build_expected_row(text) for doc_id, text in texts.items()},
        schema,
    )
    assert result_df.dtypes[5] == ("spans", "string")


def test_offsets_count_code_points_and_rejected_matches_consume_text(spark):
    cases = [
        f'\U0001f600 é TOKEN" : "{HEX_SECRET}" {AWS_ACCESS_KEY}x{AWS_ACCESS_KEY[:-1]} {HEX_SECRET[:-1]}',
        "token=token: abcdefg api_key=12345 ApiKey=123456 ſecret=abcdefg",
        "word " * 100_000 + f"{HEX_SECRET} " * 5000,
        "password=" + "aB3" * 500_000,
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(
        scan_secrets(make_documents_df(spark, dict(enumerate(cases))))
    )
    assert [
        high_confidence_spans(rows_by_id[doc_id]) for doc_id in range(len(cases))
    ] == [brute_force.find_secret_spans(text) for text in cases]


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [
        (doc_id, f"{AWS_ACCESS_KEY} {OPAQUE_TOKEN}", f"owner{doc_id % 3}")
        for doc_id in range(600)
    ]
    rows += [
        (doc_id, f"{HEX_SECRET} {OPAQUE_TOKEN[::-1]}", None)
        for doc_id in range(600, 620)
    ] + [(620, "password=changeme", "one")]
    scanned_by_id = collect_by_id(scan_secrets(make_documents_df(spark, rows)))

    def get_verdicts(doc_id):
        return [
            (f["kind"], f["verdict"], f["n_owners"], f["n_repositories"])
            for f in scanned_by_id[doc_id]["findings"]
        ]

    assert get_verdicts(0) == [("access", "example", 3, 600)]
    assert get_verdicts(600) == [("hex", "live", 1, 20), ("opaque", "live", 1, 20)]
    assert get_verdicts(620) == [("assign", "placeholder", 1, 1)]
    redacted_by_id = collect_by_id(redact_secrets(make_documents_df(spark, rows)))
    assert (redacted_by_id[0]["text"], redacted_by_id[600]["text"]) == (
        rows[0][1],
        "<SECRET> <SECRET>",
    )


def test_redaction_merges_overlapping_findings_and_handles_edge_case_rows(spark):
    secret_text = f"é\U0001f600 token={HEX_SECRET}, then https://me:s3cr3tPw9@host and {AWS_ACCESS_KEY}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, secret_text),
        (None, "clean"),
        (9, secret_text),
        (9, secret_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    redacted_df = redact_secrets(docs_df, OwnershipConfig(owner="owner"), mask="#")
    assert redacted_df.columns == docs_df.columns
    expected = [
        (
            doc_id,
            "é\U0001f600 #, then https#host and #" if text == secret_text else text,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    assert scan_secrets(docs_df).filter("size(findings) = 4").count() == 3


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(make_documents_df(spark, [])).count()
        == redact_secrets(make_documents_df(spark, [])).count()
        == 0
    )
