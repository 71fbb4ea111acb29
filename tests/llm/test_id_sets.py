"""Tests for packed ID sets, checked against Python sets."""

from functools import partial

import pytest

from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df
from wakeline.llm import id_sets
from wakeline.runtime import BROADCAST_LIMIT_BYTES, lookup_table

IDS = [*range(-130, 130), 2**63 - 1, 2**63 - 2, -(2**63), None, 0, 63]
LABELS = {
    doc_id: doc_id % 2 for doc_id in IDS if doc_id is not None and doc_id % 3 != 2
}


@pytest.mark.parametrize("limit_bytes", [BROADCAST_LIMIT_BYTES, 0])
def test_broadcast_and_shuffle_joins_handle_edge_case_ids(
    spark, configure, monkeypatch, limit_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        id_sets, "lookup_table", partial(lookup_table, limit_bytes=limit_bytes)
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [(doc_id, "text") for doc_id in IDS])
    ).selectExpr("*", "1 AS block", "0 AS members")
    rows = [
        {"doc_id": doc_id, "label": label}
        for doc_id, label in [*LABELS.items(), (None, 1), (0, 0), (999, 1)]
    ]
    labels_df = make_df(spark, {"doc_id": "bigint", "label": "int"}, rows)

    expected = sorted(
        ((doc_id, LABELS[doc_id]) for doc_id in IDS if doc_id in LABELS), key=repr
    )
    assert (
        collect_sorted_tuples(id_sets.join_labels(docs, labels_df), "doc_id", "label")
        == expected
    )
    for filter_fn, is_member in [(id_sets.among, True), (id_sets.not_among, False)]:
        filtered_df = filter_fn(docs, labels_df)
        assert filtered_df.columns == docs.columns
        assert collect_sorted_tuples(filtered_df, "doc_id") == sorted(
            ((doc_id,) for doc_id in IDS if (doc_id in LABELS) == is_member), key=repr
        )
