"""Tests that run every predefined query on empty tables, all-null tables and tables of mixed edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, random_words
from wakeline.llm import queries

TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int32(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int32(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

PASSAGE = " ".join(random_words(0, 80))
EDGE_CASE_TABLES = {
    "documents": [
        *[(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        *[(doc_id, PASSAGE, "a") for doc_id in (-1, 20, 20, None)],
        (20, "another text under an id that is taken", "b"),
    ],
    "labels": [(None, 1, 1), (0, None, None), (3, 1, 0), (20, 0, 1), (20, 1, 0)],
    "benchmark": [(None, PASSAGE), (1, None), (1, "")],
    "embeddings": [
        (0, [1.0]),
        (0, [1.0]),
        (20, None),
        (40, []),
        (None, [1.0]),
        (1, [None, float("nan")]),
    ],
}

PER_DOCUMENT_QUERIES = [
    queries.source_mix,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.secret_report,
    queries.pseudonymised_documents,
    queries.contamination_report,
    queries.quality_scores,
    queries.repeated_passage_report,
    queries.license_report,
]


@pytest.mark.parametrize(
    ("tables", "neighbours"),
    [
        pytest.param(dict.fromkeys(TABLE_SCHEMAS, []), 0, id="empty"),
        pytest.param(dict.fromkeys(TABLE_SCHEMAS, [(), ()]), 0, id="nulls"),
        pytest.param(EDGE_CASE_TABLES, 2, id="mixed"),
    ],
)
def test_each_query_returns_one_row_per_input_row(spark, tmp_path, tables, neighbours):
    for name, columns in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
            for row in tables[name]
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    for query in PER_DOCUMENT_QUERIES:
        assert len(query(spark, str(tmp_path)).collect()) == len(
            tables["documents"]
        ), query.__name__
    assert len(queries.nearest_embeddings(spark, str(tmp_path)).collect()) == neighbours
