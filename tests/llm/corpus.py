"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df, rows_of

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int", "quality": "int"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "Ünï \U0001f600 çode stays",
    "y" * 5000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "facts",
    "score",
    "size",
    "count",
    "copies",
    "matches",
    "findings",
    "new",
    "label",
    "a.b",
    "owner",
]


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_documents_df(spark, texts: dict | list, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from an {id: text} dict, or from (id, text) and (id, text, source) tuples."""
    rows = [
        dict(zip(DOCUMENT_SCHEMA, row))
        for row in (texts.items() if isinstance(texts, dict) else texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def collect_by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in rows_of(df)}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(
        (tuple(row[name] for name in columns) for row in rows_of(df)), key=repr
    )


def assert_leading_columns(df: DataFrame, expected: dict, schema_ddl: str) -> None:
    """Assert that ``df`` starts with the given ``name type`` columns and has exactly the expected row for each ID."""
    expected_dtypes = [tuple(column.split()) for column in schema_ddl.split(", ")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    rows = rows_of(df)
    assert len(rows) == len(expected)
    assert {
        row["doc_id"]: tuple(row[name] for name, _ in expected_dtypes[1:])
        for row in rows
    } == expected
