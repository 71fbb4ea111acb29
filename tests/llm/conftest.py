"""Fixtures that load the corpus tables as Python rows."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def table(folder):
    """Read a whole table by name."""
    return lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def texts(table) -> dict:
    """Map each document ID to its text."""
    return {row["doc_id"]: row["text"] for row in table("documents")}
