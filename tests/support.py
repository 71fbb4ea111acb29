"""Test helpers for building small DataFrames and comparing results."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.schemas import TABLES, Columns, to_ddl

START_EPOCH_SECOND = 1_767_225_600
VESSEL_MMSI = 211_000_001

FIX_SCHEMA = dict.fromkeys(["mmsi", "second", "seq"], "bigint")
FIX_SCHEMA |= dict.fromkeys(["latitude", "longitude", "sog", "cog"], "double")

_QUERY_COLUMNS_PATH = Path(__file__).with_name("query_columns.txt")
QUERY_COLUMNS = dict(
    line.split(": ") for line in _QUERY_COLUMNS_PATH.read_text().splitlines()
)


def run_checked_query(query, spark, folder: str, **options) -> DataFrame:
    """Run a query and assert that its columns have the declared names, types and order."""
    result_df = query(spark, folder, **options)
    assert ", ".join(map(" ".join, result_df.dtypes)) == QUERY_COLUMNS[query.__name__]
    return result_df


def instant(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch_seconds)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_EPOCH_SECOND`` (midnight UTC)."""
    return instant(START_EPOCH_SECOND) + timedelta(seconds=seconds)


def make_df(spark, columns: Columns | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a named table's schema or the given columns. Missing fields are null."""
    schema = StructType.fromDDL(
        to_ddl(TABLES[columns] if isinstance(columns, str) else columns)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def with_arrival_metadata(rows: list[dict]) -> list[dict]:
    """Add sequential ``seq`` values and ``ingest_ts`` values one second apart, unless a row already has them."""
    return [
        {"seq": seq, "ingest_ts": timestamp_at(seq)} | row
        for seq, row in enumerate(rows, 1)
    ]


def make_square_harbour(harbour_id, latitude, longitude, half=0.01):
    """Build a harbour row with a square outline extending ``half`` degrees from its centre on each side."""
    offsets = [(-half, -half), (-half, half), (half, half), (half, -half)]
    outline = [
        {"latitude": latitude + delta_lat, "longitude": longitude + delta_lon}
        for delta_lat, delta_lon in offsets
    ]
    return {
        "harbour_id": harbour_id,
        "latitude": latitude,
        "longitude": longitude,
        "outline": outline,
    }


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, ordered by ``seq``."""
    return [row[name] for row in sorted(rows_of(df), key=lambda row: row["seq"])]


def _sort_key(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    return "" if isinstance(value, float) or value is None else repr(value)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order. Keys missing from an expected row count as null."""
    columns = df.columns
    sort_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    actual, expected = (
        sorted(
            rows, key=lambda row: [_sort_key(row.get(name)) for name in sort_columns]
        )
        for rows in (rows_of(df), expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (actual_row[name], expected_row.get(name))
            for name in columns
            if not _values_equal(actual_row[name], expected_row.get(name))
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ: {mismatches} in {actual_row}"


def assert_tuples(df: DataFrame, expected: list[tuple]) -> None:
    """Like ``assert_rows``, but each expected row is a tuple of all values in column order."""
    assert_rows(df, [dict(zip(df.columns, row, strict=True)) for row in expected])
