"""Shared fixtures. ``TEST_DATA_DIR`` is the dataset root directory; ``TEST_TABLES`` optionally selects a dataset."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.plain.tables import ReferenceTables
from wakeline.files import Files
from wakeline.runtime import build_session
from wakeline.schemas import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC, since results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's slower, optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wakeline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash(monkeypatch):
    """Run an action and fail its n-th file rename to simulate a process crash."""

    def run(action, at_move):
        original_move = Files.move
        call_counter = iter(range(1, 1000))

        def failing_move(*args):
            if next(call_counter) == at_move:
                raise OSError("crash")
            original_move(*args)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
            patch.setattr(Files, "move", failing_move)
            action()

    return run


@pytest.fixture(scope="session")
def table_sets() -> Path:
    """Return the dataset root directory. If it is not set, only tests that build their own data run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(table_sets) -> str:
    return str(table_sets / os.environ.get("TEST_TABLES", "sf0.01"))


@pytest.fixture(scope="session")
def plain(folder) -> ReferenceTables:
    """Provide the tables as Python lists, along with reference results computed in pure Python."""
    return ReferenceTables(folder)


@pytest.fixture(scope="session")
def sql(folder):
    """Run DuckDB SQL over the tables."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).to_arrow_table().to_pylist()
