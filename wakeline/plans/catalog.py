"""Run any ready-made query on a folder of tables, and show its result or store it as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import (
    ingest,
    models,
    monitoring,
    parsing,
    records,
    storage,
    vessels,
)
from wakeline.runtime import build_session

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (parsing, records, ingest, storage, monitoring, vessels, models)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in _discover_queries(module).items()
}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]


def format_query_catalog() -> str:
    """Format a listing of all queries grouped by module, each with the first line of its docstring."""
    lines = []
    for module in QUERY_MODULES:
        lines += ["", _get_doc_summary(module)]
        lines += (
            f"  {name:<30} {_get_doc_summary(query)}"
            for name, query in _discover_queries(module).items()
        )
    return "\n".join(lines)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the query named in ``arguments``."""
    parser = argparse.ArgumentParser(
        "wakeline-query",
        description=__doc__,
        epilog=format_query_catalog(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the names below"
    )
    parser.add_argument(
        "tables", help="the folder that holds the input tables, as <table>.parquet"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    args = parser.parse_args(arguments)
    result_df = QUERIES[args.query](
        spark or build_session(f"wakeline-{args.query}"), args.tables
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
