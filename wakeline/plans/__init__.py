"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. Each module's ``_sql`` counterpart computes the same results in DuckDB SQL as an independent check.
Run a query by name with ``python -m wakeline.plans``, or pass ``--help`` to list the available queries.
"""
