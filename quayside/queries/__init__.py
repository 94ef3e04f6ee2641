"""Predefined queries that run the library's jobs and reports on a directory of landed tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. `data_dir` contains the tables as
`<name>.parquet`; see the README for details. Queries that write output use a new directory under
`spark.checkpoint.dir`, which exists for the lifetime of the Spark application, and return the data
read back from it. To persist the output, call the job in `quayside.plans` with your own path.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "replication",
    "catalogs",
    "table_checks",
    "copy_log",
    "issue_loads",
    "issue_records",
    "issue_checks",
    "issue_analytics",
    "streams",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in `MODULES`), keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
