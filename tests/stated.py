"""Helpers for discovering queries with reference SQL and comparing their results."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor

from tests.support import assert_matches_sql


def collect_sql_references(package) -> dict[str, tuple]:
    """Pair each function `name` in `<module>` with the constant NAME_SQL in `<module>_sql`, if defined."""
    module_names = {module.name for module in pkgutil.iter_modules(package.__path__)}
    references = {}
    for module in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        queries, sql = (
            importlib.import_module(f"{package.__name__}.{module}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, function in vars(queries).items():
            if statement := getattr(sql, f"{name.upper()}_SQL", None):
                references[name] = function, statement
    return references


def run_comparisons_concurrently(
    request, spark, data_dir: str, references: dict[str, tuple]
) -> dict[str, Future]:
    """Run the SQL comparisons for the selected tests in a thread pool, since each spends most of its time blocked."""
    selected = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def compare(query, statement: str) -> None:
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, statement)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, *pair)
            for name, pair in references.items()
            if name in selected
        }
