"""Registry of jobs and the reference SQL that defines their expected output."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame

from marketfeed import plans, streaming

Job = Callable[..., DataFrame]

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def jobs() -> dict[str, Job]:
    """Discover all public `job(spark, data_dir, ...)` functions in the batch and streaming packages."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Load all `sql/NAME.sql` files. Each is a single DuckDB query that may reference the others by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def build_standalone_sql(query: str) -> str:
    """Prepend a query's transitive dependencies as CTEs so that it depends only on the input tables."""
    definitions = sql_definitions()

    def find_dependencies(sql: str) -> list[str]:
        return sorted(definitions.keys() & set(_TABLE_NAME_PATTERN.findall(sql)))

    dependencies = {}
    pending = find_dependencies(query)
    while pending:
        name = pending.pop()
        dependencies[name] = find_dependencies(definitions[name])
        pending += dependencies[name]
    ctes = ",\n".join(
        f"{name} AS (\n{definitions[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def get_job_sql(name: str) -> str:
    """Return a job's reference SQL, which defines the expected output and is not optimized for scale."""
    return build_standalone_sql(sql_definitions()[name])
