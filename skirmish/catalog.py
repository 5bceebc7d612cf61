"""Catalog of the built-in snapshot queries and their reference SQL.

Every public function in a package's `queries` module takes a session and a snapshot directory. If the
query can be expressed in SQL, the package's `sql` directory has a file of the same name in DuckDB's dialect.
The SQL is written for clarity, not speed, and the tests validate each query against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("game", "sources", "plans", "streaming", "analytics", "models")

_METRES_MACRO_PATTERN = re.compile(r"metres\((\w+), (\w+)\)")
_HAVERSINE_SQL = (
    r"2 * 6371000 * asin(sqrt(least(1, greatest(0, pow(sin(radians(\2.latitude - \1.latitude) / 2), 2)"
    r" + cos(radians(\1.latitude)) * cos(radians(\2.latitude))"
    r" * pow(sin(radians(\2.longitude - \1.longitude) / 2), 2)))))"
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"skirmish.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in `module`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query, shared_terms: bool = True) -> str | None:
    """Return the query's reference SQL, if any. `shared_terms` adds the shared CTEs, which need all snapshot tables."""
    sql_file = (
        files(query.__module__.removesuffix(".queries"))
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    select_sql = sql_file.read_text("utf-8")
    return with_shared_ctes(select_sql) if shared_terms else select_sql


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs, such as `fixes`, to `select_sql` and expand the `metres` macro."""
    ctes = (files("skirmish") / "shared_terms.sql").read_text("utf-8")
    return _METRES_MACRO_PATTERN.sub(
        _HAVERSINE_SQL, f"{ctes}SELECT * FROM (\n{select_sql}\n)"
    )
