"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from lotwise.queries import (
    checks,
    feeds,
    forecasts,
    loads,
    parking,
    star_schema,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("lotwise.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            loads,
            star_schema,
            checks,
            parking,
            weather,
            forecasts,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query called ``name`` has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL over the input tables that is equivalent to the query called ``name``.

    The SQL favours readability over speed. A ``-- uses: a, b`` line includes those definitions
    from ``sql/shared`` as common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> str:
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for cte_name in dependencies.split(", "):
                ctes.setdefault(
                    cte_name,
                    collect_ctes((_SQL_DIR / "shared" / f"{cte_name}.sql").read_text()),
                )
        return sql

    query = collect_ctes((_SQL_DIR / f"{name}.sql").read_text())
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
