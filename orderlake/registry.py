"""Registry of queries by name. A query is a public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import UnknownQuery
from orderlake.sources.lake import Location

Query = Callable[[SparkSession, Location], DataFrame]

PACKAGES = (
    "operators",
    "sources",
    "quality",
    "plans",
    "audits",
    "analytics",
    "streaming",
    "sketches",
    "models",
)


def queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages (all by default), keyed by name."""
    modules = [
        import_module(f"orderlake.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find(name: str) -> Query:
    registry = queries()
    if name not in registry:
        raise UnknownQuery(f"no query is named {name!r}; the job 'queries' lists them")
    return registry[name]
