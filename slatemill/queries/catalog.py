"""Discovery of the predefined queries and their SQL statements, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from slatemill import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _import_query_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_statements() -> dict[str, str]:
    """Return each query's DuckDB statement, if a constant with the query's uppercased name defines one."""
    constants = {
        name: value
        for module in _import_query_modules()
        for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in discover_queries()
        if name.upper() in constants
    }


def _import_query_modules() -> list[ModuleType]:
    return [
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    ]
