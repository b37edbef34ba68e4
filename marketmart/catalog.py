"""Catalog of named queries: the public functions in each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "reports",
    "analytics",
    "quality",
    "ingest",
    "model",
    "plans",
    "sources",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. Each takes a SparkSession and the tables' location."""
    modules = (
        importlib.import_module(f"marketmart.{package}.queries")
        for package in _PACKAGES
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
