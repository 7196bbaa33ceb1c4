"""Discover the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# The packages that have a ``queries`` module.
QUERY_PACKAGES = (
    "plans",
    "conform",
    "eligibility",
    "publish",
    "exports",
    "audit",
    "quality",
    "history",
    "coverage",
    "identity",
    "estimates",
    "models",
)

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return public query functions by name. Each needs only a session and a source directory."""
    modules = [
        import_module(f"rosterline.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: obj
        for module in modules
        for name, obj in vars(module).items()
        if inspect.isfunction(obj)
        and obj.__module__ == module.__name__
        and not name.startswith("_")
    }
