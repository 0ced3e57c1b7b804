"""Registry of named queries. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans.ingest",
    "plans.legacy",
    "plans.warehouse",
    "plans.lenders",
    "plans.refresh",
    "plans.analysis",
    "plans.dashboard",
    "plans.reports",
    "plans.profiling",
    "plans.estimates",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = (import_module(f"lienhouse.{area}.queries") for area in AREAS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
