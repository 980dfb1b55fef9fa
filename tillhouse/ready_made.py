"""Discovery of the built-in queries by name."""

from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "tillhouse.sources",
    "tillhouse.models",
    "tillhouse.quality",
    "tillhouse.plans",
    "tillhouse.analytics",
    "tillhouse.incremental",
    "tillhouse.streaming",
    "tillhouse.ml",
)


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in packages)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
