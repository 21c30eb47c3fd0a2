"""Discovery of built-in queries: the public functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages whose queries read the four payment tables.
_PACKAGES = (
    "incremental",
    "learning",
    "network",
    "patterns",
    "plans",
    "quality",
    "reports",
    "sketches",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in _iter_query_modules()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _iter_query_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"tallyhouse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_query(function: Callable) -> bool:
    if function.__name__.startswith("_"):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
