"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans import (
    collection,
    enrichment,
    entities,
    estimates,
    history,
    learning,
    live,
    messages,
    replays,
    reports,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    messages,
    enrichment,
    reports,
    entities,
    history,
    estimates,
    learning,
    live,
    replays,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
