"""All ready-made jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forumlens.plans import activity, analytics, checks, graphs, loads, reads, saves, streams, threads

_MODULES = (reads, checks, saves, loads, threads, graphs, analytics, streams, activity)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``f(spark, folder)`` of the plan modules, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "read_seeded":
                found[name] = fn
    return found
