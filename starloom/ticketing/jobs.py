"""Discovery of ticketing jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom import ticketing

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all ticketing functions whose first parameters are ``(spark, folder)``, keyed by name."""
    modules = pkgutil.walk_packages(ticketing.__path__, f"{ticketing.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
