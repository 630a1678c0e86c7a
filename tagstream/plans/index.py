"""Look up this package's jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tagstream.plans import (
    configuration,
    files,
    models,
    quality,
    signals,
    snapshots,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (streams, files, snapshots, configuration, quality, upkeep, signals, models)


def all_plans() -> dict[str, Plan]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the job's DuckDB reference query, or ``None`` if it has none."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)
