"""Job discovery and registry."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from crossfoot.plans import (
    checks,
    currencies,
    databases,
    feeds,
    files,
    gaps,
    history,
    quality,
    repairs,
    runs,
    statistics,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    runs,
    checks,
    gaps,
    repairs,
    quality,
    feeds,
    currencies,
    files,
    databases,
    history,
    streams,
    statistics,
)
