"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillworks.plans import (
    copies,
    estimates,
    load_trials,
    monitoring,
    topics,
    validation,
    word_counts,
    word_trends,
)

_MODULES = (
    copies,
    word_counts,
    word_trends,
    estimates,
    topics,
    monitoring,
    validation,
    load_trials,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
