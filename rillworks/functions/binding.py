"""Helpers that bind an expensive expression so Spark evaluates it once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters read its result instead of inlining the expression."""
    return explode(array(value))
