"""Command-line interface for ``spark-submit`` or ``python -m rillworks``. Option values are never printed."""

from rillworks.cli.commands import main

__all__ = ["main"]
