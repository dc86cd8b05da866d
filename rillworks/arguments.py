"""Job argument validation. Error messages name the argument but never include its value, which may be a secret."""

from __future__ import annotations

from collections.abc import Collection, Sequence


def require_arguments(**arguments: object) -> None:
    """Raise ValueError if any argument is None, blank or an empty sequence."""
    for name, value in arguments.items():
        if isinstance(value, str):
            value = value.strip()
        if value is None or (isinstance(value, Sequence) and not value):
            raise ValueError(f"{name} is required")


def require_integer(name: str, value: object, minimum: int) -> None:
    """Raise ValueError unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(f"{name} must be a whole number of at least {minimum}")


def validate_choice(name: str, value: str, choices: Collection[str]) -> str:
    """Return ``value`` in lowercase, raising ValueError if that is not one of ``choices``."""
    choice = str(value).lower()
    if choice not in choices:
        raise ValueError(f"{name} must be one of: {', '.join(choices)}")
    return choice


def parse_name_list(names: str | Sequence[str]) -> list[str]:
    """Parse a sequence or a comma-separated string into a list of trimmed, non-empty names."""
    parts = names.split(",") if isinstance(names, str) else names
    return [part.strip() for part in parts if part.strip()]
