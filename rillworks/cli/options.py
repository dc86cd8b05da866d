"""Parsing and help text for source and sink options."""

from __future__ import annotations

import dataclasses
import inspect
from collections.abc import Sequence
from typing import get_args, get_type_hints

from rillworks import connectors
from rillworks.arguments import validate_choice
from rillworks.sinks import Catalog


def parse_options(connector_cls: type, raw_options: Sequence[str]) -> dict[str, object]:
    """Parse ``KEY=VALUE`` strings into connector options. ``KEY.NAME=VALUE`` sets one entry of a nested option."""
    type_hints = get_type_hints(connector_cls)
    options = {}
    for raw_option in raw_options:
        key, has_value, value = raw_option.partition("=")
        if not has_value:
            raise ValueError("options are written as KEY=VALUE")
        name, _, subkey = key.partition(".")
        name = name.replace("-", "_")
        if subkey:
            options.setdefault(name, {})[subkey] = value
        else:
            options[name] = _coerce_option(name, value, type_hints.get(name))
    if isinstance(options.get("catalog"), dict):
        options["catalog"] = connectors.build(Catalog, "catalog", options["catalog"])
    return options


def describe_connectors() -> str:
    """Return help text listing every source and sink with its description and options."""
    lines = []
    for role, registry in (("source", connectors.SOURCES), ("sink", connectors.SINKS)):
        for name, connector_cls in registry.items():
            lines.append(f"{role} {name}: {get_doc_summary(connector_cls)}")
            lines.extend(
                f"    {_describe_option(option)}"
                for option in dataclasses.fields(connector_cls)
            )
    return "\n".join(lines)


def get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _coerce_option(name: str, value: str, annotation: object) -> object:
    if annotation is bool:
        return validate_choice(name, value, ("true", "false")) == "true"
    accepts_int = annotation is int or int in get_args(annotation)
    return int(value) if accepts_int and value.isdecimal() else value


def _describe_option(option: dataclasses.Field) -> str:
    name = option.name.replace("_", "-")
    if name == "catalog":
        return ", ".join(
            f"catalog.{field.name}" for field in dataclasses.fields(Catalog)
        )
    if option.default_factory is dict:
        return f"{name}.NAME"
    if option.default is dataclasses.MISSING:
        return f"{name} (required)"
    return (
        name
        if option.default is None or option.default == ()
        else f"{name} (default: {option.default})"
    )
