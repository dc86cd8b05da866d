"""Registry of sources and sinks by name, for configuration-driven jobs."""

from __future__ import annotations

import inspect

from rillworks import sinks, sources

SOURCES: dict[str, type[sources.Source]] = {
    "file": sources.FileSource,
    "kafka": sources.KafkaSource,
    "rate": sources.RateSource,
    "message-folder": sources.MessageFolderSource,
    "recorded-table": sources.RecordedTable,
    "recorded-topics": sources.RecordedTopics,
    "recorded-rate": sources.RecordedRate,
}

SINKS: dict[str, type[sinks.Sink]] = {
    "file": sinks.FileSink,
    "kafka": sinks.KafkaSink,
    "table": sinks.TableSink,
    "iceberg": sinks.TableSink,
    "console": sinks.ConsoleSink,
    "message-folder": sinks.MessageFolderSink,
}


def source(name: str, /, **options: object) -> sources.Source:
    """Create a source from its case-insensitive name and options."""
    return build(get_connector_class(name, "source"), f"{name} source", options)


def sink(name: str, /, **options: object) -> sinks.Sink:
    """Create a sink from its case-insensitive name and options."""
    return build(get_connector_class(name, "sink"), f"{name} sink", options)


def get_connector_class(name: str, role: str) -> type:
    """Return the source or sink class registered under ``name``."""
    registry, other_registry = (
        (SOURCES, SINKS) if role == "source" else (SINKS, SOURCES)
    )
    if name.lower() in registry:
        return registry[name.lower()]
    reason = (
        f"{name} cannot be used as a {role}"
        if name.lower() in other_registry
        else f"unknown {role} {name}"
    )
    raise ValueError(f"{reason}; the {role}s are {', '.join(registry)}")


def build(connector_cls: type, label: str, options: dict[str, object]):
    """Instantiate a connector, raising a ValueError that names any missing or unknown option."""
    try:
        inspect.signature(connector_cls).bind(**options)
    except TypeError as error:
        raise ValueError(f"{label}: {error}") from None
    return connector_cls(**options)
