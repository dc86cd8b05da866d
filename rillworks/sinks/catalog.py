"""Iceberg catalog configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rillworks.arguments import validate_choice, require_arguments

# Maps each catalog type to the config key that holds its location.
_LOCATION_KEY_BY_CATALOG_TYPE = {"hadoop": "warehouse", "hive": "uri"}


@dataclass(frozen=True)
class Catalog:
    """A ``hadoop`` catalog backed by a ``warehouse`` directory, or a ``hive`` catalog at a metastore ``uri``."""

    name: str
    type: str
    warehouse: str | None = None
    uri: str | None = None
    implementation: str = "org.apache.iceberg.spark.SparkCatalog"

    def __post_init__(self) -> None:
        require_arguments(name=self.name, implementation=self.implementation)
        catalog_type = validate_choice("type", self.type, _LOCATION_KEY_BY_CATALOG_TYPE)
        if not getattr(self, _LOCATION_KEY_BY_CATALOG_TYPE[catalog_type]):
            raise ValueError(
                f"a {catalog_type} catalog needs a {_LOCATION_KEY_BY_CATALOG_TYPE[catalog_type]}"
            )

    def settings(self) -> dict[str, str]:
        """Return the Spark config entries that define the catalog."""
        catalog_type = self.type.lower()
        prefix = f"spark.sql.catalog.{self.name}"
        key = _LOCATION_KEY_BY_CATALOG_TYPE[catalog_type]
        return {
            prefix: self.implementation,
            f"{prefix}.type": catalog_type,
            f"{prefix}.{key}": getattr(self, key),
        }

    def register(self, spark: SparkSession) -> None:
        """Register the catalog in a session. Spark loads a catalog only once, so conflicting settings are rejected."""
        settings = self.settings()
        conflicting_keys = [
            key
            for key, value in settings.items()
            if spark.conf.get(key, None) not in (None, value)
        ]
        if conflicting_keys:
            raise ValueError(
                f"the session already defines {', '.join(conflicting_keys)} otherwise"
            )
        for key, value in settings.items():
            spark.conf.set(key, value)
        # Force the catalog to load so that a missing implementation fails here, with its name in the error.
        spark.catalog.databaseExists(f"`{self.name}`.default")


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
