"""Default session settings for streaming queries, applied unless the caller has set them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rillworks.storage import Folder

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

_DEFAULTS = {
    # Per-word state can exceed the heap. RocksDB keeps it on disk and uploads only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    TRACK_STATE_ROWS_SETTING: "false",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several shell commands for every file it commits.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@contextmanager
def stream_defaults(
    spark: SparkSession, checkpoint: str, required: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys, plus ``required`` overrides. A query keeps its startup settings."""
    defaults = {
        **_DEFAULTS,
        STATE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
    }
    if Folder(spark, checkpoint).scheme == "file":
        defaults |= _MOUNTED_DISK_DEFAULTS
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, {**unset_defaults, **(required or {})}):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
