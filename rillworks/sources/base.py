"""The common interface for streaming sources."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession


class Source(ABC):
    """Base class for streaming sources."""

    @abstractmethod
    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the source's rows as a streaming DataFrame.

        ``checkpoint`` is the checkpoint location of the job that will run the stream. Sources use it to persist values
        resolved on the first run, such as the offsets for "latest", so that a restart reads the same stream.
        """
