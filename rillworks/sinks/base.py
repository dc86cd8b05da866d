"""Base class and shared helpers for sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rillworks.storage import Folder

OUTPUT_MODES = ("append", "update", "complete")


@dataclass(frozen=True)
class RunOptions:
    """Stream writer settings for a single job run."""

    checkpoint: str
    output_mode: str
    trigger: Mapping[str, object]

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.outputMode(self.output_mode).trigger(**self.trigger)
        return writer.option("checkpointLocation", self.checkpoint)

    def require_own_output(
        self, output: Folder, written_batch_ids: Iterable[int]
    ) -> None:
        """Raise ``ValueError`` if the output contains batch IDs beyond this checkpoint's offset log.

        Sinks detect replays by batch ID. A new checkpoint restarts at batch 0, so its first
        batches would be treated as replays and silently dropped.
        """
        planned_batch_ids = list_logged_batch_ids(
            Folder(output.spark, self.checkpoint) / "offsets"
        )
        if max(written_batch_ids, default=-1) > max(planned_batch_ids, default=-1):
            raise ValueError(
                f"{output.path} was written under another checkpoint; "
                "resume with that checkpoint or choose a new output"
            )


class Sink(ABC):
    """Base class for streaming sinks."""

    @abstractmethod
    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        """Validate that ``df`` can be written to this sink, and start the streaming query."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the committed output of a stream with the given ``schema``."""
        raise ValueError(f"{type(self).__name__} cannot be read back")


def list_logged_batch_ids(log_dir: Folder) -> list[int]:
    """List the batch IDs in a Spark metadata log within a checkpoint or output directory."""
    names = (entry.name.removesuffix(".compact") for entry in log_dir.glob("[0-9]*"))
    return [int(name) for name in names if name.isdigit()]


def write_to_noop(batch_df: DataFrame) -> None:
    """Evaluate a batch and discard the output. A stateful query commits its state only when the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()
