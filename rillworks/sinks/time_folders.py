"""A sink that writes text files to time-based directories, like the landing zone of an external system."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, replace, split, url_decode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillworks.arguments import require_arguments, require_integer
from rillworks.functions.times import format_percent, format_utc, split_strftime_pattern
from rillworks.publishing import TASK_COMMIT_OPTIONS, publish_files
from rillworks.sinks.base import RunOptions, Sink
from rillworks.storage import Folder

HOURLY_FOLDER_FORMAT = "yyyy-MM-dd-HH"


@dataclass(frozen=True)
class TimeFolderSink(Sink):
    """Writes each row's ``value`` as a line of text, in a directory named after its ``timestamp`` in UTC.

    ``folder_pattern`` is a strftime pattern if it contains ``%``, otherwise a Spark datetime pattern; ``/`` creates
    nested directories. Files are staged and then renamed into place by the executors, so neither Spark nor external
    readers see partial files. A replayed batch moves only the files still in staging, so no lines are duplicated.
    """

    path: str
    lines_per_file: int
    folder_pattern: str = HOURLY_FOLDER_FORMAT

    def __post_init__(self) -> None:
        require_arguments(path=self.path, folder_pattern=self.folder_pattern)
        require_integer("lines_per_file", self.lines_per_file, minimum=1)
        split_strftime_pattern(self.folder_pattern)

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        root = Folder(df.sparkSession, self.path).create()
        staging_root = (
            root / "_drafts" / uuid5(NAMESPACE_URL, run_options.checkpoint).hex
        )
        run_options.require_own_output(
            root, [int(name) for name in staging_root.finished("*")]
        )
        owned_staging_dirs: deque[Folder] = deque()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            while owned_staging_dirs:
                owned_staging_dirs.pop().remove()
            staging_dir = staging_root / str(batch_id)
            if not staging_dir.exists():
                owned_staging_dirs.append(staging_dir)
            self.land(batch_df, staging_dir)

        return (
            run_options.writer(df.select("timestamp", "value"))
            .foreachBatch(write_batch)
            .start()
        )

    def land(self, lines_df: DataFrame, staging_dir: Folder) -> None:
        """Stage and publish a batch of lines. ``staging_dir`` must be on the same file system as the output."""
        format_timestamp = format_percent if "%" in self.folder_pattern else format_utc
        output_df = lines_df.select(
            format_timestamp("timestamp", self.folder_pattern).alias("folder"), "value"
        )
        writer = output_df.write.partitionBy("folder").options(
            maxRecordsPerFile=self.lines_per_file, **TASK_COMMIT_OPTIONS
        )
        root = Folder(staging_dir.spark, self.path)
        staged_partitions = staging_dir.write_once(writer.text).glob("folder=*")
        publish_files(
            [
                (folder, root / unquote(folder.name.removeprefix("folder=")))
                for folder in staged_partitions
            ]
        )

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Return one row per line, with its ``folder`` relative to the root and its ``value``."""
        depth = self.folder_pattern.strip("/").count("/") + 1
        path_parts = F.slice(split("_metadata.file_path", "/"), -depth - 1, depth)
        folder = url_decode(replace(array_join(path_parts, "/"), lit("+"), lit("%2B")))
        return (
            spark.read.option("recursiveFileLookup", "true")
            .text(self.path)
            .select(folder.alias("folder"), "value")
        )
