"""A date-partitioned archive that lets a long-running job delete the expired partitions it wrote."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from rillworks.arguments import require_arguments
from rillworks.functions.times import utc_day
from rillworks.operators.small_tables import create_empty_table
from rillworks.publishing import TASK_COMMIT_OPTIONS
from rillworks.sinks.base import RunOptions, Sink
from rillworks.storage import Folder
from rillworks.workspace import checkpointed


class DailyArchive(Sink):
    """Appends each row exactly once as Parquet to ``path/<day>=D/batch_id=N``, where D is the UTC date of ``time``.

    Spark's built-in file sink tracks files in a commit log, and readers fail if a logged file is deleted. This sink
    stages each batch and renames its date partitions into place, so the directory listing alone defines the archive.
    Replaying a batch that was already published does not restore deleted rows.

    :meth:`expire` deletes only directories written by this instance, including across restarts of its job. Output
    from earlier processes is never deleted; :meth:`expired_folders` lists it for manual cleanup.
    """

    def __init__(self, path: str, time: str, day: str = "day") -> None:
        require_arguments(path=path, time=time, day=day)
        self.path, self.time, self.day = path, time, day
        self._own_folders: list[Folder] = []
        self._own_days: dict[str, Folder] = {}
        self._own_draft: Folder | None = None
        self._lock = Lock()

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        if run_options.output_mode != "append":
            raise ValueError("an archive can only be appended to")
        root = Folder(df.sparkSession, self.path).create()
        run_options.require_own_output(root, map(int, (root / "_drafts").finished("*")))
        return run_options.writer(df).foreachBatch(self._write).start()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the retained rows, including the date partition column."""
        return self._load(spark, schema, [Folder(spark, self.path)])

    def expire(
        self,
        spark: SparkSession,
        schema: StructType,
        cutoff: date,
        count_by: Sequence[str] = (),
    ) -> DataFrame:
        """Delete partitions before ``cutoff`` and return the ``count`` of deleted rows by ``count_by`` and date.

        Safe to call while the job is running. Rows with a null timestamp never expire, and late rows for a deleted
        partition are still archived.
        """
        with self._lock:
            expired_dirs = [
                folder
                for folder in self._own_folders
                if self._is_before(folder.parent, cutoff)
            ]
            deleted_counts = checkpointed(
                self._load(spark, schema, expired_dirs)
                .groupBy(*count_by, self.day)
                .count()
            )
            for folder in expired_dirs:
                folder.remove()
                self._own_folders.remove(folder)
            for name, partition_dir in list(self._own_days.items()):
                if self._is_before(partition_dir, cutoff) and not partition_dir.glob(
                    "*"
                ):
                    self._own_days.pop(name).remove()
        return deleted_counts

    def expired_folders(self, spark: SparkSession, cutoff: date) -> list[str]:
        """List the paths of remaining partitions before ``cutoff``. Deleting them leaves the archive readable."""
        return [
            day.path
            for day in Folder(spark, self.path).glob(f"{self.day}=*")
            if self._is_before(day, cutoff)
        ]

    def _write(self, df: DataFrame, batch_id: int) -> None:
        root = Folder(df.sparkSession, self.path)
        staging_dir = root / "_drafts" / str(batch_id)
        is_new_batch = not staging_dir.exists()
        writer = (
            df.withColumn(self.day, utc_day(self.time))
            .write.partitionBy(self.day)
            .options(**TASK_COMMIT_OPTIONS)
        )
        staged_partitions = staging_dir.write_once(writer.parquet).glob(f"{self.day}=*")
        with self._lock:
            for partition_dir in staged_partitions:
                target_dir = root / partition_dir.name / f"batch_id={batch_id}"
                if not target_dir.parent.exists():
                    self._own_days[partition_dir.name] = target_dir.parent.create()
                partition_dir.move_to(target_dir)
                if is_new_batch:
                    self._own_folders.append(target_dir)
        if is_new_batch:
            # Only the latest batch can be replayed, so only its commit marker needs to be retained.
            if self._own_draft:
                self._own_draft.remove()
            self._own_draft = staging_dir

    def _is_before(self, day: Folder, cutoff: date) -> bool:
        """Check whether a partition's date is before ``cutoff``.

        Partition names sort chronologically, except for five-digit years, which start with a plus sign.
        """
        return day.name < f"{self.day}={cutoff.isoformat()}" and "=+" not in day.name

    def _load(
        self, spark: SparkSession, schema: StructType, folders: Sequence[Folder]
    ) -> DataFrame:
        read_schema = StructType([*schema, StructField(self.day, DateType())])
        if not folders:
            return create_empty_table(spark, read_schema)
        reader = spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *read_schema.names
        )
