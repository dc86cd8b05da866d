"""Where runs keep their work: below the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rillworks.storage import Folder


def shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. It must be configured unless Spark is running locally."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillworks-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


class Workspace:
    """A unique working directory for one run.

    Outputs are retained, along with their checkpoints, because the DataFrames that a run returns read from them.
    Scratch directories are removed when the ``with`` block succeeds, and kept for debugging if it raises.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._id = uuid4().hex
        self._root = shared_folder(spark) / f"rillworks-{self._id}"
        self._scratch = self._root / "scratch"

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self._scratch.remove()

    def output(self, name: str) -> str:
        return (self._root / "output" / name).path

    def scratch(self, name: str) -> str:
        return (self._scratch / name).path

    def checkpoint(self, job_name: str = "job") -> str:
        return (self._root / "checkpoints" / job_name).path

    def table_name(self, name: str) -> str:
        """Return a catalog table name unique to this run."""
        return f"{name}_{self._id}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory to truncate lineage. The files survive executor loss."""
    spark = rows.sparkSession
    shared_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir.path)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
