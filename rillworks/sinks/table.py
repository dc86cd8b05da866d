"""A sink for tables identified by catalog name or path."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rillworks.arguments import parse_name_list, require_arguments
from rillworks.operators.groups import latest_per_key
from rillworks.operators.small_tables import create_empty_table
from rillworks.sinks.base import RunOptions, Sink
from rillworks.sinks.bucketed_folder import BucketedFolder
from rillworks.sinks.catalog import Catalog, quoted
from rillworks.sinks.files import (
    claim_file_sink_folder,
    has_file_sink_log,
    validate_writable_schema,
)
from rillworks.sinks.merged_folder import BEFORE_FIRST_BATCH, MergedFolder
from rillworks.storage import Folder

_COLUMNAR_FORMATS = ("parquet", "orc")
_PLAIN_FORMATS = (*_COLUMNAR_FORMATS, "avro", "json", "csv", "text")
_VERSION_COLUMN = "_batch_id"
_DELETED_COLUMN = "_deleted"

_BatchWriter = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class TableSink(Sink):
    """Commits each batch to a table exactly once. ``table`` is a path if it contains a slash, otherwise a catalog name.

    Append mode inserts rows, and complete mode overwrites the table. Update mode upserts by ``keys`` and deletes
    the keys of rows that match the SQL predicate ``delete_when``.

    ``format`` is a table format such as iceberg, or a plain file format such as parquet. A format that is not
    installed raises an error; there is no fallback. A missing catalog table is created, at ``location`` if
    one is given.

    Upserts into plain files write only each batch's changes. The catalog name is then a view that exposes the latest
    row per key to any Spark reader. Use :meth:`read` for plain files that are overwritten or upserted by path.
    ``bucketed`` avoids a shuffle in that read. It is intended for large aggregations grouped by ``keys``, in order.
    """

    table: str
    format: str = "iceberg"
    catalog: Catalog | None = None
    location: str | None = None
    keys: str | Sequence[str] = ()
    delete_when: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    bucketed: bool = False

    def __post_init__(self) -> None:
        require_arguments(table=self.table, format=self.format)
        if self._is_path and self.location:
            raise ValueError("location is for named tables; a path is its own location")
        if self.bucketed and not (self._is_path and self._is_plain and self.keys):
            raise ValueError(
                "bucketed is for plain files that are addressed by path and upserted by keys"
            )

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        if self.catalog:
            self.catalog.register(df.sparkSession)
        if run_options.output_mode == "update" and not self.keys:
            raise ValueError("update mode upserts into the table, so keys is required")
        if self.bucketed and run_options.output_mode != "update":
            raise ValueError("bucketed is for upserts, so it needs update mode")
        if self._is_plain and run_options.output_mode != "append":
            return (
                run_options.writer(df)
                .foreachBatch(self._plain_file_writer(df, run_options))
                .start()
            )
        if run_options.output_mode == "update":
            return run_options.writer(df).foreachBatch(self._merge_writer(df)).start()
        return self._start_format_writer(df, run_options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not self._is_path:
            spark.catalog.refreshTable(self.table)
            return spark.table(self.table)
        if not self._is_plain:
            return spark.read.format(self.format).load(self.table)
        if has_file_sink_log(Folder(spark, self.table)):
            return (
                spark.read.format(self.format)
                .schema(schema)
                .options(**self.options)
                .load(self.table)
            )
        return _drop_tombstones(self._merged_folder(spark, schema).read())

    @property
    def _is_path(self) -> bool:
        return "/" in self.table

    @property
    def _is_plain(self) -> bool:
        return self.format.lower() in _PLAIN_FORMATS

    def _start_format_writer(
        self, df: DataFrame, run_options: RunOptions
    ) -> StreamingQuery:
        """Start a query that delegates commits to the format's native streaming writer."""
        if self._is_plain:
            validate_writable_schema(df.schema, self.format)
            if table_path := self._known_folder(df.sparkSession):
                claim_file_sink_folder(
                    Folder(df.sparkSession, table_path).create(), run_options
                )
        writer = run_options.writer(df).format(self.format).options(**self.options)
        if self._is_path:
            return writer.start(self.table)
        return (
            writer.option("path", self.location) if self.location else writer
        ).toTable(self.table)

    def _known_folder(self, spark: SparkSession) -> str | None:
        if self._is_path:
            return self.table
        if not spark.catalog.tableExists(self.table):
            return self.location
        metadata_json = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [self.table]
        ).first()[0]
        return json.loads(metadata_json).get("location")

    def _merge_writer(self, df: DataFrame) -> _BatchWriter:
        if self._is_path:
            raise ValueError(
                f"upserts into {self.format} need a catalog name, not a path"
            )
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.table):
            writer = (
                create_empty_table(spark, df.schema)
                .writeTo(self.table)
                .using(self.format)
            )
            (
                writer.tableProperty("location", self.location)
                if self.location
                else writer
            ).create()
        return lambda batch_df, _: merge_into(
            self.table, batch_df, parse_name_list(self.keys), self.delete_when
        )

    def _plain_file_writer(
        self, df: DataFrame, run_options: RunOptions
    ) -> _BatchWriter:
        if self.format.lower() not in _COLUMNAR_FORMATS:
            raise ValueError(f"a table of {self.format} files can only be appended to")
        if not self._is_path and not self.location:
            raise ValueError(
                f"a named {self.format} table needs a location in {run_options.output_mode} mode"
            )
        spark = df.sparkSession
        store = self._merged_folder(spark, df.schema).claim(run_options)
        if not self._is_path:
            self._declare(
                spark, df.schema, store, as_view=run_options.output_mode == "update"
            )

        def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
            data_path = store.replace(batch_df, batch_id)
            if not self._is_path:
                # Switch to the committed files in a single catalog update so that readers never see a partial write.
                spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [self.table, data_path]
                )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes_df = _mark_deletions(batch_df, self.delete_when).withColumn(
                _VERSION_COLUMN, lit(batch_id).cast("bigint")
            )
            store.add(changes_df, batch_id)
            if not self._is_path:
                self._define_view(spark, df.schema, store)

        return (
            overwrite_table if run_options.output_mode == "complete" else upsert_batch
        )

    def _merged_folder(self, spark: SparkSession, schema: StructType) -> MergedFolder:
        storage_schema = StructType(
            [
                *schema,
                StructField(_DELETED_COLUMN, BooleanType()),
                StructField(_VERSION_COLUMN, LongType()),
            ]
        )
        path = self.location or self.table
        settings = {"file_format": self.format, "options": self.options}
        if self.bucketed:
            return BucketedFolder(
                spark,
                path,
                storage_schema,
                self._latest,
                parse_name_list(self.keys),
                **settings,
            )
        return MergedFolder(spark, path, storage_schema, self._latest, **settings)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(
            changes_df.fillna({_VERSION_COLUMN: BEFORE_FIRST_BATCH}),
            parse_name_list(self.keys),
            [_VERSION_COLUMN],
        )

    def _declare(
        self,
        spark: SparkSession,
        schema: StructType,
        store: MergedFolder,
        as_view: bool,
    ) -> None:
        if spark.catalog.tableExists(self.table):
            if spark.table(self.table).schema.simpleString() != schema.simpleString():
                raise ValueError(
                    f"the table {self.table} has other columns than the stream, so it is not replaced"
                )
            if (spark.catalog.getTable(self.table).tableType == "VIEW") != as_view:
                raise ValueError(
                    f"the table {self.table} was not made in this output mode, so it is not replaced"
                )
        elif as_view:
            self._define_view(spark, schema, store)
        else:
            empty_dir = (Folder(spark, self.location) / "empty").create()
            spark.catalog.createTable(self.table, empty_dir.path, self.format, schema)

    def _define_view(
        self, spark: SparkSession, schema: StructType, store: MergedFolder
    ) -> None:
        """Create or replace the view over the active segments, each of which has at most one row per key."""
        if paths := store.current_paths():
            keys, columns = (
                ", ".join(map(quoted, names))
                for names in (parse_name_list(self.keys), schema.names)
            )
            row_number_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {_VERSION_COLUMN} DESC) AS _place"
            ranked_query = (
                f"SELECT *, {row_number_expr} FROM {self.format}.{quoted(paths)}"
            )
            query = f"SELECT {columns} FROM ({ranked_query}) WHERE _place = 1 AND NOT {_DELETED_COLUMN}"
        else:
            query = f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema.toNullable().toDDL()}>>))"
        spark.sql(f"CREATE OR REPLACE VIEW {self.table} AS {query}")


def merge_into(
    table: str, batch_df: DataFrame, keys: Sequence[str], delete_when: str | None = None
) -> None:
    """Upsert a batch into a table whose format supports MERGE. The batch must have at most one row per key."""
    target = table.rpartition(".")[2]
    values = {f"`{name}`": col(f"_changes.`{name}`") for name in batch_df.columns}
    merge_condition = reduce(
        and_, (col(f"{target}.`{key}`").eqNullSafe(values[f"`{key}`"]) for key in keys)
    )
    is_deleted = col(f"_changes.{_DELETED_COLUMN}")
    writer = (
        _mark_deletions(batch_df, delete_when)
        .alias("_changes")
        .mergeInto(table, merge_condition)
    )
    writer.whenMatched(is_deleted).delete().whenMatched().update(values).whenNotMatched(
        ~is_deleted
    ).insert(values).merge()


def _mark_deletions(batch_df: DataFrame, delete_when: str | None) -> DataFrame:
    return batch_df.withColumn(
        _DELETED_COLUMN, expr(delete_when or "false").eqNullSafe(True)
    )


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(~col(_DELETED_COLUMN).eqNullSafe(True)).drop(
        _DELETED_COLUMN, _VERSION_COLUMN
    )
