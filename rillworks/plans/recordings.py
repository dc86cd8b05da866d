"""Recorded input tables for plans. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rillworks.functions.times import utc_midnight
from rillworks.operators.messages import ARCHIVE_COLUMNS, to_archive_schema, with_text
from rillworks.operators.offsets import START_OFFSET_COLUMNS
from rillworks.sinks import TableSink
from rillworks.sources import RecordedRate, RecordedTable, RecordedTopics, Source
from rillworks.sources.recorded import TICK_COLUMNS
from rillworks.streaming.job import StreamJob
from rillworks.workspace import Workspace

_LANDED_LINES = (
    "file_path string, line_no bigint, landed_at timestamp, line_text string"
)

# The declared schema of each table.
TABLES = {
    "topic_records": ARCHIVE_COLUMNS,
    "start_offsets": START_OFFSET_COLUMNS,
    "rate_ticks": TICK_COLUMNS,
    "file_lines": _LANDED_LINES,
    "json_lines": _LANDED_LINES,
    "csv_lines": _LANDED_LINES,
    "corpus_lines": "line_no bigint, line_text string",
    "typed_records": (
        "record_id bigint, created_at timestamp, due_date date, amount decimal(18,2), score double, is_urgent boolean, "
        "digest binary, remark string, tag_list array<string>, origin struct<host:string,rack:int>"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string"
    ),
}

# The topics whose payloads are plain text.
TEXT_TOPICS = ("lines", "chat", "reviews", "alerts")

# Timestamps that split the recorded week into three consecutive deliveries.
WEEK_SPLIT_POINTS = (utc_midnight(date(2025, 3, 5)), utc_midnight(date(2025, 3, 8)))

# Minimum number of micro-batches for plans that exercise state across batches.
REPLAY_BATCH_COUNT = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table as a batch DataFrame with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(_table_path(data_dir, name))


class Replay(Workspace):
    """Context for one run of a plan, providing its recorded inputs and a workspace for its output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark)
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def table(self, name: str, batches: int = 1, spread: bool = False) -> RecordedTable:
        return RecordedTable(
            self._path(name), batches, columns=TABLES[name], spread=spread
        )

    def rate(self, batches: int = 1, spread: bool = False) -> RecordedRate:
        return RecordedRate(self._path("rate_ticks"), batches, spread)

    def topics(
        self, subscribe: Sequence[str] | None = None, batches: int = 1
    ) -> RecordedTopics:
        """Return a source that reads the given topics (all by default) from the earliest offsets."""
        return RecordedTopics(
            self._path("topic_records"), subscribe, "earliest", batches=batches
        )

    def topics_from_start_offsets(
        self, subscribe: Sequence[str] | None = None, batches: int = 1
    ) -> RecordedTopics:
        """Return a topic source that starts at the offsets in ``start_offsets``, even if they are out of range."""
        offsets_df = self.read("start_offsets")
        return RecordedTopics(
            self._path("topic_records"),
            subscribe,
            offsets_df,
            fail_on_data_loss=False,
            batches=batches,
        )

    def stream(self, source: Source) -> DataFrame:
        """Read a source as a streaming DataFrame for the job that uses :meth:`checkpoint`."""
        return source.read(self._spark, self.checkpoint())

    def stream_records(
        self, subscribe: Sequence[str] | None = None, batches: int = 1
    ) -> DataFrame:
        return to_archive_schema(self.stream(self.topics(subscribe, batches)))

    def stream_messages(self, batches: int = 1) -> DataFrame:
        """Stream records from the text topics, with the decoded payload in a ``text`` column."""
        return with_text(self.stream_records(TEXT_TOPICS, batches))

    def stream_lines(self, batches: int = 1) -> DataFrame:
        """Stream lines from the landed text files, with their content in a ``text`` column."""
        return self.stream(self.table("file_lines", batches)).withColumnRenamed(
            "line_text", "text"
        )

    def result_table(self, *keys: str, bucketed: bool = False) -> TableSink:
        return TableSink(self.output("table"), "parquet", keys=keys, bucketed=bucketed)

    def named_table(self, name: str, *keys: str) -> TableSink:
        """Return a sink whose result table is registered in the catalog for other readers."""
        return TableSink(
            self.table_name(name), "parquet", location=self.output("table"), keys=keys
        )

    def final_result(
        self, aggregated_df: DataFrame, *keys: str, bucketed: bool = False
    ) -> DataFrame:
        """Run a streaming aggregation to completion, upserting each batch into a table, and return that table."""
        return StreamJob(
            aggregated_df,
            self.result_table(*keys, bucketed=bucketed),
            self.checkpoint(),
            "update",
        ).result()

    def _path(self, name: str) -> str:
        return _table_path(self._data_dir, name)


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
