"""Tests for the copy job: output, shutdown, failure handling and checkpoint recovery."""

import os
import random
import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rillworks import StreamJob, copy
from rillworks.plans import copies
from rillworks.sinks import (
    BatchFolderSink,
    ConsoleSink,
    FileSink,
    MessageFolderSink,
    TableSink,
)
from rillworks.sinks.files import LOSSLESS_CSV_OPTIONS
from rillworks.sources import FileSource, RateSource
from rillworks.sources.files import STANDARD_CSV_OPTIONS, TEXT_SCHEMA
from rillworks.streaming.progress import BatchHistory
from tests.support import (
    Inbox,
    monday_plus,
    delete_last_commit,
    sort_rows,
    run_sql,
    collect_tuples,
)

APPEND_SINK_FACTORIES = {
    "files": lambda path: FileSink(path),
    "batch folders": lambda path: BatchFolderSink(path),
    "table by path": lambda path: TableSink(path, "parquet"),
    "table by name": lambda path: TableSink(
        Path(path).parent.name, "orc", location=path
    ),
    "messages": lambda path: MessageFolderSink(path, encoding="raw"),
}
parametrize_append_sinks = pytest.mark.parametrize(
    "make_sink", APPEND_SINK_FACTORIES.values(), ids=list(APPEND_SINK_FACTORIES)
)


def test_copies_text_lines_recursively(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_text("a\n\n b \r\na\rlast", "2025/03/03")
    inbox.land_text("漢字\n")
    job = copy(
        spark, inbox.source(recursive=True), FileSink(output), checkpoint=checkpoint
    )
    assert (job.output_mode, job.trigger_seconds) == ("append", 0)
    assert collect_tuples(job.result()) == sort_rows(
        [("a",), ("",), (" b ",), ("a",), ("last",), ("漢字",)]
    )


@parametrize_append_sinks
def test_writes_exactly_once_across_restarts_and_replays(
    spark, tmp_path, checkpoint, output, make_sink
):
    inbox = Inbox(tmp_path)
    job = copy(spark, inbox.source(), make_sink(output), checkpoint=checkpoint)
    inbox.land_text("a\na\n")
    assert job.drain().input_rows == 2
    inbox.land_text("b\n")
    assert job.drain().input_rows == 1
    delete_last_commit(checkpoint)
    inbox.land_text("c\n")
    assert [batch.batch_id for batch in job.drain()] == [1, 2]
    assert len(job.drain()) == 0
    assert collect_tuples(job.output().select("value")) == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]


@parametrize_append_sinks
def test_rejects_new_checkpoint_for_existing_output(
    spark, tmp_path, checkpoint, output, make_sink
):
    inbox = Inbox(tmp_path)
    inbox.land_text("a\n")
    copy(spark, inbox.source(), make_sink(output), checkpoint=checkpoint).drain()
    with pytest.raises(ValueError, match="another checkpoint"):
        copy(
            spark, inbox.source(), make_sink(output), checkpoint=f"{checkpoint}-new"
        ).drain()


def test_rejects_output_folder_written_by_batch_job(
    spark, tmp_path, checkpoint, output
):
    spark.sql("SELECT 'already here'").write.text(output)
    with pytest.raises(ValueError, match="would hide"):
        copy(
            spark, Inbox(tmp_path).source(), FileSink(output), checkpoint=checkpoint
        ).drain()


def test_running_job_respects_max_files_per_trigger(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path)
    job = copy(
        spark,
        inbox.source(),
        FileSink(output),
        checkpoint=checkpoint,
        trigger_seconds=1,
    )
    with job.running() as query:
        inbox.land_text("a\nb\n")
        inbox.land_text("c\n")
        query.processAllAvailable()
    assert [batch.input_rows for batch in BatchHistory(query)] == [2, 1]
    assert not query.isActive
    assert len(job.drain()) == 0
    assert collect_tuples(job.output()) == [("a",), ("b",), ("c",)]


def test_downstream_job_reads_only_committed_files(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_text("committed\n")
    copy(spark, inbox.source(), FileSink(output), checkpoint=checkpoint).drain()
    Path(output, "part-of-a-failed-task.txt").write_text("never committed\n")
    downstream_job = copy(
        spark,
        FileSource(output, TEXT_SCHEMA, 5),
        FileSink(f"{output}-2"),
        checkpoint=f"{checkpoint}-2",
    )
    assert collect_tuples(downstream_job.result()) == [("committed",)]


@pytest.mark.parametrize(
    "run", [StreamJob.drain, StreamJob.run, lambda job: job.run_for(60)]
)
def test_query_failure_propagates_to_caller(spark, tmp_path, checkpoint, output, run):
    inbox = Inbox(tmp_path)
    inbox.land_text("this is no Parquet file")
    with pytest.raises(StreamingQueryException):
        run(
            copy(
                spark, inbox.source("parquet"), FileSink(output), checkpoint=checkpoint
            )
        )
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("columns", "file_format", "message"),
    [
        ("a string, b string", "text", "one string column"),
        ("value binary", "TEXT", "one string column"),
        (
            "id int, tags array<string>, origin struct<host:string>",
            "csv",
            "tags, origin",
        ),
    ],
)
def test_rejects_schema_unsupported_by_output_format(
    spark, tmp_path, checkpoint, output, columns, file_format, message
):
    job = copy(
        spark,
        Inbox(tmp_path, columns).source("parquet"),
        FileSink(output, file_format),
        checkpoint=checkpoint,
    )
    with pytest.raises(ValueError, match=message):
        job.start()
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "settings",
    [
        {"checkpoint": ""},
        {"output_mode": "upsert"},
        {"trigger_seconds": -1},
        {"trigger_seconds": 0.5},
    ],
)
def test_rejects_invalid_run_settings(spark, checkpoint, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        copy(
            spark,
            RateSource(1),
            ConsoleSink(),
            **{"checkpoint": checkpoint, **settings},
        )


def test_lossless_csv_preserves_all_characters(spark, tmp_path, checkpoint, output):
    rng = random.Random(3)
    rows = [
        tuple(
            "".join(rng.choices('a",\\\n\r\t #é', k=rng.randrange(1, 6))) for _ in "xy"
        )
        for _ in range(3000)
    ]
    rows += [(None, None), ("x" * 300_000, None)]
    inbox = Inbox(tmp_path, "x string, y string")
    inbox.land_rows(*rows)
    job = copy(
        spark,
        inbox.source("parquet"),
        FileSink(output, "csv", LOSSLESS_CSV_OPTIONS),
        checkpoint=checkpoint,
    )
    assert collect_tuples(job.result()) == sort_rows(rows)


def test_csv_nulls_malformed_fields_and_drops_extra_fields(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path, "day date, amount decimal(3,2), remark string")
    inbox.land_text(
        '2025-03-03,1.005,"a,""b\\"\n \t\n2025-3-3,10\n,,wide' + ",x" * 30_000
    )
    source = inbox.source("csv", options=STANDARD_CSV_OPTIONS)
    result_df = copy(
        spark, source, FileSink(output, "parquet"), checkpoint=checkpoint
    ).result()
    assert collect_tuples(result_df) == sort_rows(
        [
            (date(2025, 3, 3), Decimal("1.01"), 'a,"b\\'),
            (None,) * 3,
            (None, None, "wide"),
        ]
    )


def test_strict_csv_nulls_malformed_or_out_of_range_numbers(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path, "id tinyint, amount decimal(6,2), remark string")
    inbox.land_text('+1,-1.005,a\n128,"12,50",b\n٣, 1,c\n1.0,1e2,d\n,1e99,e')
    source = inbox.source("csv", options=STANDARD_CSV_OPTIONS, strict=True)
    result_df = copy(
        spark, source, FileSink(output, "parquet"), checkpoint=checkpoint
    ).result()
    unparsed_rows = [(None, None, remark) for remark in "bce"]
    assert collect_tuples(result_df) == sort_rows(
        [(1, Decimal("-1.01"), "a"), (None, Decimal("100.00"), "d"), *unparsed_rows]
    )


def test_strict_csv_preserves_control_character_lines_and_validates_dates(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path, "remark string, day date, amount decimal(6,2)")
    inbox.land_text('\f\n\x1f\n \t\n\ufeffa,+12025-03-03,1e0001\n"b""",2025-03-03\n')
    source = inbox.source("csv", options=STANDARD_CSV_OPTIONS, strict=True)
    result_df = copy(
        spark, source, FileSink(output, "parquet"), checkpoint=checkpoint
    ).result()
    assert collect_tuples(result_df) == sort_rows(
        [
            ("\f", None, None),
            ("\x1f", None, None),
            ("\ufeffa", None, Decimal("10.00")),
            ('b"', date(2025, 3, 3), None),
        ]
    )


@pytest.mark.parametrize(
    ("content", "options"),
    [("1;03.03.2025", {}), ("n;day\n1;03.03.2025", {"header": "true"})],
)
def test_strict_csv_respects_reader_options(
    spark, tmp_path, checkpoint, output, content, options
):
    inbox = Inbox(tmp_path, "n int, day date")
    inbox.land_text(content)
    source = inbox.source(
        "csv", options={"sep": ";", "dateFormat": "dd.MM.yyyy", **options}, strict=True
    )
    result_df = copy(
        spark, source, FileSink(output, "parquet"), checkpoint=checkpoint
    ).result()
    assert collect_tuples(result_df) == [(1, date(2025, 3, 3))]


@pytest.mark.parametrize(
    ("max_age", "copied"), [(None, [("new",), ("old",)]), (86_400, [("new",)])]
)
def test_copies_old_file_unless_max_file_age_is_set(
    spark, tmp_path, checkpoint, output, max_age, copied
):
    inbox = Inbox(tmp_path)
    job = copy(
        spark,
        inbox.source(max_file_age_seconds=max_age),
        FileSink(output),
        checkpoint=checkpoint,
    )
    inbox.land_text("new\n")
    job.drain()
    os.utime(inbox.land_text("old\n"), (time.time() - 30 * 86_400,) * 2)
    job.drain()
    assert collect_tuples(job.result()) == copied


def test_strict_json_emits_one_row_per_non_blank_line(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path, "id int, ts timestamp")
    inbox.land_text(
        '{"id":1,"ts":"2025-03-03T00:00:00"}\n\n[{"id":2},{"id":3}]\n{"id":4} x\n{"id":5,"ts":5}'
    )
    job = copy(
        spark,
        inbox.source("json", strict=True),
        FileSink(output, "parquet"),
        checkpoint=checkpoint,
    )
    assert collect_tuples(job.result()) == sort_rows(
        [(1, monday_plus()), (None, None), (None, None), (5, None)]
    )


def test_serializes_row_as_compact_json_message(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path, "ts timestamp, b binary, z int, d double")
    inbox.land_rows((monday_plus(seconds=5.678912), b"hi", None, 1e7))
    job = copy(
        spark, inbox.source("parquet"), MessageFolderSink(output), checkpoint=checkpoint
    )
    assert collect_tuples(job.result()) == [
        ('{"ts":"2025-03-03T00:00:05.678Z","b":"aGk=","d":1.0E7}',)
    ]


def test_console_sink_shows_twenty_rows_per_batch_and_truncates_values(
    spark, tmp_path, checkpoint, capfd
):
    inbox = Inbox(tmp_path)
    inbox.land_text("".join(f"line {n:02} goes on for too long\n" for n in range(50)))
    inbox.land_text("short\n")
    assert (
        copy(spark, inbox.source(), ConsoleSink(), checkpoint=checkpoint)
        .drain()
        .input_rows
        == 51
    )
    first_batch, second_batch = capfd.readouterr().out.split("Batch: 1")
    assert [row for row in first_batch.splitlines() if "line" in row] == [
        f"|line {n:02} goes on f...|" for n in range(20)
    ]
    assert "|short|" in second_batch


def test_console_plan_counts_all_records(spark, odd_tables, capfd):
    batches = copies.copy_stream_to_console(spark, odd_tables).collect()
    assert (
        sum(batch.records for batch in batches)
        == run_sql("FROM topic_records", odd_tables).num_rows
    )
    assert [batch.shown for batch in batches] == [
        min(batch.records, 20) for batch in batches
    ]
    assert capfd.readouterr().out.count("Batch: ") == len(batches) > 1


def test_live_rate_source_emits_each_value_once_at_configured_rate(spark, odd_tables):
    ticks = copies.copy_live_rate_to_files(spark, odd_tables).orderBy("value").collect()
    timestamps = [tick.timestamp for tick in ticks]
    assert [tick.value for tick in ticks] == list(range(400))
    assert timestamps == sorted(timestamps)
    assert (timestamps[-1] - timestamps[0]).total_seconds() == pytest.approx(3, abs=0.1)
