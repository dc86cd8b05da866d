"""Test batching, starting offsets and ordering when replaying recorded data as streams."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rillworks import copy
from rillworks.operators.messages import ARCHIVE_COLUMNS
from rillworks.operators.offsets import DataLossError
from rillworks.sinks import BatchFolderSink, FileSink
from rillworks.sources import RateSource, RecordedRate, RecordedTable, RecordedTopics
from rillworks.streaming.deliveries import Deliveries
from tests.support import Inbox, make_df, sort_rows, make_record, collect_tuples


def test_single_file_is_split_into_batches_once(spark, tmp_path, checkpoint, output):
    file = Inbox(tmp_path, "n int").land_rows(*((n,) for n in range(90)))
    source = RecordedTable(str(file), batches=3, where="n >= 30")
    first_run = copy(spark, source, FileSink(output, "parquet"), checkpoint=checkpoint)
    assert [batch.input_rows for batch in first_run.drain()] == [20, 20, 20]
    second_run = copy(spark, source, FileSink(output, "parquet"), checkpoint=checkpoint)
    assert collect_tuples(second_run.result()) == [(n,) for n in range(30, 90)]


def test_multi_file_table_is_read_in_place(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path, "n int")
    for n in range(6):
        inbox.land_rows((n,))
    job = copy(
        spark,
        RecordedTable(str(inbox.folder), batches=3),
        FileSink(output, "parquet"),
        checkpoint=checkpoint,
    )
    assert [batch.input_rows for batch in job.drain()] == [2, 2, 2]
    assert not list(Path(checkpoint).rglob("*.parquet"))


def test_recorded_rate_schema_matches_live_rate_source(spark, odd_tables, checkpoint):
    recorded_df = RecordedRate(f"{odd_tables}/rate_ticks.parquet").read(
        spark, checkpoint
    )
    assert recorded_df.dtypes == RateSource(1).read(spark, checkpoint).dtypes


@pytest.fixture
def archive(spark, tmp_path) -> Inbox:
    inbox = Inbox(tmp_path, ARCHIVE_COLUMNS)
    partitions = [("chat", 0), ("chat", 1), ("chatter", 0)]
    inbox.land_rows(
        *(
            make_record(topic, offset, partition=partition)
            for topic, partition in partitions
            for offset in (10, 11, 15)
        )
    )
    return inbox


def get_consumed_offsets(
    spark, archive, checkpoint, starting_offsets, **source_options
) -> list[tuple]:
    source = RecordedTopics(
        str(archive.folder), "chat", starting_offsets, **source_options
    )
    job = copy(
        spark,
        source,
        FileSink(f"{checkpoint}-output", "parquet"),
        checkpoint=checkpoint,
    )
    return collect_tuples(job.result().select("partition", "offset"))


@pytest.mark.parametrize(
    ("starting_offsets", "taken"),
    [
        ("earliest", [(0, 10), (0, 11), (0, 15), (1, 10), (1, 11), (1, 15)]),
        ("latest", []),
        ('{"chat": {"0": 12, "1": -1}}', [(0, 15)]),
        ({"chat": {0: 16}, "chatter": {0: 0}}, [(1, 10), (1, 11), (1, 15)]),
    ],
)
def test_starting_offsets_apply_to_the_first_run_only(
    spark, archive, checkpoint, starting_offsets, taken
):
    assert get_consumed_offsets(spark, archive, checkpoint, starting_offsets) == taken
    archive.land_rows(
        make_record("chat", 16),
        make_record("chat", 16, partition=1),
        make_record("chat", 0, partition=2),
    )
    offsets_after_restart = get_consumed_offsets(
        spark, archive, checkpoint, {"chat": {0: 99, 1: -1}}
    )
    assert offsets_after_restart == sort_rows([*taken, (0, 16), (1, 16), (2, 0)])


@pytest.mark.parametrize(
    ("start", "status", "taken"),
    [(9, "expired", [(0, 10), (0, 11), (0, 15)]), (17, "ahead", [])],
)
def test_data_loss_raises_unless_fail_on_data_loss_is_disabled(
    spark, archive, checkpoint, start, status, taken
):
    offsets = {"chat": {0: start, 1: -1}}
    with pytest.raises(DataLossError, match=rf"chat/0 \({status}\)"):
        get_consumed_offsets(spark, archive, checkpoint, offsets)
    assert (
        get_consumed_offsets(
            spark, archive, checkpoint, offsets, fail_on_data_loss=False
        )
        == taken
    )


def test_each_non_empty_delivery_produces_one_micro_batch(
    spark, tmp_path, checkpoint, output
):
    df = make_df(
        spark, [(35,), (None,), (1,), (30,), (9,), (20,)], "n int"
    ).repartition(4)
    deliveries = Deliveries(df, col("n"), [10, 20, 30], str(tmp_path / "deliveries"))
    job = copy(spark, deliveries, BatchFolderSink(output), checkpoint=checkpoint)
    assert [batch.input_rows for batch in deliveries.feed(job)] == [2, 1, 3]
    actual_df = job.output().select("n", deliveries.number_of(col("batch_id")))
    assert dict(collect_tuples(actual_df)) == {1: 1, 9: 1, 20: 3, 30: 4, 35: 4, None: 4}


def test_writes_one_file_per_delivery_with_thousands_of_boundaries(spark, tmp_path):
    positions = [-1, 0, 1, 2, 4094, 4095, 4096, 8191, 8192, 9997, 9998, 9999]
    df = make_df(spark, zip(positions * 40), "n int").repartition(8)
    deliveries = Deliveries(df, col("n"), range(0, 10_000, 2), str(tmp_path))
    staged_df = spark.read.parquet(str(tmp_path / "waiting"))
    assert dict(collect_tuples(staged_df)) == {n: n // 2 + 2 for n in positions}
    assert len(staged_df.inputFiles()) == len(deliveries.numbers)
