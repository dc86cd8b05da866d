"""Tests for long-running job maintenance: progress logging, state rescaling and archive retention."""

import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from rillworks import StreamJob, copy, word_count
from rillworks.operators.messages import ARCHIVE_COLUMNS
from rillworks.sinks import BatchFolderSink, DailyArchive, FileSink, TableSink
from rillworks.streaming.progress_log import ProgressLog
from rillworks.streaming.rescaling import RescalableWordCount
from tests.support import (
    Inbox,
    monday_plus,
    delete_last_commit,
    sort_rows,
    make_record,
    collect_tuples,
)


def test_progress_log_survives_restart_without_duplicating_replayed_batch(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path)
    options = {
        "text_expression": "value",
        "checkpoint": checkpoint,
        "output_mode": "update",
    }
    job = word_count(
        spark, inbox.source(), TableSink(output, "parquet", keys="word"), **options
    )
    job = replace(job, progress_log=str(tmp_path / "log"))
    inbox.land_text("a b a\nc\n")
    inbox.land_text("a d\n")
    job.drain()
    delete_last_commit(checkpoint)
    inbox.land_text("e\n")
    assert collect_tuples(job.result()) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
        ("d", 1),
        ("e", 1),
    ]
    log_entries = [
        row[:5] for row in collect_tuples(spark.read.parquet(job.progress_log))
    ]
    assert log_entries == [(1, 1, 2, 3, 3), (2, 1, 1, 2, 4), (3, 2, 1, 1, 5)]


def test_copy_job_logs_progress_while_running(spark, tmp_path, checkpoint, output):
    inbox, log_dir = Inbox(tmp_path), tmp_path / "log"
    inbox.land_text("a\nb\n")
    with replace(
        copy(spark, inbox.source(), FileSink(output), checkpoint=checkpoint),
        progress_log=str(log_dir),
    ).running():
        deadline = time.monotonic() + 60
        while not list(log_dir.glob("part-*")) and time.monotonic() < deadline:
            time.sleep(0.2)
        assert [
            row[:6] for row in collect_tuples(ProgressLog(spark, str(log_dir)).read())
        ] == [(1, 1, 2, 0, 0, 0)]


def test_rescaled_job_is_independent_of_old_checkpoint_and_does_not_double_count(
    spark, tmp_path, checkpoint
):
    inbox = Inbox(tmp_path, ARCHIVE_COLUMNS)
    old_checkpoint = tmp_path / "old"

    def run_and_collect_counts(counter: RescalableWordCount) -> list[tuple]:
        counter.job(
            inbox.stream(spark, counter.checkpoint),
            BatchFolderSink(f"{counter.checkpoint}-changes"),
        ).drain()
        return collect_tuples(counter.counts().drop("state_partition"))

    def snapshot_old_checkpoint() -> dict[Path, bytes]:
        return {
            file: file.read_bytes()
            for file in old_checkpoint.rglob("*")
            if file.is_file()
        }

    inbox.land_rows(
        make_record("t", 5, "a b"),
        make_record("t", 5, "a b"),
        make_record("u", 9, None),
    )
    original = RescalableWordCount(spark, str(old_checkpoint), 2)
    assert run_and_collect_counts(original) == [("a", 2), ("b", 2)]
    snapshot = snapshot_old_checkpoint()
    rescaled = original.moved_to(checkpoint, 5)
    assert snapshot_old_checkpoint() == snapshot
    with pytest.raises(ValueError, match="not in use"):
        original.moved_to(checkpoint, 5)
    old_checkpoint.rename(tmp_path / "out_of_reach")

    inbox.land_rows(make_record("t", 6, "a c"), make_record("t", 0, "c", partition=1))
    assert collect_tuples(rescaled.carried_offsets()) == [("t", 0, 6), ("u", 0, 10)]
    assert run_and_collect_counts(rescaled) == [("a", 3), ("b", 2), ("c", 2)]
    delete_last_commit(checkpoint)
    assert run_and_collect_counts(RescalableWordCount(spark, checkpoint, 5)) == [
        ("a", 3),
        ("b", 2),
        ("c", 2),
    ]
    assert len(list(Path(checkpoint).glob("state/0/[0-9]*"))) == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_expired_partitions_stay_deleted_and_retained_partitions_are_unchanged(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path, "time timestamp, n int")
    archive = DailyArchive(output, "time")
    cutoff_date = date(2025, 3, 4)
    job = StreamJob(inbox.stream(spark, checkpoint), archive, checkpoint)
    inbox.land_rows(
        (monday_plus(), 1),
        (monday_plus(days=1, microseconds=-1), 2),
        (monday_plus(days=1), 3),
        (None, 4),
    )
    job.drain()
    retained_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(output).glob("day=2025-03-04/*/*")
    }

    assert collect_tuples(archive.expire(spark, job.rows.schema, cutoff_date)) == [
        (date(2025, 3, 3), 2)
    ]
    assert collect_tuples(archive.expire(spark, job.rows.schema, cutoff_date)) == []
    assert not Path(output, "day=2025-03-03").exists()
    delete_last_commit(checkpoint)
    inbox.land_rows((monday_plus(), 5))
    job.drain()
    assert collect_tuples(spark.read.parquet(output).select("n")) == sort_rows(
        [(3,), (4,), (5,)]
    )
    assert (
        {file: file.stat().st_mtime_ns for file in retained_mtimes}
        == retained_mtimes
        != {}
    )

    reopened_archive = DailyArchive(output, "time")
    assert (
        collect_tuples(reopened_archive.expire(spark, job.rows.schema, cutoff_date))
        == []
    )
    assert [
        Path(folder).name
        for folder in reopened_archive.expired_folders(spark, cutoff_date)
    ] == ["day=2025-03-03"]
