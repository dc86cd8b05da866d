"""Tests for small-file compaction."""

from datetime import date
from pathlib import Path

import pytest

from rillworks.storage import Folder
from rillworks.streaming import compaction as module
from rillworks.streaming.compaction import Compaction
from tests.support import Inbox, monday_plus, sort_rows, collect_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
INPUT_BATCHES = [
    [(monday_plus(hours=n), "same"), (monday_plus(hours=n), "same")] for n in range(8)
]
INPUT_BATCHES.append(
    [
        (monday_plus(days=1, microseconds=-1), ""),
        (monday_plus(days=1), None),
        (None, "undated"),
    ]
)


@pytest.fixture
def small_files(spark, tmp_path) -> Inbox:
    inbox = Inbox(tmp_path, "time timestamp, text string")
    for rows in INPUT_BATCHES:
        inbox.land_rows(*rows)
    return inbox


def read_compacted_rows(spark, compaction: Compaction) -> list[tuple]:
    return collect_tuples(compaction.output(spark).drop("day"))


def test_writes_one_file_per_day_and_reruns_incrementally(spark, small_files, output):
    compaction = Compaction(str(small_files.folder), output, "time", "day")
    rows = sum(INPUT_BATCHES, [])
    for _ in range(2):
        assert collect_tuples(compaction.run(spark)) == sort_rows(
            [(MONDAY, 17, 9, 1), (TUESDAY, 1, 1, 1), (None, 1, 1, 1)]
        )
        assert read_compacted_rows(spark, compaction) == sort_rows(rows)
    assert len(list(Path(output).glob("day=2025-03-03/*.parquet"))) == 1

    small_files.land_rows((monday_plus(), "late"))
    assert (MONDAY, 18, 10, 2) in collect_tuples(compaction.run(spark))
    assert read_compacted_rows(spark, compaction) == sort_rows(
        [*rows, (monday_plus(), "late")]
    )
    assert len(list(small_files.folder.iterdir())) == len(INPUT_BATCHES) + 1


def test_splits_oversized_partition_without_increasing_file_count(
    spark, small_files, output
):
    compaction = Compaction(
        str(small_files.folder), output, "time", "day", target_file_bytes=1
    )
    file_counts = {
        day: (before, after)
        for day, _, before, after in collect_tuples(compaction.run(spark))
    }
    assert 1 < file_counts[MONDAY][1] <= file_counts[MONDAY][0]
    assert file_counts[TUESDAY] == (1, 1)
    assert read_compacted_rows(spark, compaction) == sort_rows(sum(INPUT_BATCHES, []))


def test_does_not_publish_when_rows_are_missing(
    spark, small_files, output, monkeypatch
):
    compaction = Compaction(str(small_files.folder), output, "time", "day")
    real_with_origin = module._with_origin
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="not published"
    ):
        patch.setattr(
            module,
            "_with_origin",
            lambda df, only_files: real_with_origin(df, only_files).filter(
                "text = 'same'"
            ),
        )
        compaction.run(spark)
    assert read_compacted_rows(spark, compaction) == []
    compaction.run(spark)
    assert read_compacted_rows(spark, compaction) == sort_rows(sum(INPUT_BATCHES, []))


def test_recovers_from_interrupted_run(spark, small_files, output, monkeypatch):
    compaction = Compaction(str(small_files.folder), output, "time", "day")
    real_move_to = Folder.move_to

    def fail_after_one_move(folder, target):
        real_move_to(folder, target)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Folder, "move_to", fail_after_one_move)
        compaction.run(spark)
    compaction.run(spark)
    assert read_compacted_rows(spark, compaction) == sort_rows(sum(INPUT_BATCHES, []))
