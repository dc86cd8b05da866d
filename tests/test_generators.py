"""Test the load generators' sampling, rate control and output."""

import hashlib
import time
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rillworks import copy, generate_files, generate_messages
from rillworks.operators.load import (
    built_in_corpus,
    sample_lines,
    index_corpus,
    read_corpus,
)
from rillworks.plans import load_trials
from rillworks.sinks import FileSink, MessageFolderSink, Sink, TimeFolderSink
from rillworks.sources import BurstSource, RateSource
from rillworks.storage import Folder
from rillworks.streaming.progress import Batch
from rillworks.streaming.trial import (
    run_live_load_test,
    build_load_report,
    run_recorded_load_test,
)
from tests.support import (
    Inbox,
    monday_plus,
    delete_last_commit,
    make_df,
    sort_rows,
    collect_tuples,
)

LINES = ["first", "", "third line", "first"]


@pytest.fixture
def corpus(spark):
    lines = [(70, "first"), (2, " first\t"), (5, " "), (9, "third line ")]
    return make_df(spark, lines, "line_no bigint, line_text string")


@pytest.fixture
def ticks(spark, tmp_path) -> Inbox:
    return Inbox(tmp_path, "timestamp timestamp, value bigint")


def expected_line(tick: int, seed: int = 42) -> str:
    return LINES[
        int(hashlib.md5(f"{seed}:{tick}".encode()).hexdigest()[:8], 16) % len(LINES)
    ]


def read_output_files(root: str) -> dict[Path, list[str]]:
    files = [path.relative_to(root) for path in Path(root).rglob("*.txt")]
    return {
        file: Path(root, file).read_text().splitlines()
        for file in files
        if not file.parts[0].startswith("_")
    }


def test_writes_files_to_nested_utc_folders_within_line_limit(
    spark, corpus, ticks, checkpoint, output
):
    job = generate_files(
        spark,
        output,
        corpus=corpus,
        lines_per_file=4,
        folder_pattern="yyyy/MM-dd HH+",
        ticks=ticks.source("parquet"),
        checkpoint=checkpoint,
    )
    ticks.land_rows(*((monday_plus(minutes=6 * n), n) for n in range(15)))
    ticks.land_rows(*((monday_plus(minutes=6 * n), n) for n in range(15, 30)))
    job.drain()
    before_replay = read_output_files(output)
    delete_last_commit(checkpoint)

    expected = sort_rows(
        (f"2025/03-03 {n // 10:02}+", expected_line(n)) for n in range(30)
    )
    assert collect_tuples(job.result()) == expected
    assert read_output_files(output) == before_replay
    assert (
        sort_rows(
            (str(file.parent), line)
            for file, lines in before_replay.items()
            for line in lines
        )
        == expected
    )
    assert max(map(len, before_replay.values())) == 4


def test_crash_during_file_move_causes_no_data_loss_or_duplicates(
    spark, corpus, ticks, checkpoint, output, monkeypatch
):
    source = ticks.source("parquet")
    job = generate_files(
        spark,
        output,
        corpus=corpus,
        lines_per_file=9,
        ticks=source,
        checkpoint=checkpoint,
    )
    ticks.land_rows(*((monday_plus(hours=n), n) for n in range(3)))
    original_move = Folder.move_to

    def fail_after_one_move(folder, target):
        original_move(folder, target)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(Folder, "move_to", fail_after_one_move)
        job.drain()
    assert len(read_output_files(output)) == 1
    assert collect_tuples(job.result()) == [
        (f"2025-03-03-{n:02}", expected_line(n)) for n in range(3)
    ]


def test_bulk_move_into_existing_folder_avoids_per_file_driver_calls(
    spark, output, monkeypatch
):
    lines = spark.range(2000).select(
        lit(monday_plus()).alias("timestamp"), col("id").cast("string").alias("value")
    )
    sink = TimeFolderSink(output, 1, "%F é+%%")
    staging_dir = Folder(spark, output) / "_drafts"
    sink.land(lines.limit(1), staging_dir / "0")
    monkeypatch.delattr(Folder, "move_to")
    sink.land(lines, staging_dir / "1")
    output_files = read_output_files(output)
    assert Counter(str(file.parent) for file in output_files) == {
        "2025-03-03 é+%": 2001
    }

    # Simulate an executor lost mid-task by moving some files back to staging.
    (staged_partition,) = Path(output).glob("_drafts/1/*/folder=*")
    for file in [file for file, (line,) in output_files.items() if line.endswith("7")]:
        Path(output, file).rename(staged_partition / file.name)
    sink.land(lines, staging_dir / "1")
    assert read_output_files(output) == output_files


def test_both_generators_default_to_built_in_corpus(
    spark, ticks, larger_recorded_tables, checkpoint, output
):
    lines = {row.line_text for row in built_in_corpus(spark).collect()}
    assert len(lines) == 528
    assert all(line and line == line.strip() for line in lines)

    generated = collect_tuples(
        load_trials.generate_default_load(spark, larger_recorded_tables)
    )
    times = collect_tuples(
        spark.read.parquet(f"{larger_recorded_tables}/rate_ticks.parquet").select(
            "tick_ts"
        )
    )
    assert Counter(folder for folder, _ in generated) == Counter(
        f"{time:%Y/%m/%d/%Hh}" for (time,) in times
    )
    assert (
        500
        < len({line for _, line in generated})
        == len({line for _, line in generated} & lines)
    )

    ticks.land_rows((monday_plus(), 0))
    job = generate_messages(
        spark,
        MessageFolderSink(output),
        ticks=ticks.source("parquet"),
        checkpoint=checkpoint,
    )
    assert job.result().first().value in lines


@pytest.mark.parametrize("pattern", ["%Y/%U", "%Y%"])
def test_rejects_unsupported_strftime_directive(pattern):
    with pytest.raises(ValueError, match="is not supported; use %Y"):
        TimeFolderSink("/load", 1, pattern)


def test_live_generation_fills_every_file_to_line_limit(
    spark, corpus, checkpoint, output
):
    job = generate_files(
        spark,
        output,
        corpus=corpus,
        lines_per_file=7,
        seconds_per_file=0.4,
        checkpoint=checkpoint,
    )
    job.run_until(lambda batches: batches.input_rows >= 6)
    line_counts = [len(lines) for lines in read_output_files(output).values()]
    assert len(line_counts) >= 5
    assert set(line_counts) == {7}


@pytest.mark.parametrize(
    ("seconds_per_burst", "ticks_per_minute", "bursts"),
    [(0.4, 180, 150), (2.5, 60, 24), (1, 60, 60)],
)
def test_burst_source_supports_fractional_intervals(
    spark, seconds_per_burst, ticks_per_minute, bursts
):
    ticks_df = spark.range(ticks_per_minute).select(
        lit(monday_plus()).alias("timestamp"), col("id").alias("value")
    )
    counters = [
        row.value
        for row in BurstSource(3, seconds_per_burst).bursts(ticks_df).collect()
    ]
    assert sorted(counters) == list(range(3 * bursts))


def test_messages_are_raw_lines_determined_by_seed(spark, corpus, checkpoint, output):
    sink = MessageFolderSink(output)
    job = generate_messages(
        spark, sink, corpus=corpus, records_per_second=40, seed=7, checkpoint=checkpoint
    )
    job.run_until(lambda batches: batches.input_rows >= 40)
    messages = dict(collect_tuples(job.output().select("tick", "value")))
    assert len(messages) >= 40
    assert messages == {
        tick: expected_line(tick, seed=7) for tick in range(len(messages))
    }


def test_sampling_is_uniform(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("".join(f" line {n}\n" for n in range(10)))
    indexed_corpus = index_corpus(read_corpus(spark, str(tmp_path / "corpus.txt")))
    assert collect_tuples(indexed_corpus) == [(n, f"line {n}") for n in range(10)]
    ticks = spark.range(20_000).select(
        lit(monday_plus()).alias("timestamp"), col("id").alias("value")
    )
    counts = Counter(row.value for row in sample_lines(ticks, indexed_corpus).collect())
    assert list(counts.values()) == pytest.approx([2000] * 10, rel=0.08)


def test_rejects_empty_corpus(spark, corpus, checkpoint, output):
    empty_df = corpus.limit(0)
    with pytest.raises(ValueError, match="corpus must have between 1 and"):
        generate_files(
            spark,
            output,
            corpus=empty_df,
            lines_per_file=1,
            seconds_per_file=1,
            checkpoint=checkpoint,
        )


@pytest.mark.parametrize(
    "pace", [{}, {"records_per_second": 5, "ticks": RateSource(5)}]
)
def test_requires_exactly_one_rate_option(spark, corpus, checkpoint, output, pace):
    with pytest.raises(ValueError, match="records_per_second"):
        generate_messages(
            spark,
            MessageFolderSink(output),
            corpus=corpus,
            checkpoint=checkpoint,
            **pace,
        )


def test_sustained_rate_is_highest_rate_processed_within_interval(spark):
    batches = [
        Batch(0, 100, 3.0),
        Batch(1, 200, 1.0),
        Batch(2, 400, 2.0),
        Batch(3, 800, 4.0),
    ]
    report = build_load_report(spark, batches, interval_seconds=2)
    assert collect_tuples(report.drop("input_rows", "seconds", "limit_found")) == [
        (0, 50.0, 100 / 3, False, 200.0),
        (1, 100.0, 200.0, True, 200.0),
        (2, 200.0, 200.0, True, 200.0),
        (3, 400.0, 200.0, False, 200.0),
    ]


def test_throughput_limit_ignores_warm_up_and_single_slow_batch(spark):
    batches = [
        Batch(0, 900, 0.5),
        Batch(1, 200, 1.0),
        Batch(2, 400, 3.0),
        Batch(3, 400, 3.0),
    ]
    results = [build_load_report(spark, batches[:n], 1).first()[-2:] for n in (1, 3, 4)]
    assert results == [(None, False), (200, False), (200, True)]


class SlowSink(Sink):
    """Sink throttled to 10,000 rows per second."""

    def start(self, df, run):
        def write_batch(batch_df, _):
            start_time = time.monotonic()
            time.sleep(
                max(batch_df.count() / 10_000 + start_time - time.monotonic(), 0)
            )

        return run.writer(df).foreachBatch(write_batch).start()


@pytest.mark.parametrize("n_ticks", [40, 40_000])
def test_load_test_finds_slow_sink_throughput_regardless_of_input_size(
    spark, corpus, checkpoint, n_ticks
):
    ticks = spark.range(n_ticks).select(
        lit(monday_plus()).alias("timestamp"), col("id").alias("value")
    )
    job_factory = partial(copy, spark, sink=SlowSink(), checkpoint=checkpoint)
    first_batch = (
        run_recorded_load_test(
            corpus, job_factory, ticks, seconds=120, interval_seconds=2
        )
        .orderBy("batch_id")
        .first()
    )
    assert first_batch.input_rows == n_ticks
    assert first_batch.limit_found
    assert 5_000 <= first_batch.sustained_per_second <= 10_000


@pytest.mark.parametrize(
    ("tables", "seconds", "n_ticks"), [("odd_tables", 0, 400), ("empty_streams", 60, 0)]
)
def test_load_test_reports_no_limit_for_zero_duration_or_empty_input(
    spark, request, tables, seconds, n_ticks
):
    report = load_trials.sink_load_trial(
        spark, request.getfixturevalue(tables), seconds
    )
    assert collect_tuples(
        report.select("input_rows", "sustained_per_second", "limit_found")
    ) == [(n_ticks, None, False)]


def test_live_load_test_ramps_up_copy_job_input_rate(spark, corpus, checkpoint, output):
    job_factory = partial(
        copy, spark, sink=FileSink(output, "parquet"), checkpoint=checkpoint
    )
    report = run_live_load_test(
        corpus, job_factory, peak_rows_per_second=900, seconds=8
    )
    ticks = spark.read.parquet(output).orderBy("tick").collect()
    rows_per_second = Counter(
        int((tick.timestamp - ticks[0].timestamp).total_seconds()) for tick in ticks
    )
    assert [rows_per_second[second] for second in range(3)] == [100, 200, 300]
    assert 600 <= sum(batch.input_rows for batch in report.collect()) <= len(ticks)
