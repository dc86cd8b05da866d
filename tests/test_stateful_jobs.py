"""Tests for stateful streaming jobs with late data, batch replays and restarts."""

import random
from collections import Counter
from pathlib import Path

import pytest

from rillworks.functions.times import HOUR, MINUTE
from rillworks.operators.delivery import reconcile_events
from rillworks.operators.messages import ARCHIVE_COLUMNS
from rillworks.operators.sessions import make_sender_sessionizer
from rillworks.plans.recordings import TABLES
from rillworks.sinks import BatchFolderSink, FileSink, TableSink
from rillworks.streaming import keyed_topics, topics, word_counts
from rillworks.streaming.quarantine import ingest_log_lines
from rillworks.streaming.settings import session_settings
from tests.support import (
    Inbox,
    monday_plus,
    count_words,
    delete_last_commit,
    make_df,
    sort_rows,
    make_record,
    collect_tuples,
)


@pytest.fixture
def records(spark, tmp_path) -> Inbox:
    return Inbox(tmp_path / "records", ARCHIVE_COLUMNS)


@pytest.fixture
def lines(spark, tmp_path) -> Inbox:
    return Inbox(tmp_path / "lines", "time timestamp, text string")


def run_with_crash_and_replay(job, inbox: Inbox, *rows) -> list[tuple]:
    """Process ``rows``, simulate a crash before the last commit, and return the output after the replay."""
    inbox.land_rows(*rows)
    job.drain()
    delete_last_commit(job.checkpoint)
    return collect_tuples(job.result())


def make_note_record(key: bytes, hour: int, text: str | None) -> tuple:
    return make_record("notes", hour, text, key=key, ts=monday_plus(hours=hour))


def test_upsert_keeps_latest_value_and_ignores_records_older_than_tombstone(
    spark, records, checkpoint, output
):
    sink = TableSink(output, "parquet")
    job = keyed_topics.upsert_latest(
        records.stream(spark, checkpoint), sink, checkpoint=checkpoint
    )

    def upsert_and_read(*rows):
        return {
            row[0]: row[1] for row in run_with_crash_and_replay(job, records, *rows)
        }

    assert upsert_and_read(
        make_note_record(b"a", 2, "two"),
        make_note_record(b"", 1, ""),
        make_note_record(None, 1, "ignored"),
    ) == {b"a": b"two", b"": b""}
    assert upsert_and_read(
        make_note_record(b"a", 1, "one"), make_note_record(b"", 5, None)
    ) == {b"a": b"two"}
    assert upsert_and_read(
        make_note_record(b"", 4, "too old"), make_note_record(b"a", 3, "three")
    ) == {b"a": b"three"}


def test_updates_and_deletes_retract_word_counts(spark, records, checkpoint, output):
    job = keyed_topics.count_latest_words(
        records.stream(spark, checkpoint), output, checkpoint=checkpoint
    )
    assert run_with_crash_and_replay(
        job, records, make_note_record(b"a", 2, "x x y"), make_note_record(b"b", 2, "x")
    ) == [("x", 3, 2), ("y", 1, 1)]
    assert run_with_crash_and_replay(
        job,
        records,
        make_note_record(b"a", 3, "x z"),
        make_note_record(b"b", 1, "too old"),
    ) == [("x", 2, 2), ("z", 1, 1)]
    assert run_with_crash_and_replay(
        job,
        records,
        make_note_record(b"a", 4, None),
        make_note_record(b"b", 3, "x x"),
        make_note_record(b"a", 3, "x z"),
    ) == [("x", 2, 1)]


def test_deduplicates_across_batches_and_restarts(spark, records, checkpoint, output):
    job = topics.deduplicate_messages(
        records.stream(spark, checkpoint),
        BatchFolderSink(output),
        checkpoint=checkpoint,
    )
    first_batch = [
        make_record("t", 1, "a"),
        make_record("t", 1, "a"),
        make_record("t", 2, None),
        make_record("t", 3, ""),
    ]
    expected = [("t", None, value, monday_plus(), 0) for value in (b"a", None, b"")]
    assert run_with_crash_and_replay(job, records, *first_batch) == sort_rows(expected)
    resent_record = make_record("t", 9, "a", partition=4)
    later_record = make_record("t", 10, "a", ts=monday_plus(microseconds=1))
    assert run_with_crash_and_replay(
        job, records, *first_batch, resent_record, later_record
    ) == sort_rows([*expected, ("t", None, b"a", monday_plus(microseconds=1), 1)])


def test_deduplication_state_does_not_grow_with_payload_size(
    spark, records, checkpoint, output
):
    job = topics.deduplicate_messages(
        records.stream(spark, checkpoint),
        FileSink(output, "parquet"),
        checkpoint=checkpoint,
    )
    payload = random.Random(0).randbytes(2_000_000)
    near_duplicates = (
        make_record("t", 2, b"b", key=b"a"),
        make_record("t", 3, b"ab", key=b""),
        make_record("ta", 4, b"b", key=b""),
    )
    assert (
        len(
            run_with_crash_and_replay(
                job,
                records,
                make_record("t", 0, payload),
                make_record("t", 1, payload),
                *near_duplicates,
            )
        )
        == 4
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(checkpoint).rglob("*")
            if file.is_file()
        )
        < 200_000
    )


def make_notes_df(spark, num_rows: int):
    columns = (
        "CAST(CAST(id AS STRING) AS BINARY) msg_key",
        "unhex(md5(msg_key)) msg_value",
        "id msg_offset",
    )
    return spark.range(num_rows).selectExpr(
        *columns, "timestamp_seconds(0) msg_ts", "0 partition_no"
    )


def test_lookup_without_broadcast_shuffles_few_unmatched_rows(spark, output):
    keyed_topics.latest_by_bucket(make_notes_df(spark, 300_000)).write.parquet(output)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        matched_df = keyed_topics.lookup_stored_versions(
            make_notes_df(spark, 20_000), spark.read.parquet(output)
        )
        assert sorted(row.msg_offset for row in matched_df.collect()) == list(
            range(20_000)
        )
    plan_node = matched_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert (
        20_000 <= plan_node.metrics().apply("shuffleRecordsWritten").value() <= 21_000
    )


def test_single_key_lookup_skips_most_stored_rows(spark, output):
    keyed_topics.latest_by_bucket(make_notes_df(spark, 300_000)).write.parquet(output)
    matched_df = keyed_topics.lookup_stored_versions(
        make_notes_df(spark, 1), spark.read.parquet(output)
    )
    assert [row.msg_offset for row in matched_df.collect()] == [0]
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert "parquet" in scan.nodeName()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 300_000 / 10


def test_late_record_merges_sessions_and_duplicate_is_counted_once(
    spark, records, checkpoint, output
):
    sessionizer = make_sender_sessionizer(30 * MINUTE)
    job = topics.track_senders(
        records.stream(spark, checkpoint), sessionizer, output, checkpoint=checkpoint
    )
    first, middle, last = (
        make_record("chat", n, "a b", key=b"k", ts=monday_plus(minutes=10 + 30 * n))
        for n in range(3)
    )
    run_with_crash_and_replay(job, records, first, last)
    assert sessionizer.join_slots(job.output()).count() == 2
    run_with_crash_and_replay(job, records, middle, first)
    assert collect_tuples(sessionizer.join_slots(job.output())) == [
        (b"k", monday_plus(minutes=10), monday_plus(minutes=70), 3, 6)
    ]


def test_events_are_reconciled_regardless_of_arrival_gap(
    spark, tmp_path, records, checkpoint, output
):
    file_inbox = Inbox(tmp_path / "files", TABLES["json_lines"])
    streams = file_inbox.stream(spark, checkpoint), records.stream(spark, checkpoint)
    job = topics.track_events(*streams, output, checkpoint=checkpoint)
    event_record = make_record("applog", 1, '{"event_id":5}')
    run_with_crash_and_replay(job, records, event_record)
    records.land_rows(
        event_record,
        make_record("applog", 2, '{"event_id":5}', ts=monday_plus(hours=1)),
    )
    run_with_crash_and_replay(
        job, file_inbox, ("a.json", 1, monday_plus(days=400), '{"event_id":5}')
    )
    assert collect_tuples(reconcile_events(job.output())) == [
        (5, 1, 2, monday_plus(days=400), monday_plus(), 400 * 86_400_000)
    ]


def test_late_row_updates_its_event_time_window(spark, lines, checkpoint, output):
    sink = TableSink(output, "parquet")
    job = word_counts.windowed_word_count(
        lines.stream(spark, checkpoint), "time", sink, checkpoint=checkpoint
    )
    assert run_with_crash_and_replay(
        job, lines, (monday_plus(minutes=59), "a"), (monday_plus(days=90), "a")
    ) == [(monday_plus(), "a", 1), (monday_plus(days=90), "a", 1)]
    assert run_with_crash_and_replay(job, lines, (monday_plus(), "a a")) == [
        (monday_plus(), "a", 3),
        (monday_plus(days=90), "a", 1),
    ]


def test_closed_window_is_appended_and_evicted_from_state(
    spark, lines, checkpoint, output
):
    sink = FileSink(output, "parquet")
    job = word_counts.watermarked_word_count(
        lines.stream(spark, checkpoint), "time", sink, checkpoint=checkpoint
    )
    assert (
        run_with_crash_and_replay(
            job,
            lines,
            (monday_plus(), "old"),
            (monday_plus(minutes=90, microseconds=-1), "new"),
        )
        == []
    )
    assert run_with_crash_and_replay(
        job, lines, (monday_plus(minutes=59), "old"), (monday_plus(minutes=90), "new")
    ) == [(monday_plus(), "old", 2)]
    assert collect_tuples(job.state().select("key.word", "value.count")) == [("new", 2)]
    assert run_with_crash_and_replay(job, lines, (monday_plus(days=1), "next")) == [
        (monday_plus(), "old", 2),
        (monday_plus(hours=1), "new", 2),
    ]


def test_watermark_closes_pre_epoch_windows(spark, lines, checkpoint, output):
    sink = FileSink(output, "parquet")
    pre_epoch_times = [monday_plus(days=-40_000), monday_plus(days=-20_151)]
    job = word_counts.watermarked_word_count(
        lines.stream(spark, checkpoint), "time", sink, checkpoint=checkpoint
    )
    assert pre_epoch_times[1].year == 1969
    for event_time in pre_epoch_times:
        lines.land_rows((event_time, "old"))
    assert run_with_crash_and_replay(job, lines, (monday_plus(), "new")) == [
        (event_time, "old", 1) for event_time in pre_epoch_times
    ]


def test_idle_words_expire_from_state_and_counts_reset(spark, lines, checkpoint):
    stream = lines.stream(spark, checkpoint)
    job = word_counts.expiring_word_count(
        stream, "time", checkpoint=checkpoint, idle_seconds=12 * HOUR
    )
    noon = monday_plus(hours=12)
    after_timeout = monday_plus(hours=12, microseconds=1)
    run_with_crash_and_replay(job, lines, (monday_plus(), "kept idle back"))
    expected_at_noon = [
        ("back", 1, monday_plus(), monday_plus()),
        ("idle", 1, monday_plus(), monday_plus()),
        ("kept", 2, monday_plus(), noon),
    ]
    assert run_with_crash_and_replay(job, lines, (noon, "kept")) == expected_at_noon
    assert run_with_crash_and_replay(job, lines, (after_timeout, "back")) == [
        ("back", 1, after_timeout, after_timeout),
        ("kept", 2, monday_plus(), noon),
    ]


def test_backfill_and_live_batches_are_counted_exactly_once(
    spark, lines, checkpoint, output
):
    archive_df = make_df(spark, [("a b a",)], "text string")
    job = word_counts.backfilled_word_count(
        archive_df, lines.stream(spark, checkpoint), output, checkpoint=checkpoint
    )
    assert collect_tuples(job.result()) == [("a", 2, 2), ("b", 1, 1)]
    assert run_with_crash_and_replay(job, lines, (monday_plus(), "a c")) == [
        ("a", 2, 3),
        ("b", 1, 1),
        ("c", 0, 1),
    ]


def test_leaderboard_matches_full_ranking_after_each_batch(
    spark, tmp_path, checkpoint, output
):
    rng = random.Random(5)
    inbox = Inbox(tmp_path, "topic string, text string")
    job = word_counts.leaderboard(
        inbox.stream(spark, checkpoint), output, checkpoint=checkpoint, places=3
    )
    vocabulary = {"busy": [*"abcdeéZ", ""], "quiet": [*"abcdeéZ", ""], "blank": [""]}
    counts = {topic: Counter() for topic in vocabulary}
    for topics_in_batch in (
        ["busy", "quiet", "blank"],
        ["busy"],
        ["busy", "blank"],
        ["quiet", "busy"],
    ):
        rows = [
            (topic, " ".join(rng.choices(vocabulary[topic], k=9)))
            for topic in topics_in_batch
        ]
        expected = []
        for topic, text in rows:
            counts[topic] += count_words([text])
            del counts[topic][""]
        for topic, frequencies in counts.items():
            top_words = sorted(
                frequencies, key=lambda word: (-frequencies[word], word.encode())
            )[:3]
            for rank, word in enumerate(top_words, start=1):
                expected.append(
                    (
                        topic,
                        rank,
                        word,
                        frequencies[word],
                        frequencies[word] / frequencies.total(),
                        frequencies.total(),
                    )
                )
        assert run_with_crash_and_replay(job, inbox, *rows) == sort_rows(expected)


def test_each_line_is_either_loaded_or_quarantined(spark, tmp_path, checkpoint):
    inbox = Inbox(tmp_path, TABLES["json_lines"])
    events_path = str(tmp_path / "events")
    quarantine_path = str(tmp_path / "bad")
    job = ingest_log_lines(
        inbox.stream(spark, checkpoint),
        events_path,
        quarantine_path,
        checkpoint=checkpoint,
    )
    # Both log lines are synthetic; the second is deliberately truncated.
    valid_line = (
        '{"event_id":1,"ts":"2025-03-03T05:30:00+05:30","status":"n/a","message":"hi"}'
    )
    truncated_line = '{"event_id":2,"ts'
    assert (
        len(
            run_with_crash_and_replay(
                job,
                inbox,
                ("a.json", 1, monday_plus(), valid_line),
                ("a.json", 2, monday_plus(), truncated_line),
            )
        )
        == 2
    )
    loaded_df = spark.read.parquet(events_path).select(
        "line_no", "event_id", "ts", "status", "message"
    )
    assert collect_tuples(loaded_df) == [(1, 1, monday_plus(), None, "hi")]
    quarantined_df = spark.read.parquet(quarantine_path).select(
        "file_path", "line_no", "line_text", "outcome"
    )
    assert collect_tuples(quarantined_df) == [
        ("a.json", 2, truncated_line, "malformed")
    ]


def test_fan_out_partitions_by_topic_and_day(spark, records, checkpoint, output):
    job = topics.fan_out(
        records.stream(spark, checkpoint), output, checkpoint=checkpoint
    )
    rows = [
        make_record("chat", 1, b"\xff", key=b""),
        make_record("chat", 2, None, ts=monday_plus(microseconds=-1)),
        make_record("007", 1, "x"),
    ]
    run_with_crash_and_replay(job, records, *rows)
    assert collect_tuples(
        job.output().select(job.rows.drop("msg_day").columns)
    ) == sort_rows(rows)
    assert {
        str(folder.relative_to(output)) for folder in Path(output).glob("topic=*/*")
    } == {
        "topic=007/msg_day=2025-03-03",
        "topic=chat/msg_day=2025-03-02",
        "topic=chat/msg_day=2025-03-03",
    }


def test_fan_out_limits_file_count_for_unordered_input(
    spark, records, checkpoint, output
):
    repartitioned_df = records.stream(spark, checkpoint).repartition(8)
    records.land_rows(
        *(make_record("chat", n, ts=monday_plus(days=n % 3)) for n in range(300))
    )
    assert (
        topics.fan_out(
            repartitioned_df, output, checkpoint=checkpoint, files_per_folder=2
        )
        .result()
        .count()
        == 300
    )
    assert 3 <= len(list(Path(output).glob("topic=chat/*/*.parquet"))) <= 6
