"""Tests for the word count job: tokenization, output modes and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rillworks import word_count
from rillworks.sinks import (
    BatchFolderSink,
    ConsoleSink,
    FileSink,
    MessageFolderSink,
    TableSink,
)
from rillworks.streaming.word_counts import last_published_counts
from tests.support import (
    Inbox,
    count_words,
    delete_last_commit,
    sort_rows,
    collect_tuples,
)


def make_word_count_job(spark, inbox, sink, checkpoint, **options):
    return word_count(
        spark,
        inbox.source(),
        sink,
        **{"text_expression": "value", "checkpoint": checkpoint, **options},
    )


def test_splits_words_on_single_spaces_only(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_rows(("a b a",), ("a  b",), (" A a, ",), ("",), (None,), ("a\tb\nc",))
    sink = TableSink(output, "parquet")
    job = word_count(
        spark,
        inbox.source("parquet"),
        sink,
        text_expression="value",
        checkpoint=checkpoint,
    )
    assert dict(collect_tuples(job.result())) == {
        "": 4,
        "A": 1,
        "a": 3,
        "a,": 1,
        "b": 2,
        "a\tb\nc": 1,
    }


@pytest.mark.parametrize(
    ("expression", "counts"),
    [
        ("number", {"7": 2}),
        ("payload", {"x": 1, "\N{REPLACEMENT CHARACTER}": 2}),
        (
            "CASE WHEN length(payload) > 1 THEN concat(number, ' long') END",
            {"7": 1, "long": 1},
        ),
    ],
)
def test_text_expression_accepts_scalar_expressions(
    spark, tmp_path, checkpoint, output, expression, counts
):
    inbox = Inbox(tmp_path, "number int, payload binary")
    # These synthetic payloads deliberately contain invalid UTF-8.
    inbox.land_rows((7, b"x \xff"), (7, b"\xfe"))
    sink = TableSink(output, "parquet")
    job = word_count(
        spark,
        inbox.source("parquet"),
        sink,
        text_expression=expression,
        checkpoint=checkpoint,
    )
    assert dict(collect_tuples(job.result())) == counts


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "missing_column",
        "upper(",
        "max(value)",
        "explode(array(value))",
        "split(value, ' ')",
    ],
)
def test_rejects_invalid_expression_before_query_starts(
    spark, tmp_path, checkpoint, expression
):
    with pytest.raises(ValueError, match="text_expression"):
        make_word_count_job(
            spark,
            Inbox(tmp_path),
            ConsoleSink(),
            checkpoint,
            text_expression=expression,
        )
    assert not Path(checkpoint).exists()


def test_rejects_append_mode_with_descriptive_error(spark, tmp_path, checkpoint):
    with pytest.raises(ValueError, match="no count is ever final"):
        make_word_count_job(
            spark, Inbox(tmp_path), ConsoleSink(), checkpoint, output_mode="Append"
        )


def test_expression_error_propagates_to_caller(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_text("made to fail\n")
    job = make_word_count_job(
        spark,
        inbox,
        BatchFolderSink(output),
        checkpoint,
        text_expression="raise_error(value)",
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job.drain()


@pytest.mark.parametrize(
    ("mode", "emitted"),
    [
        ("update", [{"a": 2, "b": 1}, {"b": 2, "c": 1}, {"a": 3}]),
        (
            "complete",
            [{"a": 2, "b": 1}, {"a": 2, "b": 2, "c": 1}, {"a": 3, "b": 2, "c": 1}],
        ),
    ],
)
def test_counts_survive_replay_and_restart_in_each_output_mode(
    spark, tmp_path, checkpoint, output, mode, emitted
):
    inbox = Inbox(tmp_path)
    job = make_word_count_job(
        spark,
        inbox,
        FileSink(output, "json"),
        checkpoint,
        output_mode=mode,
        trigger_seconds=2,
    )
    first_file = inbox.land_text("a b a\n")
    inbox.land_text("b c\n")
    job.drain()
    delete_last_commit(checkpoint)
    first_file.write_text("never read again\n")
    inbox.land_text("a\n")
    expected = [
        (word, count, batch_id)
        for batch_id, counts in enumerate(emitted)
        for word, count in counts.items()
    ]
    assert collect_tuples(job.result()) == sort_rows(expected)


def test_changed_counts_are_published_as_json(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_text("a b a\n")
    inbox.land_text("a\n")
    messages_df = make_word_count_job(
        spark, inbox, MessageFolderSink(output), checkpoint, output_mode="update"
    ).result()
    assert collect_tuples(messages_df) == [
        ('{"word":"a","count":2}', 0),
        ('{"word":"a","count":3}', 1),
        ('{"word":"b","count":1}', 0),
    ]
    assert collect_tuples(last_published_counts(messages_df.union(messages_df))) == [
        ("a", 3),
        ("b", 1),
    ]


def test_state_keeps_all_counts_when_console_output_is_truncated(
    spark, tmp_path, checkpoint
):
    lines = [" ".join(f"w{n}" for n in range(start, start + 300)) for start in (0, 100)]
    inbox = Inbox(tmp_path)
    for line in lines:
        inbox.land_text(line)
    job = make_word_count_job(spark, inbox, ConsoleSink(), checkpoint)
    job.drain()
    assert dict(
        collect_tuples(job.state().select("key.word", "value.count"))
    ) == count_words(lines)
