"""Test that reports match hand-computed results and do not depend on the batch count. All input is synthetic."""

from datetime import date

import pytest

from rillworks.plans import estimates, load_trials, monitoring, validation, word_trends
from rillworks.sources import RecordedTable
from rillworks.streaming.job import StreamJob
from tests import made_up_tables
from tests.support import monday_plus, sort_rows, make_record, collect_tuples


@pytest.fixture
def report(spark, tmp_path):
    return lambda plan, **rows_by_table: collect_tuples(
        plan(spark, made_up_tables.write(tmp_path, rows_by_table))
    )


def test_throughput(report):
    records = [
        make_record("t", 1, "abc", key=b"k"),
        make_record("t", 2, None, ts=monday_plus(seconds=0.9), partition=1),
        *[make_record("t", 3, "a", ts=monday_plus(seconds=59))] * 3,
        make_record("t", 4, "ab", ts=monday_plus(seconds=60)),
    ]
    expected = [
        ("t", monday_plus(), 5, 7, 3, 4),
        ("t", monday_plus(minutes=1), 1, 2, 1, 1),
    ]
    assert report(monitoring.topic_throughput, topic_records=records) == expected


def test_anomalies(report):
    daily_counts = [3, 3, 9, 0, 4, 7, 1]
    records = [
        make_record("t", 10 * day + n, ts=monday_plus(days=day))
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    hourly_rows = report(monitoring.throughput_anomalies, topic_records=records * 2)
    assert len(hourly_rows) == 48
    expected = [
        ("t", monday_plus(days=5), 7, 3, 2.0, "surge"),
        ("t", monday_plus(days=6), 1, 3, 0.5, "stall"),
    ]
    assert [row for row in hourly_rows if row[-1] != "normal"] == expected


def test_lateness(report):
    seconds = [4000, 3999.5, 4001, 3940, 400]
    records = [
        make_record("t", offset, ts=monday_plus(seconds=second))
        for offset, second in enumerate(seconds)
    ]
    assert report(monitoring.late_record_report, topic_records=records * 2) == [
        ("t", 0, 5, 3, 2, 1, 3_601_000)
    ]


def test_backlog(report):
    records = [
        make_record(topic, n, "abc", key=b"k", ts=monday_plus(hours=n))
        for topic in "tuv"
        for n in (1, 2, 3, 3)
    ]
    backlog = report(
        monitoring.topic_backlog_report,
        topic_records=records,
        start_offsets=[("t", 0, 2), ("u", 0, -1)],
    )
    assert backlog == [
        ("t", 0, 2, 8, monday_plus(hours=2)),
        ("v", 0, 3, 12, monday_plus(hours=1)),
    ]


def test_trending_words(report):
    records = [
        make_record("chat", 1, "a a a b"),
        make_record("chat", 2, "a a a b b b c", ts=monday_plus(hours=6)),
    ]
    early_windows = [(monday_plus(hours=start), 1, "a", 3, 0, 4.0) for start in (-3, 0)]
    later_windows = [
        (monday_plus(hours=start), *stats)
        for start in (3, 6)
        for stats in ((1, "b", 3, 1, 2.0), (2, "a", 3, 3, 1.0))
    ]
    assert report(word_trends.trending_words, topic_records=records) == sort_rows(
        early_windows + later_windows
    )


def test_vocabulary_growth(report):
    lines = [
        ("f", 1, monday_plus(), "a b a"),
        ("g", 1, monday_plus(hours=2), "b c"),
        ("g", 2, monday_plus(hours=2), ""),
    ]
    assert report(word_trends.vocabulary_growth, file_lines=lines) == [
        (monday_plus(), 3, 2, 2, 2),
        (monday_plus(hours=2), 3, 3, 2, 4),
    ]


def test_vocabulary_forecast_fits_square_root_growth(report):
    records = [
        make_record("chat", 1, "a a a b"),
        make_record("chat", 2, "a a a a c", ts=monday_plus(hours=1)),
    ]
    (fit,) = report(word_trends.vocabulary_growth_forecast, topic_records=records)
    assert fit == pytest.approx(("chat", 2, 9, 3, 1.0, 0.5, 90**0.5))


def test_corpus_coverage(report):
    corpus = [(1, " a"), (2, "a"), (3, "b"), (4, "c")]
    records = [
        make_record("lines", n, text)
        for n, text in enumerate(["a", "b", "b", "b", "b", "b", " a", None])
    ]
    coverage = report(
        load_trials.load_corpus_coverage, corpus_lines=corpus, topic_records=records
    )
    assert coverage == [("a", 2, 1, 3.0), ("b", 1, 5, 1.5), ("c", 1, 0, 1.5)]


INGESTED_ROWS = [
    ("2025/03/03/00/a.txt", 1, monday_plus(minutes=60), "x"),
    ("2025/03/03/00/a.txt", 2, monday_plus(minutes=60), "y"),
    ("2025/03/03/01/b.txt", 1, monday_plus(minutes=125), "x"),
    ("2025/03/03/01/b.txt", 2, monday_plus(minutes=125), "y"),
    ("2025/03/03/01/c.txt", 1, monday_plus(minutes=70), "y"),
    ("2025/03/03/01/c.txt", 2, monday_plus(minutes=70), "x"),
]


def test_late_files(report):
    assert report(validation.late_file_report, file_lines=INGESTED_ROWS) == [
        (date(2025, 3, 3), 3, 1, 2, 300_000)
    ]


def test_resent_files(report):
    resent_files = report(validation.resent_file_report, file_lines=INGESTED_ROWS)
    assert resent_files == [
        ("2025/03/03/00/a.txt", 2, 2, monday_plus(minutes=60), monday_plus(minutes=125))
    ]


@pytest.mark.parametrize(
    "plan",
    [
        estimates.approx_vocabulary_size,
        estimates.approx_delivery_latency,
        monitoring.topic_throughput,
        word_trends.trending_words,
        word_trends.vocabulary_growth,
        load_trials.load_corpus_coverage,
    ],
)
def test_multi_batch_result_matches_single_batch(spark, odd_tables, monkeypatch, plan):
    single_batch_rows = collect_tuples(plan(spark, odd_tables))
    original_drain = StreamJob.drain
    batches = []
    monkeypatch.setattr(
        RecordedTable,
        "__post_init__",
        lambda table: object.__setattr__(table, "batches", 3),
    )
    monkeypatch.setattr(
        StreamJob, "drain", lambda job: batches.extend(original_drain(job))
    )
    assert collect_tuples(plan(spark, odd_tables)) == single_batch_rows != []
    assert len(batches) > 1
