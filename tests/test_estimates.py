"""Test sketches against exact results and the routing model against held-out records."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel

from rillworks.operators.routing import predict_topics, train_router
from rillworks.operators.sketches import HeavyHittersSketch, WordCountMinSketch
from rillworks.plans import estimates, topics
from rillworks.plans.recordings import TEXT_TOPICS
from rillworks.streaming.word_counts import sketched_word_count
from tests.support import (
    Inbox,
    monday_plus,
    count_words,
    delete_last_commit,
    make_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture(params=["larger_recorded_tables", "odd_tables", "empty_streams"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def read_text_records(data_dir: str, *topic_names: str) -> list[dict]:
    """Return records with a non-null payload from the given topics, adding the decoded payload as ``text``."""
    rows = run_sql(
        "SELECT * FROM topic_records WHERE msg_value IS NOT NULL", data_dir
    ).to_pylist()
    return [
        {**row, "text": row["msg_value"].decode(errors="replace")}
        for row in rows
        if row["topic"] in topic_names
    ]


def assert_heavy_hitters(reported: list[tuple], counts: Counter, share: float) -> None:
    total = counts.total()
    max_error = counts.total() * share / 2
    words = [word for word, _, _ in reported]
    assert len(words) == len(set(words))
    assert {word for word in counts if counts[word] > total * share} <= set(words)
    for word, estimate, reported_total in reported:
        assert counts[word] >= max_error
        assert counts[word] - max_error <= estimate <= counts[word]
        assert reported_total == total


def assert_frequencies(
    results: list[tuple], query_words: set[str], counts: Counter, error: float
) -> None:
    assert sorted(word for word, _, _ in results) == sorted(query_words)
    assert all(
        estimate >= counts[word] and total == counts.total()
        for word, estimate, total in results
    )
    num_within_bound = sum(
        estimate - counts[word] <= error * total for word, estimate, total in results
    )
    assert num_within_bound >= 0.99 * len(results)


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    daily_counts = defaultdict(Counter)
    for row in read_text_records(tables, *TEXT_TOPICS):
        daily_counts[row["topic"], row["msg_ts"].date()].update(row["text"].split(" "))
    results = collect_tuples(estimates.approx_vocabulary_size(spark, tables))
    assert sorted(result[:2] for result in results) == sorted(daily_counts)
    for topic, day, tokens, daily_size, cumulative_size in results:
        vocabulary = set().union(
            *(
                words
                for key, words in daily_counts.items()
                if key[0] == topic and key[1] <= day
            )
        )
        assert tokens == daily_counts[topic, day].total()
        assert daily_size == pytest.approx(
            len(daily_counts[topic, day]), rel=0.05, abs=2
        )
        assert cumulative_size == pytest.approx(len(vocabulary), rel=0.05, abs=2)


def test_heavy_hitters_are_within_error_bounds(spark, tables):
    counts = count_words(row["text"] for row in read_text_records(tables, *TEXT_TOPICS))
    assert_heavy_hitters(
        collect_tuples(estimates.approx_heavy_words(spark, tables)), counts, share=0.001
    )


def test_word_lookups_are_within_error_bounds(spark, tables):
    counts = count_words(
        run_sql("SELECT line_text FROM file_lines", tables)[0].to_pylist()
    )
    query_words = set(
        count_words(
            run_sql("SELECT line_text FROM corpus_lines", tables)[0].to_pylist()
        )
    )
    assert_frequencies(
        collect_tuples(estimates.approx_word_lookup(spark, tables)),
        query_words,
        counts,
        error=0.0001,
    )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, tables):
    latencies = defaultdict(list)
    for row in read_text_records(tables, "ticks"):
        try:
            event_time = datetime.fromisoformat(json.loads(row["text"])["timestamp"])
        except ValueError:
            continue
        latencies[row["msg_ts"].date()].append(
            (row["msg_ts"] - event_time) // timedelta(milliseconds=1)
        )
    results = collect_tuples(estimates.approx_delivery_latency(spark, tables))
    assert sorted(result[0] for result in results) == sorted(latencies)
    for day, count, *percentiles, max_ms in results:
        assert (count, max_ms) == (len(latencies[day]), max(latencies[day]))
        assert [min(latencies[day]), *percentiles, max_ms] == sorted(
            [min(latencies[day]), *percentiles, max_ms]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (
                sum(latency < estimate for latency in latencies[day])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies[day])
                >= (quantile - 0.005) * count - 1
            )


@pytest.fixture
def shifting_text(spark, tmp_path) -> tuple[Inbox, Counter]:
    """Write batches with different frequent and rare words, plus one shared word that is never a batch's top word."""
    rng = random.Random(2)
    inbox = Inbox(tmp_path, "text string")
    texts = []
    for batch in range(5):
        words = [f"fad{batch}-{n % 10}" for n in range(400)] + [
            f"rare{rng.random()}" for _ in range(70)
        ]
        words += ["steady"] * 30
        texts.append(" ".join(words))
        inbox.land_rows((texts[-1],), (None,))
    return inbox, count_words(texts)


def sketch_after_replay(spark, inbox, sketch, output, checkpoint):
    job = sketched_word_count(
        inbox.stream(spark, checkpoint), sketch, output, checkpoint=checkpoint
    )
    job.drain()
    delete_last_commit(checkpoint)
    return job.result()


def test_small_sketch_finds_heavy_hitter_spread_across_batches(
    spark, shifting_text, output, checkpoint
):
    inbox, counts = shifting_text
    sketch = HeavyHittersSketch(share=0.05)
    summary = sketch_after_replay(spark, inbox, sketch, output, checkpoint)
    assert summary.count() <= sketch.counters + 1 < len(counts)
    assert counts["steady"] > 0.05 * counts.total()
    assert_heavy_hitters(collect_tuples(sketch.report(summary)), counts, sketch.share)


def test_small_count_min_sketch_never_underestimates(
    spark, shifting_text, output, checkpoint
):
    inbox, counts = shifting_text
    sketch = WordCountMinSketch(error=0.05)
    cells = sketch_after_replay(spark, inbox, sketch, output, checkpoint)
    assert cells.count() <= sketch.width * sketch.depth < len(counts)
    query_words = {*counts, "", "never seen"}
    estimates_df = sketch.look_up(
        cells, make_df(spark, [(word,) for word in query_words] * 2, "word string")
    )
    assert_frequencies(collect_tuples(estimates_df), query_words, counts, sketch.error)


def test_held_out_records_are_routed_once_and_consistently(spark, tables):
    held_out = [
        row
        for row in read_text_records(tables, "chat", "reviews", "alerts")
        if row["msg_ts"] >= monday_plus(days=5)
    ]
    texts = {
        (row["topic"], row["partition_no"], row["msg_offset"]): row["text"]
        for row in held_out
    }
    predictions = collect_tuples(topics.topic_routing_model(spark, tables))
    assert sorted(row[:3] for row in predictions) == sorted(texts)
    assert {row[3] for row in predictions} <= {"chat", "reviews", "alerts"}
    assert len({(texts[row[:3]], row[3]) for row in predictions}) == len(
        set(texts.values())
    )


def test_routing_beats_majority_class_baseline_on_held_out_records(
    spark, larger_recorded_tables
):
    predictions = topics.topic_routing_model(spark, larger_recorded_tables).collect()
    baseline_accuracy = max(Counter(row.topic for row in predictions).values()) / len(
        predictions
    )
    assert (
        sum(row.predicted == row.topic for row in predictions) / len(predictions)
        >= baseline_accuracy + 0.1
    )


def test_saved_model_routes_empty_texts_and_unseen_words(spark, output):
    examples = [
        ("pets", "cat dog"),
        ("pets", "Dog, bird!"),
        ("pets", ""),
        ("cars", "wheel brake"),
    ]
    train_router(make_df(spark, examples, "topic string, text string")).save(output)
    texts = make_df(
        spark, [("BRAKE?",), ("a bird",), ("",), ("unseen",)], "text string"
    )
    predictions = dict(
        collect_tuples(predict_topics(texts, PipelineModel.load(output)))
    )
    assert predictions == {
        "BRAKE?": "cars",
        "a bird": "pets",
        "": "pets",
        "unseen": "pets",
    }


def test_router_handles_single_topic_and_empty_training_sets(spark):
    examples = make_df(spark, [("only", "a b")], "topic string, text string")
    assert collect_tuples(predict_topics(examples, train_router(examples))) == [
        ("only", "a b", "only")
    ]
    assert collect_tuples(
        predict_topics(examples, train_router(examples.limit(0)))
    ) == [("only", "a b", None)]
