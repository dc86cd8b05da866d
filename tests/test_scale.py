"""Tests for handling large and skewed data, using small datasets and low thresholds."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, xxhash64

from rillworks.operators.delivery import audit_counters
from rillworks.operators.groups import top_per_group
from rillworks.operators.load import make_received_aggregator
from rillworks.operators.messages import ARCHIVE_COLUMNS
from rillworks.operators.sequences import with_preceding_aggregates
from rillworks.operators.small_tables import BROADCAST_LIMIT_SETTING, broadcast_if_small
from rillworks.operators.word_graph import rank_words, build_word_edges
from rillworks.plans import (
    copies,
    load_trials,
    monitoring,
    topics,
    word_counts,
    word_trends,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    physical_plan,
    make_record,
    collect_tuples,
)


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with size-based broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    return session


@pytest.mark.parametrize(
    ("plan", "definition"),
    [
        (copies.copy_topic_to_table, copies.RECORDS_FROM_START_SQL),
        (load_trials.generate_topic_messages, load_trials.SAMPLED_MESSAGES_SQL),
        (load_trials.load_corpus_coverage, load_trials.CORPUS_COVERAGE_SQL),
        (
            word_counts.word_count_with_retractions,
            word_counts.LATEST_NOTE_WORD_COUNTS_SQL,
        ),
        (word_trends.word_graph_rank, word_trends.WORD_RANKS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_joins_match_sql_with_broadcast_disabled(
    no_broadcasts, odd_tables, plan, definition
):
    assert_matches_sql(plan(no_broadcasts, odd_tables), definition, odd_tables)


def test_received_aggregator_keeps_only_corpus_lines_with_and_without_broadcast(
    spark, no_broadcasts
):
    for session in (spark, no_broadcasts):
        received_df = make_df(
            session,
            [(b"a", 1), (b"a", 1), (b"other", 1), (None, 1)],
            "msg_value binary, received bigint",
        )
        assert collect_tuples(
            make_received_aggregator(
                make_df(session, [(b"a",), (b"b",)], "msg_value binary")
            )(received_df)
        ) == [(b"a", 2)]


def test_broadcast_depends_on_in_memory_size(no_broadcasts, capsys):
    no_broadcasts.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    for text_length, expect_broadcast in ((10, True), (1000, False)):
        lookup_df = no_broadcasts.range(20).withColumn("text", lit("x" * text_length))
        plan = physical_plan(
            no_broadcasts.range(5).join(broadcast_if_small(lookup_df), "id"), capsys
        )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


@pytest.mark.parametrize("block_bits", [(), (2, 3), (16, 24)])
@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, int.__add__), (F.max, max)])
def test_running_aggregates_span_blocks_and_gaps(spark, block_bits, aggregate, combine):
    rng = random.Random(8)
    rows = []
    expected = []
    for key in ("a", None):
        random_positions = (
            rng.randrange(-(2**bits), 2**bits)
            for bits in (7, 20, 45, 63)
            for _ in range(60)
        )
        positions = sorted({-(2**63), 2**63 - 1, *random_positions})
        values = [rng.randrange(-1000, 1000) for _ in positions]
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected += [
            (key, *triple)
            for triple in zip(positions, values, [None, *accumulate(values, combine)])
        ]
    sequences_df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, position bigint, value bigint"
    )
    assert collect_tuples(
        with_preceding_aggregates(
            sequences_df, ["key"], "position", {"value": aggregate}, block_bits
        )
    ) == sort_rows(expected)


def test_counter_ranges_are_merged_across_blocks(spark):
    def get_delivery_count(counter: int) -> int:
        return (
            0
            if counter in (2**16 - 1, 2**16)
            else 2 if -70_000 < counter < 9 or counter == 3 * 2**16 else 1
        )

    counters = range(-80_000, 270_000)
    expected = []
    for count, group in groupby(counters, get_delivery_count):
        values = list(group)
        expected.append(
            (
                values[0],
                values[-1],
                ("missing", "once", "repeated")[count],
                count * len(values),
            )
        )
    records = [
        make_record("ticks", n, f'{{"value":{n}}}', partition=partition)
        for n in counters
        for partition in range(get_delivery_count(n))
    ]
    assert collect_tuples(
        audit_counters(
            make_df(spark, records + records[::1000], ARCHIVE_COLUMNS).repartition(8)
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "node_id", [xxhash64, length], ids=["distinct ids", "colliding ids"]
)
def test_word_ranks_with_sharded_hub_match_reference_pagerank(spark, node_id):
    rng = random.Random(6)
    lines = ["", "alone", "same same"]
    lines += [
        " ".join(rng.choice(["hub", "", f"w{rng.randrange(40)}"]) for _ in range(9))
        for _ in range(40)
    ]
    edges = defaultdict(Counter)
    for first, second in (pair for line in lines for pair in pairwise(line.split())):
        if first != second:
            edges[first][second] += 1
            edges[second][first] += 1
    scores = dict.fromkeys(edges, 1.0)
    for _ in range(10):
        score_per_weight = {word: scores[word] / edges[word].total() for word in edges}
        contributions = {
            word: sum(
                score_per_weight[neighbor] * weight
                for neighbor, weight in edges[word].items()
            )
            for word in edges
        }
        scores = {word: 0.15 + 0.85 * contributions[word] for word in edges}
    ranks_df = rank_words(
        build_word_edges(make_df(spark, zip(lines), "text string"), "text"),
        shard_links=4,
        node_id=node_id,
    )
    assert collect_tuples(ranks_df) == [
        (word, len(edges[word]), pytest.approx(scores[word])) for word in sorted(edges)
    ]


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(10_000).withColumn("key", col("id") % 3)
    plan = physical_plan(top_per_group(df, ["key"], [desc("id")], 101), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(df, ["key"], [desc("id")], 1_000_000)


@pytest.mark.parametrize(
    "plan",
    [
        monitoring.late_record_report,
        monitoring.topic_data_loss_check,
        monitoring.throughput_anomalies,
    ],
)
def test_offset_and_timestamp_reports_prune_payload_columns(
    spark, odd_tables, capsys, plan
):
    assert not re.search(
        "msg_key|msg_value", physical_plan(plan(spark, odd_tables), capsys)
    )


def test_topic_filter_is_pushed_down_to_scan(spark, odd_tables, capsys):
    plan = physical_plan(topics.unwrap_relayed_messages(spark, odd_tables), capsys)
    assert "EqualTo(topic,relay)" in plan
    assert plan.count("Exchange") == 1
