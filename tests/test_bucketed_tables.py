"""Tests for bucketed upsert tables, which preserve the partitioning of the upstream aggregation."""

import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rillworks.operators.groups import KeyedAggregator, running_count
from rillworks.operators.words import extract_bigrams
from rillworks.plans.recordings import TABLES
from rillworks.plans.word_counts import word_pair_count
from rillworks.sinks import TableSink, bucketed_folder
from rillworks.sinks.bucketed_folder import BucketedFolder
from rillworks.sinks.merged_folder import MergedFolder
from rillworks.streaming.job import StreamJob
from tests.support import (
    MONDAY,
    Inbox,
    delete_last_commit,
    make_df,
    sort_rows,
    physical_plan,
    collect_tuples,
)

KEYS = ["a", "b"]
TOTALS = KeyedAggregator(KEYS, sums=["count"])


def make_unit_counts_df(spark, num_partitions=2):
    df = spark.range(60).select((col("id") % 7).alias("a"), col("id").alias("b"))
    return df.withColumn("count", lit(1).cast("bigint")).repartition(
        num_partitions, *KEYS
    )


def expected_totals(num_batches):
    return sort_rows((n % 7, n, num_batches) for n in range(60))


def test_bigram_counts_merge_across_batches_without_shuffle(spark, tmp_path, capsys):
    texts = [
        "a b a b",
        None,
        "",
        " ",
        "alone",
        " a  b ",
        "é\ta 😀 😀",
        "a b a b",
        *(f"a {n % 9} b" for n in range(40)),
    ]
    lines_df = make_df(
        spark, [("same.txt", 1, MONDAY, text) for text in texts], TABLES["file_lines"]
    )
    lines_df.repartition(3).write.parquet(str(tmp_path / "file_lines.parquet"))
    expected = Counter(
        pair
        for text in texts
        for pair in pairwise(filter(None, (text or "").split(" ")))
    )
    counts_df = word_pair_count(spark, str(tmp_path))
    plan = physical_plan(counts_df, capsys)
    assert "max_by" in plan and "Exchange" not in plan
    assert collect_tuples(counts_df) == sort_rows(
        (*pair, count) for pair, count in expected.items()
    )


def test_bigrams_use_single_collision_free_key(spark, tmp_path, capsys):
    texts = [
        text.encode()
        for text in (
            "ab c",
            "a bc",
            "a\tb c",
            "a b\tc",
            "a\u00a0 b",
            "a \u00a0b",
            "\0 \0",
            "A bc",
        )
    ]
    # Synthetic byte sequences that are not valid UTF-8.
    texts += [b"a\xf0 b", b"\xc3 \xa9"]
    raw_df = make_df(spark, [(text,) for text in [*texts, None] * 3], "bytes binary")
    lines_df = raw_df.select(col("bytes").cast("string").alias("line_text"))
    lines_df.repartition(3).write.parquet(str(tmp_path / "file_lines.parquet"))
    counts_df = word_pair_count(spark, str(tmp_path))
    assert re.search(r"keys=\[pair#\d+\]", physical_plan(counts_df, capsys))
    assert collect_tuples(counts_df) == collect_tuples(
        running_count(
            extract_bigrams(lines_df, "line_text"), ["first_word", "second_word"]
        )
    )
    assert counts_df.count() == len(texts)


def test_bucketed_table_is_up_to_date_after_runs_and_replay(
    spark, tmp_path, checkpoint, capsys
):
    inbox = Inbox(tmp_path, "id int, `the word` string")
    keys = ["id", "the word"]
    output = tmp_path / "it's 100% output"
    tables_before = spark.catalog.listTables()
    counts_df = running_count(inbox.stream(spark, checkpoint), keys)
    table_sink = TableSink(str(output), "parquet", keys=keys, bucketed=True)
    job = StreamJob(counts_df, table_sink, checkpoint, "update", state_partitions=2)
    assert collect_tuples(job.result()) == []
    rows = [
        (None, None),
        (None, ""),
        (1, None),
        (1, None),
        *((n, "a") for n in range(50)),
    ]
    inbox.land_rows(*rows)
    inbox.land_rows()
    inbox.land_rows(*rows[:20])
    job.drain()
    delete_last_commit(checkpoint)
    inbox.land_rows(*rows)
    result_df = replace(job, state_partitions=5).result()
    assert "Exchange" not in physical_plan(result_df, capsys)
    assert collect_tuples(result_df) == sort_rows(
        (*key, count) for key, count in Counter(rows * 2 + rows[:20]).items()
    )
    assert len(list(output.glob("batches_3_to_3/*/part-*"))) == 4
    assert spark.catalog.listTables() == tables_before


def test_compaction_preserves_bucketing(spark, output, capsys):
    folder = BucketedFolder(
        spark,
        output,
        make_unit_counts_df(spark).schema,
        TOTALS,
        KEYS,
        fan_in=2,
        kept_batches=0,
    )
    for batch_id in range(3):
        folder.add(make_unit_counts_df(spark), batch_id)
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "batches_0_to_1",
        "batches_2_to_2",
    ]
    assert "Exchange" not in physical_plan(folder.read(), capsys)
    assert collect_tuples(folder.read()) == expected_totals(3)


@pytest.mark.parametrize(
    ("keys", "partitions"), [(KEYS, 3), (KEYS[::-1], 2), (None, 2)]
)
def test_merges_folders_with_mismatched_or_missing_bucketing(
    spark, output, keys, partitions
):
    folder_args = spark, output, make_unit_counts_df(spark).schema, TOTALS
    (BucketedFolder(*folder_args, keys) if keys else MergedFolder(*folder_args)).add(
        make_unit_counts_df(spark, partitions), 0
    )
    folder = BucketedFolder(*folder_args, KEYS)
    folder.add(make_unit_counts_df(spark), 1)
    assert collect_tuples(folder.read()) == expected_totals(2)


@pytest.mark.parametrize(("partitions", "is_shuffled"), [(2, False), (3, True)])
def test_large_buckets_are_shuffled_only_to_increase_parallelism(
    spark, output, capsys, monkeypatch, partitions, is_shuffled
):
    monkeypatch.setattr(bucketed_folder, "_BUCKET_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    folder = BucketedFolder(
        session, output, make_unit_counts_df(session).schema, TOTALS, KEYS
    )
    for batch_id in range(2):
        folder.add(make_unit_counts_df(session), batch_id)
    assert ("Exchange" in physical_plan(folder.read(), capsys)) == is_shuffled
    assert collect_tuples(folder.read()) == expected_totals(2)
