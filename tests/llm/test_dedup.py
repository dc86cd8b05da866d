"""Tests for exact and near deduplication against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from rillworks.llm import joins
from rillworks.llm.components import connected_components
from rillworks.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rillworks.llm.hamming import MultiIndex
from rillworks.llm.minhash import shingle_sets, compute_signatures
from rillworks.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from rillworks.llm.tables import CheckpointStore
from rillworks.operators.small_tables import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    edge_case_documents,
    reference_words,
    random_text,
)
from tests.support import make_df, sort_rows, physical_plan, collect_tuples


def id_order(doc_id):
    return doc_id is None, doc_id


def apply_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def all_pairs_components(rows, threshold_percent):
    sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in (reference_words(t) for _, t in rows)
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = defaultdict(list)
    for (doc_id, _), component in zip(rows, labels, strict=True):
        members[component].append(doc_id)
    min_ids = {component: min(ids, key=id_order) for component, ids in members.items()}
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min_ids[component],
            doc_id == min_ids[component],
            len(members[component]),
        )
        for (doc_id, _), shingles, component in zip(rows, sets, labels, strict=True)
    )


def test_exact_dedup_keeps_longest_text_then_smallest_id(spark):
    prefix = "x" * 100
    rows = [
        (1, "a b"),
        (2, "a \tb\r\n"),
        (3, "\va\fb  "),
        (4, "A b"),
        (5, "a b"),
        (6, prefix + "one"),
        (7, prefix + "two"),
        (8, prefix + " one"),
        (10, "a row without an id"),
        *edge_case_documents(),
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    canonical = {
        key: min(group, key=lambda row: (-len(row[1] or ""), id_order(row[0])))
        for key, group in groups.items()
    }
    expected = [
        (row[0], canonical[key][0], len(group), row == canonical[key])
        for key, group in groups.items()
        for row in group
    ]

    docs_df = make_documents_df(spark, rows)
    groups_df = exact_duplicates(docs_df)
    deduped_df = drop_exact_duplicates(docs_df)
    assert collect_tuples(groups_df) == sort_rows(expected)
    assert {
        (1, 2, 3, False),
        (3, 2, 3, False),
        (7, 7, 1, True),
        (None, 10, 2, False),
    } <= set(expected)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df.select("doc_id", "text")) == sort_rows(
        canonical.values()
    )
    assert_no_python_udfs(groups_df)
    assert_no_python_udfs(deduped_df)


def test_unique_texts_are_not_rescanned(spark, output, capsys):
    make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")]).write.parquet(output)
    groups_df = exact_duplicates(spark.read.parquet(output), carry=["digest"])
    assert collect_tuples(groups_df) == [
        (1, 1, 2, True, "digest"),
        (2, 1, 2, False, "digest"),
        (3, 3, 1, True, "digest"),
    ]
    assert "text:string" not in physical_plan(groups_df, capsys)


def test_saturated_key_filter_does_not_change_results(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    rows = [(n, random_text(n % 300, 5)) for n in range(400)]
    assert collect_tuples(
        drop_exact_duplicates(make_documents_df(session, rows)).select("doc_id", "text")
    ) == sort_rows(rows[:300])


def test_skewed_group_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4000).withColumn("key", floor(col("id") / 4000))
    with_size_df = joins.with_group_aggregates(
        skewed_df, ["key"], "id", F.count("*").alias("size")
    )
    partition_counts = (
        with_size_df.groupBy(spark_partition_id(), "size").count().collect()
    )
    assert {row["size"] for row in partition_counts} == {4000}
    assert max(row["count"] for row in partition_counts) < 2000


@pytest.mark.parametrize(
    "percent, sizes",
    [(85, {}), (80, {"home_shingles": 4000, "tile_nodes": 7})],
    ids=["whole", "cut_up"],
)
def test_near_duplicate_components_match_all_pairs_reference(spark, percent, sizes):
    variants = [(n, apply_edits(random_text(1, 120), n, n % 6)) for n in range(150)]
    words = random_text(2, 400).split(" ")
    windows = [(1000 - n, " ".join(words[6 * n : 6 * n + 100])) for n in range(40)]
    shared_prefix = [
        (2000 + n, f"{random_text(3, 60)} {random_text(100 + n, 5 + n)}")
        for n in range(30)
    ]
    short = [
        (3000, "One two"),
        (3001, "one\tTWO "),
        (3002, "two one"),
        (3003, "é"),
        (3004, "É"),
        (None, random_text(1, 120)),
    ]
    rows = [
        *variants,
        *windows,
        *shared_prefix,
        *short,
        *edge_case_documents(),
        (0, apply_edits(random_text(9004, 30_000), 1, 200)),
    ]
    components_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(percent / 100, **sizes)
    )
    assert collect_tuples(components_df.drop("row_key")) == all_pairs_components(
        rows, percent
    )


def test_near_dedup_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    words_a = random_text(1, 104).split(" ")
    words_b = random_text(2, 104).split(" ")
    rows = [
        (1, " ".join(words_a)),
        (2, " ".join(words_a[:84])),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:83])),
    ]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (5, None), (6, None), (6, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df.select("doc_id")) == [(1,), (3,), (4,), (5,), (6,)]


@pytest.mark.parametrize(
    "operator", [exact_duplicates, drop_exact_duplicates, drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()


def test_multi_index_finds_all_pairs_within_guaranteed_distance(spark):
    index = MultiIndex(chunks=4, max_distance=7)
    rng = np.random.default_rng(0)
    rows = []
    for pair in range(64):
        # The worst case is two mismatches in every chunk but one. With one more, no chunk is close enough to match.
        mismatches = [2] * index.chunks
        mismatches[pair % index.chunks] -= pair < 32
        original = rng.integers(0, 256, (index.chunks, 8), np.uint8)
        perturbed = original.copy()
        for chunk, count in enumerate(mismatches):
            perturbed[chunk, (pair // index.chunks + np.arange(count)) % 8] ^= 0x81
        rows += [
            (2 * pair + n, signature.view(np.int64).ravel().tolist())
            for n, signature in enumerate((original, perturbed))
        ]
    assert index.sure_distance == 7
    with CheckpointStore(spark) as checkpoints:
        buckets_df = index.shared_buckets(
            make_df(spark, rows, "node bigint, signature array<bigint>"), checkpoints
        )
        assert {row.node for row in buckets_df.collect()} == set(range(64))


def test_minhash_positions_match_independently_with_jaccard_probability():
    word_lists = [random_text(n, 189, 10**9).split(" ") for n in range(500)]
    texts, prefixes = (
        pa.array([" ".join(words[:length]) for words in word_lists])
        for length in (104, 84)
    )
    distances = (
        compute_signatures(shingle_sets(texts, 5), 128)
        != compute_signatures(shingle_sets(prefixes, 5), 128)
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.03)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.2)


def test_connected_components_on_long_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(100, 400)),
        (500, 500),
    ]
    with CheckpointStore(spark) as checkpoints:
        actual = collect_tuples(
            connected_components(
                make_df(spark, edges, "a bigint, b bigint"), checkpoints
            )
        )
    assert actual == sort_rows(
        [*((n, 0) for n in range(1, 60)), *((n, 100) for n in [*range(101, 400), 999])]
    )
