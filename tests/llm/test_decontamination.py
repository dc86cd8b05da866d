"""Tests for benchmark decontamination, checked against a brute-force reference implementation."""

import re

import pytest

from rillworks.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from rillworks.operators.small_tables import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    ascii_lower,
    assert_no_python_udfs,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import sort_rows, collect_tuples

BENCHMARK_COLUMNS = "item_id bigint, text string"
ITEMS = [
    (2, random_text(1, 25)),
    (10, random_text(1, 12)),
    (10, random_text(1, 12)),
    (3, "Short, short item!"),
    (4, None),
    (5, "?!"),
    (None, "an item without an id"),
    (6, " ".join(random_text(9004, 30_000).split(" ")[-10:])),
]
ROWS = [
    (1, f"Before. {random_text(1, 25).upper().replace(' ', ' -- ')}; after"),
    (2, random_text(1, 9)),
    (3, "(short short short item) and SHORT_short\nitem"),
    (4, "an item without an id"),
    (5, random_text(7, 50)),
    *edge_case_documents(),
]


def reference_overlap(doc_id, text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids |= {item_id} - {None}
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids)),
    )


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_find_contamination_matches_reference(spark, fits_broadcast):
    session = spark.newSession()
    if not fits_broadcast:
        session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    contamination_df = find_contamination(
        make_documents_df(session, ROWS),
        make_documents_df(session, ITEMS, BENCHMARK_COLUMNS),
    )
    assert collect_tuples(contamination_df.drop("spans", "row_key")) == sort_rows(
        reference_overlap(*row) for row in ROWS
    )
    assert reference_overlap(*ROWS[0]) == (1, 27, 25, ["10", "2"])
    assert_no_python_udfs(contamination_df)


def test_drops_only_contaminated_documents(spark):
    documents_df = make_documents_df(spark, ROWS)
    cleaned_df = drop_contaminated(
        documents_df, make_documents_df(spark, ITEMS, BENCHMARK_COLUMNS)
    )
    assert cleaned_df.dtypes == documents_df.dtypes
    assert collect_tuples(cleaned_df.select("doc_id", "text")) == sort_rows(
        row for row in ROWS if row[0] not in (1, 3, 4, 9004)
    )


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    cleaned_df = remove_contaminated_spans(
        make_documents_df(spark, ROWS),
        make_documents_df(spark, ITEMS, BENCHMARK_COLUMNS),
    )
    expected_changes = {
        1: "Before. after",
        3: "(short and ",
        4: "",
        9004: random_text(9004, 29_990) + " ",
    }
    assert collect_tuples(cleaned_df.select("doc_id", "text")) == sort_rows(
        (doc_id, expected_changes.get(doc_id, text)) for doc_id, text in ROWS
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_documents_df(spark, ITEMS, BENCHMARK_COLUMNS)
    ).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, ROWS), make_documents_df(spark, [], BENCHMARK_COLUMNS)
    ).count() == len(ROWS)
