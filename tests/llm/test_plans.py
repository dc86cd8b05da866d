"""Tests for the corpus plans on the recorded tables, against DuckDB SQL or Python reference implementations."""

import hashlib
import html
import os
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor

from rillworks.llm import plans
from tests.llm.support import reference_words
from tests.llm.test_pii import reference_regex_spans
from tests.support import assert_matches_sql, sort_rows, run_sql, collect_tuples

REFERENCE_SQL_BY_PLAN = {
    plans.near_duplicate_components: plans.NEAR_DUPLICATE_COMPONENTS_SQL,
    plans.benchmark_overlap: plans.BENCHMARK_OVERLAP_SQL,
    plans.exact_duplicate_groups: plans.EXACT_DUPLICATE_GROUPS_SQL,
    plans.url_verdicts: plans.URL_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def texts(larger_recorded_tables):
    return dict(
        collect_tuples(
            run_sql(
                "SELECT doc_id, coalesce(text, '') FROM documents",
                larger_recorded_tables,
            )
        )
    )


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, larger_recorded_tables, plan):
    assert_matches_sql(
        plan(spark, larger_recorded_tables),
        REFERENCE_SQL_BY_PLAN[plan],
        larger_recorded_tables,
    )


def test_token_counts_and_ids_match_sentencepiece(spark, larger_recorded_tables, texts):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL)
    )
    encoded = {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}
    assert collect_tuples(
        plans.document_token_counts(spark, larger_recorded_tables)
    ) == sort_rows(
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in encoded.items()
    )
    assert collect_tuples(
        plans.piece_round_trip(spark, larger_recorded_tables)
    ) == sort_rows((doc_id, len(ids), ids, True) for doc_id, ids in encoded.items())


def test_pii_spans_include_regex_matches_and_are_empty_for_clean_documents(
    spark, larger_recorded_tables, texts
):
    rows = plans.personal_data_spans(spark, larger_recorded_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        regex_spans = reference_regex_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in regex_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in regex_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans


def test_bigram_model_beats_unigram_baseline_on_held_out_documents(
    spark, larger_recorded_tables, texts
):
    rows = plans.language_model_scores(spark, larger_recorded_tables).collect()
    assert {row.doc_id: (row.held_out, row.n_tokens) for row in rows} == {
        doc_id: (
            zlib.crc32(str(doc_id).encode()) % 7 == 2,
            len(reference_words(text)) + 1,
        )
        for doc_id, text in texts.items()
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_known for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_toxicity_precision_and_recall_on_held_out_labels(
    spark, larger_recorded_tables
):
    labels_df = plans.read_table(spark, larger_recorded_tables, "labels")
    held_out = (
        plans.toxicity_scores(spark, larger_recorded_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in held_out)
    assert true_positives >= 0.8 * sum(row.toxic for row in held_out) > 0
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)


def test_main_text_matches_article_content(spark, larger_recorded_tables):
    expected = []
    for page_id, url, page_html in collect_tuples(
        run_sql("SELECT page_id, url, html FROM pages", larger_recorded_tables)
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(
        plans.page_main_texts(spark, larger_recorded_tables)
    ) == sort_rows(expected)
