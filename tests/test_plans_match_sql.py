"""Test every plan that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from rillworks.plans import (
    copies,
    load_trials,
    monitoring,
    topics,
    validation,
    word_counts,
    word_trends,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    copies.copy_parquet_through_orc: copies.TYPED_RECORDS_SQL,
    copies.copy_events_to_json_files: copies.EVENTS_SQL,
    copies.copy_documents_to_csv_files: copies.DOCUMENTS_WITH_EMPTY_AS_NULL_SQL,
    copies.copy_files_to_topic: copies.TYPED_RECORDS_AS_JSON_SQL,
    copies.files_through_topic_to_table: copies.TYPED_RECORDS_IN_MILLISECONDS_SQL,
    copies.copy_topic_to_files: copies.TOPIC_RECORDS_SQL,
    copies.copy_topic_to_topic: copies.WRAPPED_RECORDS_SQL,
    copies.copy_topic_to_table: copies.RECORDS_FROM_START_SQL,
    copies.copy_rate_to_topic: copies.TICKS_AS_JSON_SQL,
    copies.copy_rate_to_table: copies.TICKS_SQL,
    load_trials.generate_text_files: load_trials.SAMPLED_LINES_BY_HOUR_SQL,
    load_trials.generate_topic_messages: load_trials.SAMPLED_MESSAGES_SQL,
    load_trials.generated_files_word_count: load_trials.SAMPLED_WORD_COUNTS_SQL,
    load_trials.load_corpus_coverage: load_trials.CORPUS_COVERAGE_SQL,
    word_counts.project_text: word_counts.RECORD_TEXTS_SQL,
    word_counts.tokenize_lines: word_counts.LINE_WORDS_SQL,
    word_counts.running_count_by_key: word_counts.RECORDS_PER_KEY_SQL,
    word_counts.word_count_documents_to_files: word_counts.DOCUMENT_WORD_COUNTS_SQL,
    word_counts.word_count_topic_to_topic: word_counts.MESSAGE_WORD_COUNTS_SQL,
    word_counts.word_count_topic_to_table: word_counts.WORD_COUNTS_FROM_START_SQL,
    word_counts.word_count_rate_to_console: word_counts.TICK_WORD_COUNTS_SQL,
    word_counts.word_count_text_expression: word_counts.NORMALIZED_WORD_COUNTS_SQL,
    word_counts.word_count_update_changes: word_counts.CHANGED_COUNTS_SQL,
    word_counts.word_count_complete_snapshots: word_counts.COUNT_SNAPSHOTS_SQL,
    word_counts.word_count_files_and_topic: word_counts.FILE_AND_TOPIC_COUNTS_SQL,
    word_counts.word_count_backfill_then_live: word_counts.ARCHIVE_AND_TOTAL_COUNTS_SQL,
    word_counts.word_count_with_retractions: word_counts.LATEST_NOTE_WORD_COUNTS_SQL,
    word_counts.word_pair_count: word_counts.WORD_PAIR_COUNTS_SQL,
    word_trends.word_count_hourly_windows: word_trends.HOURLY_WORD_COUNTS_SQL,
    word_trends.word_count_closed_windows: word_trends.CLOSED_HOUR_WORD_COUNTS_SQL,
    word_trends.word_count_idle_expiry: word_trends.UNEXPIRED_WORDS_SQL,
    word_trends.top_words: word_trends.TOP_WORDS_SQL,
    word_trends.trending_words: word_trends.TRENDING_WORDS_SQL,
    word_trends.vocabulary_growth: word_trends.VOCABULARY_GROWTH_SQL,
    word_trends.vocabulary_growth_forecast: word_trends.VOCABULARY_FORECAST_SQL,
    word_trends.word_graph_rank: word_trends.WORD_RANKS_SQL,
    topics.topic_fan_out: topics.DAILY_MANIFEST_SQL,
    topics.topic_drop_repeats: topics.DISTINCT_MESSAGES_SQL,
    topics.topic_upsert_latest: topics.LIVE_NOTES_SQL,
    topics.sender_sessions: topics.SENDER_SESSIONS_SQL,
    topics.unwrap_relayed_messages: topics.UNWRAPPED_RECORDS_SQL,
    monitoring.topic_data_loss_check: monitoring.START_OFFSET_CHECK_SQL,
    monitoring.topic_backlog_report: monitoring.BACKLOG_SQL,
    monitoring.late_record_report: monitoring.LATENESS_SQL,
    monitoring.topic_throughput: monitoring.THROUGHPUT_SQL,
    monitoring.throughput_anomalies: monitoring.SCORED_HOURS_SQL,
    monitoring.sink_delivery_audit: monitoring.COUNTER_RUNS_SQL,
    monitoring.log_paths_reconcile: monitoring.RECONCILED_EVENTS_SQL,
    validation.json_ingest_quarantine: validation.LOG_LINE_OUTCOMES_SQL,
    validation.csv_file_validation: validation.CSV_LINE_CLASSES_SQL,
    validation.late_file_report: validation.LATE_FILES_SQL,
    validation.resent_file_report: validation.RESENT_FILES_SQL,
}


@pytest.mark.parametrize("tables", ["recorded_tables", "odd_tables", "empty_streams"])
@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, request, plan, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, data_dir), REFERENCE_SQL[plan], data_dir)
    assert not spark.streams.active
