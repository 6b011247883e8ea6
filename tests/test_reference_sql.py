"""Every batch query equals its DuckDB reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from tablelog.plans import bank, colors, purchases, topics, users, words
from tablelog.streaming import jobs
from tests.compare import duckdb_frame, frames_equal

CASES = [
    (words.run_word_count, words.WORD_COUNT_SQL),
    (words.run_line_tokens, words.LINE_TOKENS_SQL),
    (words.run_text_line_rejects, words.TEXT_LINE_REJECTS_SQL),
    (words.run_word_count_history, words.WORD_COUNT_HISTORY_SQL),
    (words.run_word_count_as_of, words.WORD_COUNT_AS_OF_SQL),
    (words.run_word_count_upsert, words.WORD_COUNT_UPSERT_SQL),
    (bank.run_bank_transactions_typed, bank.BANK_TRANSACTIONS_TYPED_SQL),
    (bank.run_bank_transaction_rejects, bank.BANK_TRANSACTION_REJECTS_SQL),
    (bank.run_bank_balance, bank.BANK_BALANCE_SQL),
    (bank.run_bank_balance_history, bank.BANK_BALANCE_HISTORY_SQL),
    (bank.run_bank_balance_as_of, bank.BANK_BALANCE_AS_OF_SQL),
    (bank.run_bank_balance_upsert, bank.BANK_BALANCE_UPSERT_SQL),
    (bank.run_bank_balance_export, bank.BANK_BALANCE_EXPORT_SQL),
    (colors.run_user_color_stage, colors.USER_COLOR_STAGE_SQL),
    (colors.run_color_vote_rejects, colors.COLOR_VOTE_REJECTS_SQL),
    (colors.run_current_user_colors, colors.CURRENT_USER_COLORS_SQL),
    (colors.run_favorite_color_counts, colors.FAVORITE_COLOR_COUNTS_SQL),
    (colors.run_color_vote_deltas, colors.COLOR_VOTE_DELTAS_SQL),
    (colors.run_favorite_color_changelog, colors.FAVORITE_COLOR_CHANGELOG_SQL),
    (colors.run_favorite_color_counts_as_of, colors.FAVORITE_COLOR_COUNTS_AS_OF_SQL),
    (colors.run_favorite_color_upsert, colors.FAVORITE_COLOR_UPSERT_SQL),
    (purchases.run_current_profiles, purchases.CURRENT_PROFILES_SQL),
    (purchases.run_current_profiles_as_of, purchases.CURRENT_PROFILES_AS_OF_SQL),
    (purchases.run_current_profiles_upsert, purchases.CURRENT_PROFILES_UPSERT_SQL),
    (purchases.run_purchase_enrichment_asof_left, purchases.PURCHASE_ENRICHMENT_ASOF_LEFT_SQL),
    (purchases.run_purchase_enrichment_asof_inner, purchases.PURCHASE_ENRICHMENT_ASOF_INNER_SQL),
    (
        purchases.run_purchase_enrichment_snapshot_left,
        purchases.PURCHASE_ENRICHMENT_SNAPSHOT_LEFT_SQL,
    ),
    (
        purchases.run_purchase_enrichment_snapshot_inner,
        purchases.PURCHASE_ENRICHMENT_SNAPSHOT_INNER_SQL,
    ),
    (purchases.run_purchase_count_by_user, purchases.PURCHASE_COUNT_BY_USER_SQL),
    (topics.run_topic_records, topics.TOPIC_RECORDS_SQL),
    (topics.run_topic_offset_audit, topics.TOPIC_OFFSET_AUDIT_SQL),
    (topics.run_records_per_key, topics.RECORDS_PER_KEY_SQL),
    (bank.run_bank_daily_statement, bank.BANK_DAILY_STATEMENT_SQL),
    (bank.run_bank_account_reconciliation, bank.BANK_ACCOUNT_RECONCILIATION_SQL),
    (purchases.run_purchase_enrichment_backfill, purchases.PURCHASE_ENRICHMENT_BACKFILL_SQL),
    (purchases.run_profile_history, purchases.PROFILE_HISTORY_SQL),
    (users.run_user_overview, users.USER_OVERVIEW_SQL),
    (users.run_deleted_user_erasure, users.DELETED_USER_ERASURE_SQL),
]

STREAM_CASES = [
    (jobs.run_word_count_stream, jobs.WORD_COUNT_STREAM_SQL),
    (jobs.run_word_count_stream_history, jobs.WORD_COUNT_STREAM_HISTORY_SQL),
    (jobs.run_bank_balance_stream, jobs.BANK_BALANCE_STREAM_SQL),
    (jobs.run_bank_balance_history_stream, jobs.BANK_BALANCE_HISTORY_STREAM_SQL),
    (jobs.run_user_color_stage_stream, jobs.USER_COLOR_STAGE_STREAM_SQL),
    (jobs.run_favorite_color_stream, jobs.FAVORITE_COLOR_STREAM_SQL),
    (jobs.run_favorite_color_changelog_stream, jobs.FAVORITE_COLOR_CHANGELOG_STREAM_SQL),
    (jobs.run_purchase_enrichment_stream, jobs.PURCHASE_ENRICHMENT_STREAM_SQL),
    (jobs.run_purchase_enrichment_static_stream, jobs.PURCHASE_ENRICHMENT_STATIC_STREAM_SQL),
    (topics.run_topic_records_stream, topics.TOPIC_RECORDS_STREAM_SQL),
    (jobs.run_topic_offset_ranges, jobs.TOPIC_OFFSET_RANGES_SQL),
    (jobs.run_output_log_compaction, jobs.OUTPUT_LOG_COMPACTION_SQL),
    (jobs.run_staged_log_retention, jobs.STAGED_LOG_RETENTION_SQL),
    (jobs.run_purchase_enrichment_live_lookup, jobs.PURCHASE_ENRICHMENT_LIVE_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    ok, diff = frames_equal(query(spark, base).toPandas(), duckdb_frame(base, sql))
    assert ok, diff


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_final_output_matches_reference_sql(spark, data_root, query, sql):
    base = os.path.join(data_root, "odd")
    ok, diff = frames_equal(query(spark, base).toPandas(), duckdb_frame(base, sql))
    assert ok, diff
