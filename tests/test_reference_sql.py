"""Each matching, posting and report query equals its reference SQL, run in DuckDB."""

import pytest

from cuadra import queries as q
from cuadra.functions import html, text, times
from cuadra.operators import follow_up, messages, monitoring, posting, reconcile
from cuadra.plans import ingest, reconcile_jobs
from cuadra.sources import tables

from helpers import duckdb_rows, rows_of

CASES = [
    (q.search_bound_text, times.SEARCH_BOUND_TEXT_SQL),
    (q.report_date_text, times.REPORT_DATE_TEXT_SQL),
    (q.html_row, html.HTML_ROW_SQL),
    (q.tax_id_by_pattern, text.TAX_ID_BY_PATTERN_SQL),
    (q.tax_id_by_position, text.TAX_ID_BY_POSITION_SQL),
    (q.contains_any_query, text.CONTAINS_ANY_SQL),
    (q.latest_staged_time, ingest.LATEST_STAGED_TIME_SQL),
    (q.staging_with_flags, reconcile.STAGING_WITH_FLAGS_SQL),
    (q.pending_payments, reconcile.PENDING_PAYMENTS_SQL),
    (q.ledger_match_flags, reconcile.LEDGER_MATCH_FLAGS_SQL),
    (q.unmatched_payments, reconcile.UNMATCHED_PAYMENTS_SQL),
    (q.reportable_payments, reconcile.REPORTABLE_PAYMENTS_SQL),
    (q.unmatched_projection, reconcile.UNMATCHED_PROJECTION_SQL),
    (q.distinct_unmatched, reconcile.DISTINCT_UNMATCHED_SQL),
    (q.unmatched_count, reconcile.UNMATCHED_COUNT_SQL),
    (q.newest_first, reconcile.NEWEST_FIRST_SQL),
    (q.ledger_scan, tables.LEDGER_SCAN_SQL),
    (q.repeated_staged_txn, monitoring.REPEATED_STAGED_TXN_SQL),
    (q.ledger_key_quality, monitoring.LEDGER_KEY_QUALITY_SQL),
    (q.unmatched_by_day, monitoring.UNMATCHED_BY_DAY_SQL),
    (q.attach_recipients, messages.ATTACH_RECIPIENTS_SQL),
    (q.digest_rows, messages.DIGEST_ROWS_SQL),
    (q.posting_account_check, posting.POSTING_ACCOUNT_CHECK_SQL),
    (q.posting_duplicate_check, posting.POSTING_DUPLICATE_CHECK_SQL),
    (q.first_posting_wins, posting.FIRST_POSTING_WINS_SQL),
    (q.force_post_unmatched, posting.FORCE_POST_UNMATCHED_SQL),
    (q.posting_requests, posting.POSTING_REQUESTS_SQL),
    (q.pending_snapshot, reconcile_jobs.PENDING_SNAPSHOT_SQL),
    (q.mark_reported, reconcile_jobs.MARK_REPORTED_SQL),
    (q.mark_processed, reconcile_jobs.MARK_REPORTED_SQL),
    (q.reconciliation_report, reconcile_jobs.RECONCILIATION_REPORT_SQL),
    (q.booked_amount_check, follow_up.BOOKED_AMOUNT_CHECK_SQL),
    (q.posting_reconciliation, follow_up.POSTING_RECONCILIATION_SQL),
    (q.post_reported_payments, reconcile_jobs.POST_REPORTED_PAYMENTS_SQL),
    (q.shared_snapshot_run, reconcile_jobs.SHARED_SNAPSHOT_RUN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, fn, sql):
    for root in [sf001] + ([odd_dir] if odd_dir else []):
        cols, expected = duckdb_rows(root, sql)
        assert rows_of(fn(spark, root), cols) == expected, root
