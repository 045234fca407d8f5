"""Every report and job of the engine as a function of ``(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``. Functions that
write (ingest, report, posting) do so into a fresh warehouse under the session's
checkpoint folder, layered over the input tables' history, and return what the job
produced; the input folder itself is never written.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import SparkSession, functions as F

from cuadra.functions.html import staged_html_row
from cuadra.functions.text import contains_any, tax_id_by_pattern as tax_pattern, tax_id_by_position as tax_position
from cuadra.functions.times import report_date_text as date_text, search_bound_text as bound_text
from cuadra.operators import classify, follow_up, gate, messages, monitoring, parse, posting, reconcile
from cuadra.plans import compaction, history, ingest, landing, reconcile_jobs
from cuadra.plans.store import Warehouse
from cuadra.session import fresh_work_dir
from cuadra.sources import tables

HISTORY = ("staging", "marks", "postings")


def _sources(spark: SparkSession, root: str) -> tables.Sources:
    return tables.Sources(spark, root)


def _warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    src = _sources(spark, root)
    return Warehouse(spark, fresh_work_dir(spark, label), base={t: src.path(t) for t in HISTORY})


def _ledgers(src: tables.Sources) -> reconcile_jobs.Ledgers:
    return reconcile_jobs.Ledgers(src.primary_ledger, src.secondary_ledger, src.accounts, src.recipients)


def _ingest_params(src: tables.Sources) -> ingest.IngestParams:
    return ingest.IngestParams(batch_id=ingest.next_batch_id(src.staging),
                               loaded_at=dt.datetime.now(dt.timezone.utc),
                               now=dt.datetime.now())


def _landed_slice(spark, root):
    """The feed rows of the next ingest slice, with its parameters and start."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "landing")
    p = _ingest_params(src)
    lower = ingest.lower_bound(src.staging, p.step, p.initial_start)
    landing.land_feed(wh, src.landing)
    return landing.payments_created(wh, lower, p.now), p, lower


def _primary(src):
    return tables.primary_ids(src.primary_ledger, src.postings)


def _secondary(src):
    return tables.secondary_ids(src.secondary_ledger)


def _pending(src):
    return reconcile.pending_payments(src.staging, src.marks)


def _unmatched(src):
    return reconcile.unmatched_payments(_pending(src), _primary(src), _secondary(src))


def _report(src):
    return reconcile.report_rows(_pending(src), _primary(src), _secondary(src))


def _next_run_id(src):
    return reconcile_jobs.next_run_id_of(src.marks, src.postings)


def _judged_all(src):
    """Every distinct feed line judged by the ingest rules, with no time slice."""
    return ingest.judge(parse.feed_payments(src.payment_feed), src.accounts)


def _eligible(src):
    ok = parse.parsed_payments(src.payment_feed)
    return classify.eligible_payments(ok)


def _gated(src):
    return gate.transfer_account_gate(
        classify.transfers_to_verify(classify.recover_payer_id(_eligible(src))), src.accounts)


# Scalar functions over staging and the feed ------------------------------------------

def search_bound_text(spark, root):
    """Each staged creation time as the search API's bound text."""
    s = _sources(spark, root).staging
    return s.select("batch_id", "row_id", bound_text(F.col("created_at")).alias("bound"))


def report_date_text(spark, root):
    """Each staged creation date as day/month/year."""
    s = _sources(spark, root).staging
    return s.select("batch_id", "row_id", date_text(F.col("created_at")).alias("date_text"))


def html_row(spark, root):
    """Each staged payment as an escaped four-cell HTML row."""
    s = _sources(spark, root).staging
    return s.select("batch_id", "row_id", staged_html_row(F.col("metadata"), F.col("txn_id"), F.col("amount"),
                                                          F.col("created_at")).alias("html"))


def tax_id_by_pattern(spark, root):
    """Tax id of each staged row, found by pattern in its metadata."""
    s = _sources(spark, root).staging
    return s.select("batch_id", "row_id", tax_pattern(F.col("metadata")).alias("tax_id"))


def tax_id_by_position(spark, root):
    """Tax id of each staged row, cut from its metadata at the legacy position."""
    s = _sources(spark, root).staging
    return s.select("batch_id", "row_id", tax_position(F.col("metadata")).alias("tax_id"))


def contains_any_query(spark, root):
    """Excluded-phrase hits of each staged description, exact and ignoring case."""
    s = _sources(spark, root).staging
    return s.select("batch_id", "row_id", contains_any(F.col("description")).alias("hit"),
                    contains_any(F.col("description"), ignore_case=True).alias("hit_ignore_case"))


def raw_payment_parse(spark, root):
    """Check every feed line and put the unusable ones into quarantine."""
    src = _sources(spark, root)
    return ingest.check_lines(src.payment_feed, _warehouse(spark, root, "parse"), ingest.next_batch_id(src.staging))


def json_path_text(spark, root):
    """The eleven payment paths of every parsed line, absent and null told apart."""
    return parse.json_path_text(_sources(spark, root).payment_feed)


def metadata_text(spark, root):
    """Metadata of every parsed line as the text later rules match."""
    return parse.metadata_texts(_sources(spark, root).payment_feed)


def local_timestamp_query(spark, root):
    """Creation text and wall-clock time of every parsed line."""
    return parse.local_timestamps(_sources(spark, root).payment_feed)


def is_all_digits(spark, root):
    """Digit test of each string external reference."""
    return parse.external_reference_digits(_sources(spark, root).payment_feed)


def money_cast(spark, root):
    """Two-decimal amount and posting amount of every parsed line."""
    return parse.money_values(_sources(spark, root).payment_feed)


# Ingest rules --------------------------------------------------------------------------

def flatten_payments(spark, root):
    """Every parsed feed payment as flat text columns."""
    return parse.flatten_payments(_sources(spark, root).payment_feed)


def tag_payment_links(spark, root):
    """Payment-link flag and relabelled metadata of each parsed payment."""
    df = classify.tag_payment_links(parse.parsed_payments(_sources(spark, root).payment_feed))
    return df.select("row_id", "is_payment_link", "metadata")


def tag_telesales(spark, root):
    """Telesales flag and relabelled values of each parsed payment."""
    df = classify.tagged(parse.parsed_payments(_sources(spark, root).payment_feed))
    return df.select("row_id", "is_telesales", "payer_id", "payer_id_is_json_null", "operation_type",
                     "description", "metadata")


def eligible_payments(spark, root):
    """Parsed payments that pass the eligibility rules, with their tagged values."""
    return _eligible(_sources(spark, root)).select(*classify.ELIGIBLE_COLUMNS)


def recover_payer_id(spark, root):
    """Payer id of each eligible payment after recovery from its metadata."""
    return classify.recover_payer_id(_eligible(_sources(spark, root))).select("row_id", "payer_id", "recovered")


def transfers_to_verify(spark, root):
    """Which eligible payments must be checked against customer accounts."""
    df = classify.transfers_to_verify(classify.recover_payer_id(_eligible(_sources(spark, root))))
    return df.select("row_id", "operation_type", "description", "needs_account")


def transfer_account_gate(spark, root):
    """Gate verdict ('held' or 'pass') of each eligible payment."""
    return _gated(_sources(spark, root)).select("row_id", "txn_id", "payer_id", "gate")


def staging_quarantine(spark, root):
    """Eligible rows that fail a staging type or width check, with the first reason."""
    src = _sources(spark, root)
    batch_id = ingest.next_batch_id(src.staging)
    wh = _warehouse(spark, root, "quarantine")
    wh.write_partition("quarantine", _judged_all(src).where(
        F.col("eligible") & (F.col("gate") == "pass") & F.col("reject_reason").isNotNull()), batch_id=batch_id)
    return wh.read_partition("quarantine", batch_id=batch_id).select("batch_id", "row_id", "raw", "reject_reason")


def staging_append(spark, root):
    """Stage every accepted feed payment as one batch and return the written rows."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "staging-append")
    params = _ingest_params(src)
    staged = ingest.staged_rows(_judged_all(src), params.batch_id, params.loaded_at)
    wh.write_partition("staging", staged, batch_id=params.batch_id)
    return wh.read_partition("staging", batch_id=params.batch_id)


def stamp_batch(spark, root):
    """The batch number given to every row of the next ingest slice."""
    payments, p, lower = _landed_slice(spark, root)
    kept = ingest.incremental_slice(payments, _sources(spark, root).staging, lower, p.now, p.step)
    return kept.select("row_id", F.lit(p.batch_id).cast("long").alias("batch_id")).distinct()


def incremental_slice(spark, root):
    """Feed rows created after the newest staged payment, up to now."""
    payments, p, lower = _landed_slice(spark, root)
    kept = ingest.incremental_slice(payments, _sources(spark, root).staging, lower, p.now, p.step)
    return ingest.slice_rows(kept)


def latest_staged_time(spark, root):
    """The newest creation time in staging."""
    return ingest.latest_staged_time(_sources(spark, root).staging)


def ingest_disposition(spark, root):
    """What the next ingest batch does with each feed row of its slice, and why."""
    src = _sources(spark, root)
    payments, params, lower = _landed_slice(spark, root)
    return ingest.disposition_rows(ingest.judged_slice(payments, src.staging, src.accounts, params, lower))


def ingest_payments(spark, root):
    """Run one ingest batch over the new feed rows and return the staged rows."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "ingest")
    return ingest.run_landed_ingest(wh, src.landing, src.accounts, src.recipients, _ingest_params(src))


def unknown_account_alerts(spark, root):
    """One alert per feed transfer held for lack of a customer account."""
    src = _sources(spark, root)
    held = _judged_all(src).where(F.col("disposition") == "held")
    wh, run_id = _warehouse(spark, root, "alerts"), ingest.next_batch_id(src.staging)
    alerts = messages.unknown_account_alerts(held, src.recipients, run_id).checkpoint()
    ingest.write_alerts(wh, alerts, run_id)
    return alerts


def attach_recipients(spark, root):
    """Addresses of the alert and digest messages."""
    return messages.attach_recipients(_sources(spark, root).recipients)


# Reconciliation ------------------------------------------------------------------------

def ledger_scan(spark, root):
    """Distinct keys of the ledgers, postings and accounts that matching reads."""
    src = _sources(spark, root)
    return tables.ledger_scan(src.primary_ledger, src.postings, src.secondary_ledger, src.accounts)


def pending_payments(spark, root):
    """Staged payments no reconciliation run has seen yet."""
    return _pending(_sources(spark, root))


def staging_with_flags(spark, root):
    """Each staged payment with its processed and reported flags."""
    src = _sources(spark, root)
    return reconcile.staging_with_flags(src.staging, src.marks)


def ledger_match_flags(spark, root):
    """Which ledger holds each pending payment."""
    src = _sources(spark, root)
    return reconcile.ledger_match_flags(_pending(src), _primary(src), _secondary(src))


def unmatched_payments(spark, root):
    """Pending payments found in neither ledger."""
    return _unmatched(_sources(spark, root))


def reportable_payments(spark, root):
    """Pending payments that belong in the report."""
    return reconcile.reportable_payments(_pending(_sources(spark, root)))


def unmatched_projection(spark, root):
    """Unmatched payments projected to the report columns, tax id from metadata."""
    return reconcile.unmatched_projection(_unmatched(_sources(spark, root)), "metadata")


def distinct_unmatched(spark, root):
    """The report's unmatched list with identical rows once."""
    return _report(_sources(spark, root))


def unmatched_count(spark, root):
    """How many report rows there are."""
    return reconcile.unmatched_count(_report(_sources(spark, root)))


def newest_first(spark, root):
    """The report rows, numbered newest first."""
    return reconcile.newest_first(_report(_sources(spark, root)))


def repeated_staged_txn(spark, root):
    """Payment ids staged more than once."""
    return monitoring.repeated_staged_txn(_sources(spark, root).staging)


def ledger_key_quality(spark, root):
    """Null, repeated and padded ids in each ledger."""
    src = _sources(spark, root)
    return monitoring.ledger_key_quality(src.primary_ledger, src.secondary_ledger)


def unmatched_by_day(spark, root):
    """Report rows per creation day."""
    return monitoring.unmatched_by_day(_report(_sources(spark, root)))


def approx_distinct_unmatched_txn(spark, root):
    """Estimated number of distinct unmatched payment ids."""
    return monitoring.approx_distinct_txn(_unmatched(_sources(spark, root)))


def approx_unmatched_amount_quantiles(spark, root):
    """Estimated median, 90th and 99th percentile of unmatched amounts."""
    return monitoring.approx_amount_quantiles(_unmatched(_sources(spark, root)))


def late_approved_payments(spark, root):
    """Approved feed payments the incremental fetch can no longer pick up."""
    src = _sources(spark, root)
    return ingest.late_approved_payments(parse.parsed_payments(src.payment_feed), src.staging)


# Posting -------------------------------------------------------------------------------

def posting_account_check(spark, root):
    """Whether each unmatched payment's payer has a customer account."""
    src = _sources(spark, root)
    return posting.posting_account_check(_unmatched(src), src.accounts).select(
        "batch_id", "row_id", "txn_id", "payer_id", "account_ok")


def posting_duplicate_check(spark, root):
    """Whether each pending payment is already in the primary ledger or posted."""
    src = _sources(spark, root)
    return posting.posting_duplicate_check(_pending(src).select("batch_id", "row_id", "txn_id"), _primary(src))


def first_posting_wins(spark, root):
    """Posting outcome of each unmatched payment."""
    src = _sources(spark, root)
    return reconcile_jobs.posting_outcomes(_pending(src), _primary(src), _secondary(src), src.accounts).select(
        "batch_id", "row_id", "txn_id", "outcome")


def posting_requests(spark, root):
    """Run a forced posting and return the requests it appended to postings."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "posting")
    run_id = reconcile_jobs.next_run_id(wh)
    reconcile_jobs.force_post_unmatched(wh, _ledgers(src), run_id)
    return wh.read_partition("postings", run_id=run_id)


# Runs ----------------------------------------------------------------------------------

def pending_snapshot(spark, root):
    """Freeze the pending payments for a new run and return the snapshot."""
    wh = _warehouse(spark, root, "snapshot")
    return reconcile_jobs.take_snapshot(wh, reconcile_jobs.next_run_id(wh))


def mark_reported(spark, root):
    """Reported flag of each pending row for a new report run."""
    src = _sources(spark, root)
    return reconcile_jobs.mark_rows(_pending(src), _report(src), _next_run_id(src))


def mark_processed(spark, root):
    """Run a report and return the marks it wrote for its snapshot."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "marks")
    run_id = reconcile_jobs.next_run_id(wh)
    reconcile_jobs.reconciliation_report(wh, _ledgers(src), run_id)
    return wh.read_partition("marks", run_id=run_id)


def digest_rows(spark, root):
    """The report as HTML rows, one part per creation day."""
    return messages.digest_rows(_report(_sources(spark, root)))


def unmatched_digest(spark, root):
    """The digest messages of a new report run."""
    src = _sources(spark, root)
    wh, run_id = _warehouse(spark, root, "digest"), _next_run_id(src)
    digest = messages.unmatched_digest(messages.digest_rows(_report(src)), src.recipients, run_id).checkpoint()
    reconcile_jobs.write_messages(wh, digest, run_id)
    return digest


def reconciliation_report(spark, root):
    """Run a report: digest, marks, and the numbered unmatched list."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "report")
    return reconcile_jobs.reconciliation_report(wh, _ledgers(src), reconcile_jobs.next_run_id(wh))


def force_post_unmatched(spark, root):
    """Run a forced posting and return every unmatched row with its outcome."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "force-post")
    return reconcile_jobs.force_post_unmatched(wh, _ledgers(src), reconcile_jobs.next_run_id(wh))


def shared_snapshot_run(spark, root):
    """Run report and forced posting over one snapshot."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "shared")
    return reconcile_jobs.shared_snapshot_run(wh, _ledgers(src), reconcile_jobs.next_run_id(wh))


def ingest_then_force_post(spark, root, force_post: bool = False):
    """The scheduled run: ingest a batch, then force-post the pending unmatched rows when
    the posting switch is on (it is off by default)."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "scheduled")
    return reconcile_jobs.ingest_then_force_post(wh, src.landing, _ledgers(src), _ingest_params(src),
                                                 reconcile_jobs.next_run_id(wh), force_post)


# Landed search pages ---------------------------------------------------------------------


def ingest_from_pages(spark, root):
    """Ingest every item the page walks return, as one batch, and return the staged items."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "pages")
    p = _ingest_params(src)
    return ingest.run_pages_ingest(wh, src.search_pages, src.accounts, src.recipients, p.batch_id, p.loaded_at).drop("row_id")


def search_ingest_run(spark, root, force_post: bool = True):
    """Stage the payments that a search since the newest staged one returns, then force-post."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "search")
    params = dataclasses.replace(_ingest_params(src), now=dt.datetime.max)
    rows = reconcile_jobs.search_then_force_post(wh, lambda start, end: src.search_pages, _ledgers(src), params,
                                                 reconcile_jobs.next_run_id(wh), force_post)
    return rows.select("slice_from", "slice_to", "page_offset", "position", "txn_id", "payer_id", "amount", "created_at",
                       "outcome")


def compact_run_tables(spark, root):
    """Merge the small files of finished runs and return staging as read afterwards."""
    src = _sources(spark, root)
    wh = Warehouse(spark, fresh_work_dir(spark, "compact"))
    compaction.import_runs(wh, src.staging, src.marks, src.postings)
    compaction.compact(wh)
    return wh.read("staging")


# Follow-up -------------------------------------------------------------------------------

def recover_missed_payments(spark, root):
    """Stage the payments that every incremental ingest has missed."""
    src = _sources(spark, root)
    accounts = src.accounts.unionByName(src.later_accounts)
    return ingest.recover_missed_payments(_warehouse(spark, root, "missed"), src.payment_feed, accounts, src.recipients,
                                          _ingest_params(src)).select("row_id", "txn_id", "payer_id", "amount", "created_at")


def revoked_payments(spark, root):
    """Payments staged as approved that the provider no longer shows as approved."""
    src = _sources(spark, root)
    return follow_up.revoked_payments(parse.parsed_payments(src.payment_feed), src.staging,
                                      _primary(src).unionByName(_secondary(src)))


def booked_amount_check(spark, root):
    """Staged payments whose booked total differs from the amount paid."""
    src = _sources(spark, root)
    return follow_up.booked_amount_check(src.staging, src.primary_ledger, src.postings, src.secondary_ledger)


def posting_reconciliation(spark, root):
    """Forced postings whose payment was also booked from another origin."""
    src = _sources(spark, root)
    return follow_up.posting_reconciliation(src.postings, src.primary_ledger.unionByName(src.later_ledger))


def alert_follow_up(spark, root):
    """Held transfers whose payer has gained an account since the alert."""
    src = _sources(spark, root)
    return follow_up.alert_follow_up(_gated(src), src.later_accounts, src.staging)


def post_reported_payments(spark, root):
    """Force-post the payments reported by earlier runs that no ledger has booked since."""
    src = _sources(spark, root)
    wh = _warehouse(spark, root, "reported")
    ledgers = dataclasses.replace(_ledgers(src), primary_ledger=src.primary_ledger.unionByName(src.later_ledger),
                                  accounts=src.accounts.unionByName(src.later_accounts))
    return reconcile_jobs.post_reported_payments(wh, ledgers, reconcile_jobs.next_run_id(wh))


def payment_history(spark, root):
    """The periods in which each payment's status and amount stayed the same."""
    return history.update_payment_history(_warehouse(spark, root, "history"), _sources(spark, root).landing)


def unbacked_entries(spark, root):
    """Ledger entries for payments that nobody knows or that aren't approved."""
    src = _sources(spark, root)
    return follow_up.unbacked_entries(parse.parsed_payments(src.payment_feed), src.staging, src.primary_ledger, src.secondary_ledger)


def propose_accounts(spark, root):
    """Customer accounts that held transfers may belong to."""
    src = _sources(spark, root)
    payments = parse.parsed_payments(src.payment_feed).withColumn("provider_metadata", F.col("metadata"))
    checked = classify.transfers_to_verify(classify.recover_payer_id(classify.eligible_payments(payments)))
    return follow_up.propose_accounts(gate.transfer_account_gate(checked, src.accounts), src.accounts)


# Backlog monitoring ------------------------------------------------------------------------

def unmatched_aging(spark, root):
    """Unmatched payments per age bucket, measured from the newest staged creation time."""
    src = _sources(spark, root)
    as_of = ingest.latest_staged_time(src.staging).first()["latest"] or dt.datetime.now()
    return monitoring.unmatched_aging(_unmatched(src), as_of)


def payer_backlog(spark, root):
    """Unmatched rows and amount per payer id."""
    return monitoring.payer_backlog(_unmatched(_sources(spark, root)))


def quarantine_summary(spark, root):
    """Quarantined feed rows per reason over the whole feed."""
    return monitoring.quarantine_summary(_judged_all(_sources(spark, root)))
