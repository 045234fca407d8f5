"""Report and forced-posting runs over a frozen pending snapshot.

A run first freezes the pending rows into its ``snapshots`` partition (or reuses it when
retried). It then writes what it decided (the report rows, or each row's posting
outcome) once to its own partition, derives the outbox messages and postings from that
table, and writes its ``marks`` last.
Everything the run decides is computed from the snapshot, so rows staged while it runs
stay pending, and a retry with the same ``run_id`` reproduces the same partitions.
A completed run also records the batches its snapshot covered; later snapshots read only
the others. This relies on batches being written whole by ingest runs that
do not overlap a snapshot, as the scheduled run guarantees.
Postings written by the run itself never count as "already in the ledger" for that run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from cuadra.operators import messages, posting, reconcile
from cuadra.plans.store import Warehouse
from cuadra.sources.tables import primary_ids, secondary_ids

SNAPSHOT_COLUMNS = ["batch_id", "row_id", "txn_id", "payer_id", "amount", "created_at", "description", "metadata",
                    "operation_type", "status"]


@dataclass
class Ledgers:
    """The ledgers matching reads; ``postings`` is replaced by the warehouse's own table."""

    primary_ledger: DataFrame
    secondary_ledger: DataFrame
    accounts: DataFrame
    recipients: DataFrame


def open_batches(wh: Warehouse) -> list[int]:
    """Staged batches that no completed run has covered, whatever their numbers.

    A completed run has marked every row of the batches it covered, so later snapshots
    leave those out. The list has one number per ingest run since the last such run.
    """
    covered = wh.read("completed_runs").select(F.col("covered_batch_id").alias("batch_id"))
    rows = wh.read("staging").select("batch_id").distinct().join(covered, "batch_id", "left_anti").collect()
    return sorted(int(r["batch_id"]) for r in rows)


def take_snapshot(wh: Warehouse, run_id: int) -> DataFrame:
    """The run's pending rows, written once and reused by every retry of the run.

    Only batches not yet covered by a completed run are read: staging by partition
    pruning, marks by a pushed-down filter on their batch id.
    """
    if not wh.has_partition("snapshots", run_id=run_id):
        batches = open_batches(wh)
        wh.write_partition("snapshot_coverage", wh.spark.createDataFrame(
            [(b,) for b in batches], "covered_batch_id long"), run_id=run_id)
        staging, marks = (wh.read(t).where(F.col("batch_id").isin(batches)) for t in ("staging", "marks"))
        pending = reconcile.pending_payments(staging, marks)
        wh.write_partition("snapshots", pending.select(*SNAPSHOT_COLUMNS), run_id=run_id)
    return wh.read_partition("snapshots", run_id=run_id)


def next_run_id_of(marks: DataFrame, postings: DataFrame) -> int:
    """One more than the largest run id among ``marks`` and ``postings`` (1 when empty)."""
    top = (marks.select("run_id").unionByName(postings.select("run_id"))
           .agg(F.max("run_id").alias("m")).first()["m"])
    return 1 if top is None else int(top) + 1


def next_run_id(wh: Warehouse) -> int:
    """The next free run id of a warehouse, its history included.

    Completed runs count even if they marked and posted nothing: with the same id, the next
    run would take over their empty snapshot.
    """
    return next_run_id_of(wh.read("marks").select("run_id").unionByName(wh.read("completed_runs").select("run_id")),
                          wh.read("postings"))


def ledger_ids(wh: Warehouse, ledgers: Ledgers, run_id: int) -> tuple[DataFrame, DataFrame]:
    earlier = wh.read("postings").where(F.col("run_id") != run_id)
    return primary_ids(ledgers.primary_ledger, earlier), secondary_ids(ledgers.secondary_ledger)


def report_of(snapshot: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    return reconcile.report_rows(snapshot, primary, secondary)


def write_report(wh: Warehouse, snapshot: DataFrame, ledgers: Ledgers, run_id: int) -> DataFrame:
    """The run's report rows, decided once; a retry reads them whatever the ledgers hold by then."""
    if not wh.has_partition("reports", run_id=run_id):
        primary, secondary = ledger_ids(wh, ledgers, run_id)
        wh.write_partition("reports", report_of(snapshot, primary, secondary), run_id=run_id)
    return wh.read_partition("reports", run_id=run_id).drop("run_id")


def write_outcomes(wh: Warehouse, snapshot: DataFrame, ledgers: Ledgers, run_id: int) -> DataFrame:
    """Every unmatched row's posting outcome, decided once.

    By the time of a retry a ledger may have booked the run's own postings; they must not
    be taken for payments that were there before.
    """
    if not wh.has_partition("outcomes", run_id=run_id):
        primary, secondary = ledger_ids(wh, ledgers, run_id)
        wh.write_partition("outcomes", posting_outcomes(snapshot, primary, secondary, ledgers.accounts), run_id=run_id)
    return wh.read_partition("outcomes", run_id=run_id).drop("run_id")


def write_digest(wh: Warehouse, report: DataFrame, ledgers: Ledgers, run_id: int) -> None:
    write_messages(wh, messages.unmatched_digest(messages.digest_rows(report), ledgers.recipients, run_id), run_id)


def write_messages(wh: Warehouse, digest: DataFrame, run_id: int) -> None:
    wh.write_partition("outbox", digest.select("kind", "recipients", "subject", "body",
                                               F.col("day").cast("string").alias("ref")),
                       kind="digest", run_id=run_id)


def write_marks(wh: Warehouse, snapshot: DataFrame, flagged: DataFrame, run_id: int) -> None:
    """Write the run's marks, then record the run as completed with its coverage."""
    wh.write_partition("marks", mark_rows(snapshot, flagged, run_id), run_id=run_id)
    complete_run(wh, wh.read_partition("snapshot_coverage", run_id=run_id), run_id)


def complete_run(wh: Warehouse, coverage: DataFrame | None, run_id: int) -> None:
    """Record a run as completed: one row for itself, with no batch, and one for each batch that it covered."""
    own = wh.spark.range(1).select(F.lit(None).cast("long").alias("covered_batch_id"))
    wh.write_partition("completed_runs", own if coverage is None else own.unionByName(coverage.select("covered_batch_id")),
                       run_id=run_id)


def mark_rows(snapshot: DataFrame, flagged: DataFrame, run_id: int) -> DataFrame:
    """One mark per snapshot row; ``reported`` when its row key is among ``flagged``."""
    keys = flagged.select(*reconcile.STAGING_KEY).distinct().withColumn("reported", F.lit(True))
    return (snapshot.select(*reconcile.STAGING_KEY).join(keys, reconcile.STAGING_KEY, "left")
            .select(*reconcile.STAGING_KEY, F.coalesce("reported", F.lit(False)).alias("reported"),
                    F.lit(run_id).cast("long").alias("run_id")))


def reconciliation_report(wh: Warehouse, ledgers: Ledgers, run_id: int) -> DataFrame:
    """Report the snapshot's approved payments found in neither ledger.

    Appends one digest message per creation day (none when nothing is unmatched), then a
    mark for every snapshot row, reported when the row is in the report. Returns the
    report rows with their newest-first position.
    """
    snapshot = take_snapshot(wh, run_id)
    report = write_report(wh, snapshot, ledgers, run_id)
    write_digest(wh, report, ledgers, run_id)
    write_marks(wh, snapshot, report, run_id)
    return reconcile.newest_first(report)


def posting_outcomes(snapshot: DataFrame, primary: DataFrame, secondary: DataFrame,
                     accounts: DataFrame) -> DataFrame:
    """Every unmatched snapshot row with its posting outcome; tax id is the payer id."""
    unmatched = reconcile.unmatched_payments(snapshot, primary, secondary)
    checked = posting.posting_account_check(unmatched, accounts)
    return posting.first_posting_wins(checked)


def force_post_unmatched(wh: Warehouse, ledgers: Ledgers, run_id: int, write_run_marks: bool = True) -> DataFrame:
    """Post the snapshot's unmatched payments whose payer has an account.

    Appends the run's postings, then marks every snapshot row processed (reported when
    unmatched), so refused rows are never retried. Returns every unmatched row with its
    outcome, refused ones included.
    """
    snapshot = take_snapshot(wh, run_id)
    outcomes = write_outcomes(wh, snapshot, ledgers, run_id)
    wh.write_partition("postings", posting.posting_requests(outcomes, run_id), run_id=run_id)
    if write_run_marks:
        write_marks(wh, snapshot, outcomes, run_id)
    return outcomes.select("batch_id", "row_id", "txn_id", F.col("payer_id").alias("tax_id"), "amount",
                           "created_at", "outcome")


def post_reported_payments(wh: Warehouse, ledgers: Ledgers, run_id: int) -> DataFrame:
    """Post what earlier runs reported as unmatched and no ledger has booked since.

    Snapshots leave out every row that a run has marked, so without this run nobody would
    look at a reported payment again. The rows stay marked as they are; those refused for
    lack of an account are judged again by the next such run. Returns every row ever
    reported with its outcome, 'booked' where a ledger holds the payment by now. A retry
    reads the outcomes of the first attempt, whatever the ledgers hold by then.
    """
    if not wh.has_partition("outcomes", run_id=run_id):
        reported = wh.read("marks").where("reported").select(*reconcile.STAGING_KEY)
        rows = wh.read("staging").join(reported, reconcile.STAGING_KEY, "left_semi")
        judged = posting_outcomes(rows, *ledger_ids(wh, ledgers, run_id), ledgers.accounts)
        outcomes = rows.join(judged.select(*reconcile.STAGING_KEY, "outcome"), reconcile.STAGING_KEY, "left")
        wh.write_partition("outcomes", outcomes.withColumn("outcome", F.coalesce("outcome", F.lit("booked"))), run_id=run_id)
    outcomes = wh.read_partition("outcomes", run_id=run_id).drop("run_id")
    wh.write_partition("postings", posting.posting_requests(outcomes, run_id), run_id=run_id)
    complete_run(wh, None, run_id)
    return outcomes


def shared_snapshot_run(wh: Warehouse, ledgers: Ledgers, run_id: int) -> DataFrame:
    """Report and force-post over one snapshot, so neither job hides rows from the other.

    One mark per snapshot row, reported when the row is in neither ledger.
    """
    snapshot = take_snapshot(wh, run_id)
    report = write_report(wh, snapshot, ledgers, run_id)
    write_digest(wh, report, ledgers, run_id)
    outcomes = write_outcomes(wh, snapshot, ledgers, run_id)
    wh.write_partition("postings", posting.posting_requests(outcomes, run_id), run_id=run_id)
    write_marks(wh, snapshot, outcomes, run_id)
    in_report = report.select(*reconcile.STAGING_KEY).distinct().withColumn("in_report", F.lit(True))
    return (snapshot.select(*reconcile.STAGING_KEY, "txn_id")
            .join(in_report, reconcile.STAGING_KEY, "left")
            .join(outcomes.select(*reconcile.STAGING_KEY, "outcome"), reconcile.STAGING_KEY, "left")
            .select(*reconcile.STAGING_KEY, "txn_id", F.coalesce("in_report", F.lit(False)).alias("in_report"),
                    "outcome"))


def ingest_then_force_post(wh: Warehouse, feed: DataFrame | str, ledgers: Ledgers, params, run_id: int,
                           force_post: bool = False) -> DataFrame:
    """The scheduled run: ingest one batch, then optionally force-post.

    ``feed`` is the landing folder or glob of the feed files, or a table of feed lines.
    With ``force_post`` the posting runs over every pending row, those just staged
    included, and persists its postings and marks. Returns the rows staged by this run
    with their outcome: NULL without posting, 'matched' when a ledger holds the id, else
    the posting outcome.
    """
    from cuadra.plans.ingest import run_ingest, run_landed_ingest

    ingest = run_landed_ingest if isinstance(feed, str) else run_ingest
    staged = ingest(wh, feed, ledgers.accounts, ledgers.recipients, params).select("batch_id", "row_id", "txn_id")
    return with_outcomes(wh, staged, ledgers, run_id, force_post)


def with_outcomes(wh: Warehouse, staged: DataFrame, ledgers: Ledgers, run_id: int, force_post: bool) -> DataFrame:
    """Staged rows with their ``outcome``, after a forced posting where that is wanted."""
    if not force_post:
        return staged.withColumn("outcome", F.lit(None).cast("string"))
    outcomes = force_post_unmatched(wh, ledgers, run_id).select("batch_id", "row_id", "outcome")
    return (staged.join(outcomes, ["batch_id", "row_id"], "left")
            .withColumn("outcome", F.coalesce("outcome", F.lit("matched"))))


def search_then_force_post(wh: Warehouse, search, ledgers: Ledgers, params, run_id: int,
                           force_post: bool = True) -> DataFrame:
    """The production run: search for new payments, stage them, post what no ledger holds.

    ``search`` is as for :func:`cuadra.plans.ingest.run_search_ingest`. Returns the staged
    items with their outcome, as :func:`ingest_then_force_post` does.
    """
    from cuadra.plans.ingest import run_search_ingest

    staged = run_search_ingest(wh, search, ledgers.accounts, ledgers.recipients, params)
    return with_outcomes(wh, staged, ledgers, run_id, force_post)


# Reference SQL (DuckDB, input tables as views of the same names) -------------------------

def _run_sql(tail: str) -> str:
    from cuadra.operators.posting import NEXT_RUN_ID_SQL, POSTING_OUTCOMES_CTES

    return POSTING_OUTCOMES_CTES + tail.replace("{next_run}", NEXT_RUN_ID_SQL)


PENDING_SNAPSHOT_SQL = _run_sql("""
SELECT batch_id, row_id, txn_id, payer_id, amount, created_at, description, metadata, operation_type, status,
       {next_run} AS run_id
FROM pending""")

MARK_REPORTED_SQL = _run_sql("""
SELECT p.batch_id, p.row_id,
       EXISTS (SELECT 1 FROM report r WHERE r.batch_id = p.batch_id AND r.row_id = p.row_id) AS reported,
       {next_run} AS run_id
FROM pending p""")

RECONCILIATION_REPORT_SQL = _run_sql("""
SELECT *, row_number() OVER (ORDER BY created_at DESC, batch_id DESC, row_id DESC) AS pos FROM report""")

SHARED_SNAPSHOT_RUN_SQL = _run_sql("""
SELECT p.batch_id, p.row_id, p.txn_id,
       EXISTS (SELECT 1 FROM report r WHERE r.batch_id = p.batch_id AND r.row_id = p.row_id) AS in_report,
       o.outcome
FROM pending p LEFT JOIN outcomes o ON o.batch_id = p.batch_id AND o.row_id = p.row_id""")

POST_REPORTED_PAYMENTS_SQL = """
WITH ids AS (
    SELECT txn_id AS id FROM primary_ledger UNION SELECT txn_id FROM later_ledger UNION SELECT txn_id FROM postings
    UNION SELECT CAST(payment_ref AS VARCHAR) FROM secondary_ledger),
holders AS (SELECT account_id FROM accounts UNION SELECT account_id FROM later_accounts),
judged AS (
    SELECT s.*, EXISTS (SELECT 1 FROM ids WHERE id = s.txn_id) AS booked,
           EXISTS (SELECT 1 FROM holders h WHERE h.account_id = s.payer_id) AS has_account
    FROM staging s
    WHERE EXISTS (SELECT 1 FROM marks m WHERE m.batch_id = s.batch_id AND m.row_id = s.row_id AND m.reported))
SELECT batch_id, row_id, txn_id, payer_id, amount, created_at,
       CASE WHEN booked THEN 'booked' WHEN NOT has_account THEN 'no_account'
            WHEN row_number() OVER (PARTITION BY txn_id, booked, has_account
                                    ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1 THEN 'post'
            ELSE 'already_posted' END AS outcome
FROM judged"""
