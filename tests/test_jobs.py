"""Ingest, report and posting runs: writes, retries, snapshots and their laws."""

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cuadra.operators import parse, reconcile
from cuadra.plans import ingest, reconcile_jobs
from cuadra.plans.store import Warehouse, path_exists
from cuadra.sources.tables import Sources, primary_ids

from helpers import rows_of

HISTORY = ("staging", "marks", "postings")


@pytest.fixture()
def env(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    src = Sources(spark, root)
    wh = Warehouse(spark, str(tmp_path / "wh"), base={t: src.path(t) for t in HISTORY})
    ledgers = reconcile_jobs.Ledgers(src.primary_ledger, src.secondary_ledger, src.accounts, src.recipients)
    params = ingest.IngestParams(batch_id=ingest.next_batch_id(src.staging),
                                 loaded_at=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
                                 now=dt.datetime(2027, 1, 1))
    return src, wh, ledgers, params


def test_ingest_partitions_every_row_and_rerun_changes_nothing(env):
    src, wh, ledgers, params = env
    staged = rows_of(ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, params))
    log = wh.read_partition("ingest_log", batch_id=params.batch_id)
    counts = {r.disposition: r["count"] for r in log.groupBy("disposition").count().collect()}
    assert set(counts) <= {"staged", "held", "quarantined", "rejected"}
    assert log.select("row_id").distinct().count() == log.count()
    assert counts.get("staged", 0) == len(staged)
    assert wh.read_partition("quarantine", batch_id=params.batch_id).count() == counts.get("quarantined", 0)
    assert wh.read_partition("outbox", kind="alert", run_id=params.batch_id).count() == counts.get("held", 0)
    # Retry with the same batch id: same slice, same rows, one copy.
    again = rows_of(ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, params))
    assert again == staged
    assert wh.read("staging").where(F.col("batch_id") == params.batch_id).count() == len(staged)
    # The next batch starts after the newest staged payment: it stages nothing new.
    nxt = ingest.IngestParams(params.batch_id + 1, params.loaded_at, params.now)
    assert log.where("created_at is null").count() > 0
    assert ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, nxt).count() == 0
    # Lines without a creation time are judged once, not with every batch.
    assert wh.read_partition("ingest_log", batch_id=nxt.batch_id).where("created_at is null").count() == 0


def test_dry_run_writes_nothing(env):
    src, wh, ledgers, params = env
    rows = ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, params, dry_run=True)
    assert rows.count() > 0
    assert not path_exists(wh.spark, wh.root)


def test_report_marks_snapshot_and_rerun_is_stable(env):
    src, wh, ledgers, params = env
    run_id = reconcile_jobs.next_run_id(wh)
    report = rows_of(reconcile_jobs.reconciliation_report(wh, ledgers, run_id))
    snapshot = wh.read_partition("snapshots", run_id=run_id)
    marks = wh.read_partition("marks", run_id=run_id)
    n_marks = marks.count()
    assert n_marks == snapshot.count()
    assert marks.where("reported").count() == len(report)
    pending_after = reconcile.pending_payments(wh.read("staging"), wh.read("marks"))
    assert pending_after.join(snapshot, reconcile.STAGING_KEY, "left_semi").count() == 0
    digest = wh.read_partition("outbox", kind="digest", run_id=run_id)
    assert digest.count() == len({r[5].date() for r in report})
    # Rows staged after the snapshot stay pending; the rerun reuses the snapshot.
    ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, params)
    assert rows_of(reconcile_jobs.reconciliation_report(wh, ledgers, run_id)) == report
    assert wh.read_partition("marks", run_id=run_id).count() == n_marks
    new_pending = reconcile.pending_payments(wh.read("staging"), wh.read("marks"))
    assert new_pending.where(F.col("batch_id") == params.batch_id).count() == \
        wh.read_partition("staging", batch_id=params.batch_id).count()


def test_force_post_laws(env):
    src, wh, ledgers, params = env
    run_id = reconcile_jobs.next_run_id(wh)
    out = reconcile_jobs.force_post_unmatched(wh, ledgers, run_id)
    posts = out.where(F.col("outcome") == "post")
    assert posts.groupBy("txn_id").count().where("count > 1").count() == 0
    prior = primary_ids(src.primary_ledger, src.postings)
    assert posts.join(prior, posts.txn_id == prior.id, "left_semi").count() == 0
    with_account = out.where(F.col("outcome") != "no_account").select("txn_id").distinct().count()
    assert posts.count() == with_account
    n_written = wh.read_partition("postings", run_id=run_id).count()
    first = rows_of(out)
    assert n_written == posts.count()
    # Everything in the snapshot is now processed: a second run posts nothing.
    second = reconcile_jobs.force_post_unmatched(wh, ledgers, run_id + 1)
    assert second.count() == 0
    # A rerun of the first run reproduces its postings.
    again = reconcile_jobs.force_post_unmatched(wh, ledgers, run_id)
    assert rows_of(again) == first
    assert wh.read_partition("postings", run_id=run_id).count() == n_written


def test_shared_snapshot_law(env):
    src, wh, ledgers, params = env
    out = reconcile_jobs.shared_snapshot_run(wh, ledgers, reconcile_jobs.next_run_id(wh))
    assert out.where(F.col("in_report") & F.col("outcome").isNull()).count() == 0
    assert out.count() == out.select("batch_id", "row_id").distinct().count()


def test_ingest_then_force_post(env):
    src, wh, ledgers, params = env
    out = reconcile_jobs.ingest_then_force_post(wh, src.payment_feed, ledgers, params, 99, force_post=True)
    outcomes = {r.outcome for r in out.select("outcome").distinct().collect()}
    assert outcomes <= {"matched", "post", "already_posted", "no_account"}
    assert out.count() == wh.read_partition("staging", batch_id=params.batch_id).count()


def test_without_force_post_nothing_is_posted(env):
    src, wh, ledgers, params = env
    out = reconcile_jobs.ingest_then_force_post(wh, src.payment_feed, ledgers, params, 99, force_post=False)
    assert out.where(F.col("outcome").isNotNull()).count() == 0
    assert not path_exists(wh.spark, wh.path("postings")) and not path_exists(wh.spark, wh.path("marks"))


def test_reconcile_plans_run_without_python(env):
    src, wh, ledgers, params = env
    snapshot = reconcile.pending_payments(src.staging, src.marks)
    primary, secondary = reconcile_jobs.ledger_ids(wh, ledgers, 1)
    from cuadra.operators import parse

    for df in (reconcile_jobs.posting_outcomes(snapshot, primary, secondary, src.accounts),
               reconcile.report_rows(snapshot, primary, secondary),
               ingest.judge(parse.feed_payments(src.payment_feed), src.accounts)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_later_runs_read_only_new_batches(env):
    src, wh, ledgers, params = env
    first = reconcile_jobs.next_run_id(wh)
    reconcile_jobs.reconciliation_report(wh, ledgers, first)
    assert reconcile_jobs.open_batches(wh) == []
    ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, params)
    second = first + 1
    snapshot = reconcile_jobs.take_snapshot(wh, second)
    assert {r.batch_id for r in snapshot.select("batch_id").distinct().collect()} == {params.batch_id}
    # The pruned snapshot equals the full pending computation.
    full = reconcile.pending_payments(wh.read("staging"), wh.read("marks"))
    assert rows_of(snapshot.drop("run_id")) == rows_of(full.select(*snapshot.drop("run_id").columns))


def stage_copy(wh, batch_id):
    """A new batch of made-up payment ids, with the columns of some staged rows."""
    rows = wh.read("staging").limit(5).withColumn("txn_id", F.concat(F.lit(f"{batch_id}-"), F.col("txn_id")))
    wh.write_partition("staging", rows, batch_id=batch_id)


def test_snapshot_sees_batches_staged_after_a_run_whatever_their_number(env):
    src, wh, ledgers, params = env
    top = params.batch_id
    stage_copy(wh, top + 5)
    run_id = reconcile_jobs.next_run_id(wh)
    reconcile_jobs.reconciliation_report(wh, ledgers, run_id)
    assert reconcile_jobs.open_batches(wh) == []
    stage_copy(wh, top + 2)
    snapshot = reconcile_jobs.take_snapshot(wh, run_id + 1)
    assert [tuple(r) for r in snapshot.groupBy("batch_id").count().collect()] == [(top + 2, 5)]


def test_finished_runs_stay_as_they_are_when_ledgers_grow(env):
    src, wh, ledgers, params = env
    run_id = reconcile_jobs.next_run_id(wh)
    first = rows_of(reconcile_jobs.shared_snapshot_run(wh, ledgers, run_id))
    tables = ("postings", "reports", "outcomes", "marks")
    before = {t: rows_of(wh.read_partition(t, run_id=run_id)) for t in tables}
    assert before["postings"] and before["reports"]
    booked = wh.read_partition("reports", run_id=run_id).select("txn_id")
    ledgers.primary_ledger = ledgers.primary_ledger.unionByName(booked, allowMissingColumns=True)
    assert rows_of(reconcile_jobs.shared_snapshot_run(wh, ledgers, run_id)) == first
    assert {t: rows_of(wh.read_partition(t, run_id=run_id)) for t in tables} == before


def test_finished_batch_stays_after_a_later_batch(env):
    src, wh, ledgers, params = env
    ingest_batch = lambda p: rows_of(ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, p))
    first = ingest_batch(params)
    stage_copy(wh, params.batch_id + 1)
    assert first and ingest_batch(params) == first


def test_zero_step_refetches_the_newest_second_without_restaging(env):
    import pyarrow.parquet as pq

    import payment_model as model
    from cuadra.operators import parse

    src, wh, ledgers, params = env
    staging = pq.read_table(src.path("staging"), columns=["created_at", "txn_id"]).to_pylist()
    latest = max(r["created_at"] for r in staging)
    staged_ids = {r["txn_id"] for r in staging}
    lower = ingest.lower_bound(src.staging, dt.timedelta(0))
    assert lower == latest
    kept = ingest.incremental_slice(parse.feed_payments(src.payment_feed), src.staging, lower, params.now,
                                    dt.timedelta(0))
    expected = set()
    for r in pq.read_table(src.path("payment_feed")).to_pylist():
        status, doc = model.parse(r["raw"])
        flat = model.flatten(doc) if status == "ok" else {"txn_id": None, "created_text": None}
        created = model.local_ts(flat["created_text"])
        if (created is None or created >= latest) and flat["txn_id"] not in staged_ids:
            expected.add(r["row_id"])
    assert {r.row_id for r in kept.select("row_id").collect()} == expected


def test_slice_start_from_statistics_equals_a_staging_scan(env):
    src, wh, ledgers, params = env
    assert ingest.warehouse_lower_bound(wh, params) == ingest.lower_bound(src.staging)
    ingest.run_ingest(wh, src.payment_feed, src.accounts, src.recipients, params)
    nxt = ingest.IngestParams(ingest.warehouse_next_batch_id(wh), params.loaded_at, params.now)
    assert nxt.batch_id == params.batch_id + 1
    assert ingest.warehouse_lower_bound(wh, nxt) == ingest.lower_bound(wh.read("staging"), exclude_batch=nxt.batch_id)
    # A retry of the first batch ignores its own rows, as the first attempt did.
    assert ingest.warehouse_lower_bound(wh, params) == ingest.lower_bound(src.staging)


def test_batches_in_a_row_raise_one_alert_per_held_row(env):
    src, wh, ledgers, params = env
    # Nothing later than the held rows is staged, so each slice holds them again.
    held = ingest.judge(parse.feed_payments(src.payment_feed), src.accounts).where("disposition in ('held', 'quarantined')")
    feed = src.payment_feed.join(held.select("row_id"), "row_id", "left_semi")
    empty = Warehouse(wh.spark, wh.root + "-held")
    for _ in range(3):
        now = ingest.next_params(empty, params.loaded_at, params.now)
        ingest.run_ingest(empty, feed, src.accounts, src.recipients, now)
    assert now.batch_id == 3
    for table, key, disposition in (("outbox", "ref", "held"), ("quarantine", "row_id", "quarantined")):
        found = sorted(str(r[0]) for r in empty.own(table).select(key).collect())
        assert found and found == sorted(str(r[0]) for r in held.where(F.col("disposition") == disposition).select("row_id").collect())


@pytest.mark.parametrize("failing", ["ingest_log", "quarantine", "batch_stats"])
def test_the_next_run_completes_a_failed_one(env, monkeypatch, failing):
    src, wh, ledgers, params = env
    feed = src.payment_feed
    whole, broken = (Warehouse(wh.spark, f"{wh.root}-{name}-{failing}") for name in ("whole", "broken"))
    ingest.run_ingest(whole, feed, src.accounts, src.recipients, ingest.next_params(whole, params.loaded_at, params.now))
    write = Warehouse.write_partition

    def fail(self, name, df, **keys):
        if name == failing:
            raise OSError("made up for the test")
        write(self, name, df, **keys)

    monkeypatch.setattr(Warehouse, "write_partition", fail)
    with pytest.raises(OSError):
        ingest.run_ingest(broken, feed, src.accounts, src.recipients, ingest.next_params(broken, params.loaded_at, params.now))
    monkeypatch.undo()
    later = ingest.next_params(broken, params.loaded_at + dt.timedelta(minutes=10), params.now + dt.timedelta(minutes=10))
    assert later == dataclasses.replace(params, batch_id=1, loaded_at=later.loaded_at)
    ingest.run_ingest(broken, feed, src.accounts, src.recipients, later)
    for table in ("staging", "quarantine", "outbox", "ingest_log"):
        assert rows_of(broken.own(table)) == rows_of(whole.own(table)), table
    assert ingest.next_params(broken, params.loaded_at, params.now).batch_id == 2
