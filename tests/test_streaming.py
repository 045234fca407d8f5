"""Streaming ingest equals one batch over the whole feed, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cuadra.operators import parse
from cuadra.plans import ingest, reconcile_jobs
from cuadra.plans.store import Warehouse
from cuadra.sources.tables import Sources
from cuadra.streaming import feed_stream

from helpers import rows_of


@pytest.fixture()
def setup(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    src = Sources(spark, root)
    ledgers = reconcile_jobs.Ledgers(src.primary_ledger, src.secondary_ledger, src.accounts, src.recipients)
    feed = src.payment_feed
    # Split the landed lines over two files; a line delivered twice lands in both.
    first = feed.where(F.col("row_id") % 2 == 0).unionByName(feed.where(F.col("row_id") % 5 == 1))
    second = feed.where(F.col("row_id") % 2 == 1)
    expected = rows_of(ingest.staged_rows(ingest.judge(parse.feed_payments(feed), src.accounts), 0, None)
                       .select(*feed_stream.STREAM_COLUMNS))
    return src, ledgers, first, second, expected, tmp_path


def _write(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_stream_matches_batch_and_survives_restart(spark, setup):
    src, ledgers, first, second, expected, tmp = setup
    landing = str(tmp / "landing")
    wh = Warehouse(spark, str(tmp / "wh"))
    checkpoint = str(tmp / "checkpoint")
    _write(first, f"{landing}/part=1")
    q = feed_stream.start_feed_stream(spark, f"{landing}/*", wh, lambda: ledgers, checkpoint)
    q.awaitTermination()
    after_first = wh.read("staging").count()
    assert after_first > 0
    _write(second, f"{landing}/part=2")
    q = feed_stream.start_feed_stream(spark, f"{landing}/*", wh, lambda: ledgers, checkpoint)
    q.awaitTermination()
    got = rows_of(feed_stream.streamed_staging(wh))
    assert got == expected
    assert wh.read("ingest_log").select("row_id").distinct().count() == wh.read("ingest_log").count()


def test_held_alerts_stream_once_per_row(spark, setup):
    src, ledgers, first, second, expected, tmp = setup
    landing = str(tmp / "landing")
    _write(first, f"{landing}/part=1")
    _write(second, f"{landing}/part=2")
    wh = Warehouse(spark, str(tmp / "wh"))
    q = feed_stream.start_feed_stream(spark, f"{landing}/*", wh, lambda: ledgers, str(tmp / "ck"), stage=False,
                                      max_files_per_trigger=1)
    q.awaitTermination()
    alerts = feed_stream.held_alerts(wh, src.recipients)
    held = ingest.judge(parse.feed_payments(src.payment_feed), src.accounts).where(F.col("disposition") == "held")
    assert rows_of(alerts.select("row_id")) == rows_of(held.select("row_id"))
    assert wh.read("staging").count() == 0


def test_stream_with_history_and_force_post(spark, setup, data_dir):
    src, ledgers, first, second, expected, tmp = setup
    root = os.path.join(data_dir, "sf0.001")
    landing = str(tmp / "landing")
    _write(first, f"{landing}/part=1")
    wh = Warehouse(spark, str(tmp / "wh"), base={t: src.path(t) for t in ("staging", "marks", "postings")})
    history_batches = ingest.next_batch_id(src.staging)
    history_runs = reconcile_jobs.next_run_id_of(src.marks, src.postings)
    checkpoint = str(tmp / "ck")
    feed_stream.start_feed_stream(spark, f"{landing}/*", wh, lambda: ledgers, checkpoint, force_post=True).awaitTermination()
    _write(second, f"{landing}/part=2")
    feed_stream.start_feed_stream(spark, f"{landing}/*", wh, lambda: ledgers, checkpoint, force_post=True).awaitTermination()
    own = wh.read("staging").where(F.col("batch_id") >= history_batches)
    assert own.select("batch_id").distinct().count() == 2
    posted_runs = {r.run_id for r in wh.read("postings").where(F.col("run_id") >= history_runs)
                   .select("run_id").distinct().collect()}
    assert posted_runs <= {history_runs, history_runs + 1}
    posts = wh.read("postings")
    assert posts.groupBy("txn_id").count().where("count > 1").count() == 0


def test_timed_trigger(spark, setup):
    src, ledgers, first, second, expected, tmp = setup
    landing = str(tmp / "landing")
    _write(first, f"{landing}/part=1")
    _write(second, f"{landing}/part=2")
    wh = Warehouse(spark, str(tmp / "wh"))
    query = feed_stream.start_feed_stream(spark, f"{landing}/*", wh, lambda: ledgers, str(tmp / "ck"),
                                          available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(feed_stream.streamed_staging(wh)) == expected


def test_ledgers_and_accounts_are_current_in_every_micro_batch(spark, setup):
    src, ledgers, first, second, expected, tmp = setup
    landing, booked, opened = (str(tmp / name) for name in ("landing", "ledger", "accounts"))
    _write(first, f"{landing}/part=1")
    _write(second, f"{landing}/part=2")
    src.primary_ledger.limit(0).write.parquet(booked)
    src.accounts.write.parquet(opened)
    payments = parse.feed_payments(src.payment_feed).select("txn_id").distinct()
    entries = payments.select(F.lit(1).alias("entry_id"), "txn_id", F.lit("x").alias("account_id"), F.lit(1).alias("amount"),
                              F.lit("2026-07-01").alias("posted_at"), F.lit("sync").alias("origin"))
    batches = []

    def open_ledgers():
        batches.append(len(batches))
        if len(batches) == 2:  # Between the micro-batches every payment is booked, and every payer gets an account.
            entries.select(*(F.col(f.name).cast(f.dataType) for f in src.primary_ledger.schema)).write.mode("append").parquet(booked)
            held = wh.read("ingest_log").where("disposition = 'held'").select("payer_id").union(
                ingest.judge(parse.feed_payments(src.payment_feed), src.accounts).where("disposition = 'held'").select("payer_id"))
            ids = held.select(F.lit(1).alias("account_no"), F.col("payer_id").alias("account_id"), F.lit("x").alias("holder"),
                              F.lit("2026-07-01").alias("opened_on"), F.lit("active").alias("status"))
            ids.select(*(F.col(f.name).cast(f.dataType) for f in src.accounts.schema)).write.mode("append").parquet(opened)
        return reconcile_jobs.Ledgers(spark.read.schema(src.primary_ledger.schema).parquet(booked), src.secondary_ledger,
                                      spark.read.schema(src.accounts.schema).parquet(opened), src.recipients)

    wh = Warehouse(spark, str(tmp / "wh"))
    feed_stream.start_feed_stream(spark, f"{landing}/*", wh, open_ledgers, str(tmp / "ck"), force_post=True,
                                  max_files_per_trigger=1).awaitTermination()
    staged = {r.batch_id: r["count"] for r in wh.read("staging").groupBy("batch_id").count().collect()}
    assert len(batches) == len(staged) == 2
    assert [r.run_id for r in wh.read("postings").select("run_id").distinct().collect()] == [1]
    held = wh.read("ingest_log").where("disposition = 'held' and payer_id is not null")
    assert {r.batch_id for r in held.select("batch_id").distinct().collect()} <= {min(staged)}
