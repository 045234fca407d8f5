"""Backlog and quarantine views against brute-force computations."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq

from cuadra import queries as q
from cuadra.operators import monitoring, reconcile

from helpers import duckdb_rows, rows_of
import payment_model as model


def test_payer_backlog_matches_sql(spark, sf001):
    cols, expected = duckdb_rows(sf001, monitoring.PAYER_BACKLOG_SQL)
    assert rows_of(q.payer_backlog(spark, sf001), cols) == expected


def test_unmatched_aging_brute_force(spark, sf001):
    _, unmatched = duckdb_rows(sf001, reconcile.UNMATCHED_PAYMENTS_SQL + "")
    cols, raw = duckdb_rows(sf001, "SELECT max(created_at) FROM staging")
    as_of = raw[0][0].date()
    buckets = collections.defaultdict(list)
    for row in duckdb_rows(sf001, "SELECT txn_id, amount, created_at FROM (" + reconcile.UNMATCHED_PAYMENTS_SQL +
                           ")")[1]:
        age = (as_of - row[2].date()).days
        label = next(lbl for low, high, lbl in monitoring.AGE_BUCKETS if age >= low and (high is None or age <= high))
        buckets[label].append(row)
    expected = sorted((label, len(rs), len({r[0] for r in rs}), sum(r[1] for r in rs).normalize(), min(r[2] for r in rs))
                      for label, rs in buckets.items())
    got = sorted(rows_of(q.unmatched_aging(spark, sf001)))
    assert got == expected
    assert sum(r[1] for r in got) == len(unmatched)


def test_quarantine_summary_matches_model(spark, sf001):
    feed = pq.read_table(os.path.join(sf001, "payment_feed.parquet")).to_pylist()
    accounts = {a for a in pq.read_table(os.path.join(sf001, "accounts.parquet")).column("account_id").to_pylist() if a}
    lines = {r["row_id"]: r for r in feed}
    per_reason = collections.defaultdict(list)
    for r in lines.values():
        verdict = model.judge(r["raw"], accounts)
        if verdict["disposition"] == "quarantined":
            per_reason[verdict["reason"]].append(r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
    expected = sorted((k, len(v), min(v), max(v)) for k, v in per_reason.items())
    assert sorted(rows_of(q.quarantine_summary(spark, sf001))) == expected


def test_approximate_backlog_measures(spark, sf001, odd_dir):
    for root in [sf001] + ([odd_dir] if odd_dir else []):
        _, unmatched = duckdb_rows(root, "SELECT txn_id, amount FROM (" + reconcile.UNMATCHED_PAYMENTS_SQL + ")")
        exact = len({r[0] for r in unmatched if r[0] is not None})
        [estimate] = q.approx_distinct_unmatched_txn(spark, root).collect()
        assert abs(estimate.estimate - exact) <= 0.05 * exact
        amounts = sorted(r[1] for r in unmatched if r[1] is not None)
        n = len(amounts)
        rows = q.approx_unmatched_amount_quantiles(spark, root).collect()
        assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
        for r in rows:
            positions = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
            assert positions, r
            assert any(abs(p - r.q * n) <= 0.01 * n for p in positions), (r, n)
