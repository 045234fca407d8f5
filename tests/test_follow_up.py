"""Revoked, missed and released payments against plain loops over the same rows."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from cuadra import queries as q
from cuadra.operators import follow_up
from cuadra.plans import ingest
from cuadra.plans.store import Warehouse
from cuadra.sources.tables import Sources

from helpers import rows_of
import payment_model as model


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd_dir):
    path = sf001 if request.param == "sf0.01" else odd_dir
    return path or pytest.skip("no folder with odd rows")


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def newest_lines(spark, root, keep=lambda r: True):
    times = {r["row_id"]: r["fetched_at"] for r in table(root, "payment_feed")}
    newest = {}
    for r in q.flatten_payments(spark, root).collect():
        if r.txn_id is not None and keep(r):
            newest[r.txn_id] = max(newest.get(r.txn_id, ()), (times[r.row_id], r.row_id, r.status, r.status_detail))
    return newest


def test_revoked_payments(spark, root):
    staged = {}
    for r in table(root, "staging"):
        staged.setdefault(r["txn_id"], []).append(r)
    booked = {r["txn_id"] for t in ("primary_ledger", "postings") for r in table(root, t)}
    booked |= {str(r["payment_ref"]) for r in table(root, "secondary_ledger") if r["payment_ref"] is not None}
    expected = set()
    for txn, (at, _, status, _) in newest_lines(spark, root, lambda r: r.status is not None).items():
        rows = staged.get(txn, [])
        if rows and status.lower() != "approved" and at > max(r["loaded_at"] for r in rows):
            newest = max(rows, key=lambda r: (r["created_at"], r["batch_id"], r["row_id"]))
            expected.add((txn, status, newest["amount"], txn in booked))
    got = q.revoked_payments(spark, root).collect()
    assert len(got) == len(expected) and {(r.txn_id, r.status, r.amount, r.booked) for r in got} == expected


def test_alert_follow_up(spark, root):
    staged = {r["txn_id"] for r in table(root, "staging")} - {None}
    opened = {}
    for r in table(root, "later_accounts"):
        opened[r["account_id"]] = min(opened.get(r["account_id"], dt.date.max), r["opened_on"])
    held = [r for r in q.transfer_account_gate(spark, root).collect() if r.gate == "held"]
    expected = sorted((r.row_id, opened[r.payer_id]) for r in held
                      if r.payer_id is not None and r.payer_id in opened and r.txn_id not in staged)
    assert sorted((r.row_id, r.opened_on) for r in q.alert_follow_up(spark, root).collect()) == expected


def test_recover_missed_payments(spark, root):
    raws = {r["row_id"]: r["raw"] for r in table(root, "payment_feed")}
    staging = table(root, "staging")
    staged, end = {r["txn_id"] for r in staging}, max(r["created_at"] for r in staging) + dt.timedelta(seconds=1)
    accounts = {r["account_id"] for t in ("accounts", "later_accounts") for r in table(root, t) if r["account_id"]}
    created = {r.row_id: r.created_at for r in q.local_timestamp_query(spark, root).collect()}
    expected = sorted((row_id, txn) for txn, (_, row_id, _, _) in newest_lines(spark, root).items()
                      if txn not in staged and created[row_id] and created[row_id] < end
                      and model.judge(raws[row_id], accounts)["disposition"] == "staged")
    got = q.recover_missed_payments(spark, root).collect()
    assert sorted((r.row_id, r.txn_id) for r in got) == expected


def test_recovering_again_changes_nothing(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    wh = Warehouse(spark, str(tmp_path / "wh"), base={t: src.path(t) for t in ("staging", "marks", "postings")})

    def recover(batch_id):
        params = ingest.IngestParams(batch_id, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1))
        accounts = src.accounts.unionByName(src.later_accounts)
        return rows_of(ingest.recover_missed_payments(wh, src.payment_feed, accounts, src.recipients, params))

    first = recover(5000)
    assert first and recover(5000) == first and recover(5001) == []


def test_unbacked_entries(spark, root):
    loaded = {}
    for r in table(root, "staging"):
        loaded[r["txn_id"]] = max(loaded.get(r["txn_id"], r["loaded_at"]), r["loaded_at"])
    newest = newest_lines(spark, root, lambda r: r.status is not None)
    entries = [("primary", r["entry_id"], r["txn_id"], r["amount"]) for r in table(root, "primary_ledger")]
    entries += [("secondary", r["clinic_payment_id"], str(r["payment_ref"]), r["amount"])
                for r in table(root, "secondary_ledger") if r["payment_ref"] is not None]
    expected = set()
    for ledger, entry_id, txn, amount in entries:
        if not txn or set(txn) - set("0123456789"):
            continue
        if txn not in newest:
            if txn not in loaded:
                expected.add((ledger, entry_id, txn, amount, "unknown", None))
            continue
        at, _, status, _ = newest[txn]
        if status.lower() != "approved" and (txn not in loaded or at > loaded[txn]):
            expected.add((ledger, entry_id, txn, amount, "not_approved", status))
    got = [tuple(r) for r in q.unbacked_entries(spark, root).select("ledger", "entry_id", "txn_id", "amount", "reason", "status").collect()]
    assert {r[4] for r in got} == {"unknown", "not_approved"} and len(got) == len(expected) and set(got) == expected


def test_propose_accounts(spark, root):
    def digits(text):
        return re.sub("[^0-9]", "", text or "")

    metadata = {r.row_id: r.metadata for r in q.flatten_payments(spark, root).collect()}
    accounts = table(root, "accounts")
    expected = set()
    for r in q.transfer_account_gate(spark, root).where("gate = 'held'").collect():
        named = re.search(r'"cuit_rp":\s*"*([0-9-]+)', metadata[r.row_id] or "")
        for a in accounts:
            number = digits(a["account_id"])
            if number and number in (digits(r.payer_id), digits(named and named[1])):
                expected.add((r.row_id, a["account_no"], "payer_id" if number == digits(r.payer_id) else "metadata"))
    got = [(r.row_id, r.account_no, r.evidence) for r in q.propose_accounts(spark, root).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_accounts_by_other_spellings(spark):
    """The ids are made up."""
    held = [(1, "a", "20-11111111-2", None), (2, "b", "77", '{"cuit_rp": "20-22222222-3"}'), (3, "c", None, '{"cuit_rp":20111111112}'),
            (4, "d", "20111111112", '{"cuit_rp":"20222222223"}'), (5, "e", "--", '{"cuit_rp":"-"}')]
    gated = spark.createDataFrame([(*r, "held") for r in held] + [(6, "f", "20111111112", None, "pass")],
                                  "row_id long, txn_id string, payer_id string, provider_metadata string, gate string")
    accounts = spark.createDataFrame([(1, "20111111112 "), (2, "20111111112"), (3, "20222222223"), (4, None), (5, "-")],
                                     "account_no long, account_id string")
    got = sorted((r.row_id, r.account_no, r.evidence) for r in follow_up.propose_accounts(gated, accounts).collect())
    assert got == [(1, 1, "payer_id"), (1, 2, "payer_id"), (2, 3, "metadata"), (3, 1, "metadata"), (3, 2, "metadata"),
                   (4, 1, "payer_id"), (4, 2, "payer_id"), (4, 3, "metadata")]
