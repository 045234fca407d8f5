"""What later runs see after runs that found nothing to do, or refused a payment."""

import datetime as dt

from cuadra import schemas
from cuadra.plans import reconcile_jobs as jobs
from cuadra.plans.store import Warehouse


def staged(spark, batch_id, txn_id):
    """One made-up staged payment."""
    t = dt.datetime(2026, 5, 1, 10)
    row = {"batch_id": batch_id, "row_id": 1, "txn_id": txn_id, "payer_id": "20111111112", "created_at": t, "loaded_at": t,
           "status": "approved"}
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.STAGING.fieldNames())], schemas.STAGING)


def ledgers(spark, *account_ids):
    def empty(schema):
        return spark.createDataFrame([], schema)

    accounts = spark.createDataFrame([(i, a, "holder", dt.date(2026, 1, 1), "active") for i, a in enumerate(account_ids)],
                                     schemas.ACCOUNTS)
    return jobs.Ledgers(empty(schemas.PRIMARY_LEDGER), empty(schemas.SECONDARY_LEDGER), accounts, empty(schemas.RECIPIENTS))


def test_payment_staged_after_an_idle_run(spark, tmp_path):
    wh, books = Warehouse(spark, str(tmp_path / "wh")), ledgers(spark, "20111111112")
    wh.write_partition("staging", staged(spark, 1, "70000000001"), batch_id=1)
    outcomes = []
    for batch_id in (None, None, 2):
        if batch_id:
            wh.write_partition("staging", staged(spark, batch_id, "70000000002"), batch_id=batch_id)
        rows = jobs.force_post_unmatched(wh, books, jobs.next_run_id(wh)).collect()
        outcomes.append([(r.txn_id, r.outcome) for r in rows])
    assert outcomes == [[("70000000001", "post")], [], [("70000000002", "post")]]


def test_reported_payment_whose_payer_gains_an_account(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write_partition("staging", staged(spark, 1, "70000000001"), batch_id=1)
    assert [r.outcome for r in jobs.force_post_unmatched(wh, ledgers(spark), jobs.next_run_id(wh)).collect()] == ["no_account"]

    def outcomes(run_id, *account_ids):
        return [r.outcome for r in jobs.post_reported_payments(wh, ledgers(spark, *account_ids), run_id).collect()]

    assert outcomes(jobs.next_run_id(wh)) == ["no_account"]
    run_id = jobs.next_run_id(wh)
    for _ in range(2):
        assert outcomes(run_id, "20111111112") == ["post"]
        assert [(r.txn_id, r.run_id) for r in wh.read("postings").collect()] == [("70000000001", run_id)]
    assert jobs.next_run_id(wh) == run_id + 1
    assert outcomes(run_id + 1, "20111111112") == ["booked"] and wh.read("postings").count() == 1
