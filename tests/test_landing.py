"""Feed files are parsed once, when they land, and read by day of creation."""

import datetime as dt
import json

from cuadra import schemas
from cuadra.operators import parse
from cuadra.plans import ingest, landing
from cuadra.plans.store import Warehouse

from helpers import rows_of


def land(spark, folder, first_id, payments):
    """Add a feed file of made-up payments: (id, creation time text)."""
    fetched = dt.datetime(2026, 5, 9)
    raws = [json.dumps({"id": i, "date_created": created, "status": "approved", "transaction_amount": 5,
                        "operation_type": "regular_payment", "description": "x", "metadata": {"a": 1},
                        "payer": {"identification": {"number": "20"}}}) for i, created in payments]
    rows = [(first_id + n, fetched, "test", raw) for n, raw in enumerate(raws)]
    spark.createDataFrame(rows, schemas.PAYMENT_FEED).coalesce(1).write.mode("append").parquet(folder)


def test_landed_lines_equal_a_full_parse(spark, data_dir, tmp_path):
    feed = f"{data_dir}/sf0.001/payment_feed*.parquet"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        landing.land_feed(wh, feed)
    full = parse.feed_payments(spark.read.schema(schemas.PAYMENT_FEED).parquet(feed))
    assert rows_of(landing.landed_payments(wh).select(*full.columns)) == rows_of(full)


def test_a_later_batch_parses_new_files_only_and_reads_the_days_of_its_slice(spark, tmp_path):
    wh, folder = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "feed")
    accounts, recipients = (spark.createDataFrame([], s) for s in (schemas.ACCOUNTS, schemas.RECIPIENTS))
    now = dt.datetime(2026, 5, 10)

    def batch():
        params = ingest.next_params(wh, dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc), now)
        return sorted(r.txn_id for r in ingest.run_landed_ingest(wh, folder, accounts, recipients, params).collect())

    land(spark, folder, 1, [(1, "2026-05-01T10:00:00.000-04:00"), (2, "2026-05-03T10:00:00.000-04:00")])
    assert batch() == ["1", "2"]
    land(spark, folder, 3, [(3, "2026-05-04T10:00:00.000-04:00"), (4, "2026-05-02T10:00:00.000-04:00"),
                            (5, "2026-05-11T10:00:00.000-04:00")])
    assert batch() == ["3"]
    landings = wh.own("landed_payments").groupBy("landing").count().orderBy("landing").collect()
    assert [tuple(r) for r in landings] == [(0, 2), (1, 3)]
    plan = landing.payments_created(wh, dt.datetime(2026, 5, 3, 10), now)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "created_day" in plan.split("PartitionFilters")[1]
    assert batch() == []
