"""Histories of payments against a plain walk over their fetches, in fetch order."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from cuadra import queries as q
from cuadra.plans import history
from cuadra.plans.store import Warehouse


def expected_periods(spark, root):
    fetched = {r["row_id"]: r["fetched_at"] for r in pq.read_table(os.path.join(root, "payment_feed.parquet")).to_pylist()}
    amounts = {r.row_id: r.amount for r in q.money_cast(spark, root).collect()}
    fetches = {}
    for r in sorted(q.flatten_payments(spark, root).collect(), key=lambda r: r.row_id):
        if r.txn_id:
            fetches.setdefault(r.txn_id, {})[fetched[r.row_id]] = (r.status, r.status_detail, amounts[r.row_id])
    out = set()
    for txn, seen in fetches.items():
        periods = []
        for at in sorted(seen):
            if periods and periods[-1][0] == seen[at]:
                periods[-1][2] = at
            else:
                periods.append([seen[at], at, at])
        ends = [p[1] for p in periods[1:]] + [None]
        out |= {(txn, *state, start.timestamp(), last.timestamp(), end and end.timestamp())
                for (state, start, last), end in zip(periods, ends)}
    return out


def rows(df):
    return [(r.txn_id, r.status, r.status_detail, r.amount, *(t and t.timestamp() for t in (r.valid_from, r.last_seen, r.valid_to)))
            for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_history(spark, sf001, odd_dir, folder):
    root = sf001 if folder == "sf0.01" else odd_dir or pytest.skip("no folder with odd rows")
    got, expected = rows(q.payment_history(spark, root)), expected_periods(spark, root)
    assert len(got) == len(expected) and set(got) == expected


def test_lines_that_land_late(spark, sf001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf001, "payment_feed.parquet")).where("row_id % 5 = 0")
    feed.where("row_id % 2 = 1").coalesce(1).write.parquet(str(tmp_path / "first"))
    feed.where("row_id % 2 = 0").coalesce(1).write.parquet(str(tmp_path / "second"))
    wh, files = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "feed"
    files.mkdir()
    for part in ("first", "second"):
        for path in (tmp_path / part).glob("*.parquet"):
            shutil.copy(path, files / f"{part}.parquet")
        got = rows(history.update_payment_history(wh, str(files)))
    feed.coalesce(1).write.parquet(str(tmp_path / "all"))
    at_once = Warehouse(spark, str(tmp_path / "other"))
    assert sorted(map(str, got)) == sorted(map(str, rows(history.update_payment_history(at_once, str(tmp_path / "all")))))
    versions = wh.run_folders("payment_history").select("landing").distinct().count()
    assert sorted(map(str, rows(history.update_payment_history(wh, str(files))))) == sorted(map(str, got))
    assert wh.run_folders("payment_history").select("landing").distinct().count() == versions == 2
