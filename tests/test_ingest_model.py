"""The Spark ingest rules agree with the plain-Python model on every line of whole feeds."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cuadra.operators import parse
from cuadra.plans import ingest
from cuadra.sources.tables import Sources

import payment_model as model


def _feed_lines(root):
    lines = {}
    for r in pq.read_table(f"{root}/payment_feed.parquet", columns=["row_id", "raw"]).to_pylist():
        lines[r["row_id"]] = r["raw"]
    return lines


def _accounts(root):
    return {a for a in pq.read_table(f"{root}/accounts.parquet", columns=["account_id"]).column(0).to_pylist()
            if a is not None}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir, odd_dir):
    if request.param == "odd":
        if not odd_dir:
            pytest.skip("no odd tables")
        return odd_dir
    return f"{data_dir}/{request.param}"


def test_parse_status_and_id(spark, root):
    got = {r.row_id: (r.parse_status, r.has_id)
           for r in parse.raw_payment_parse(Sources(spark, root).payment_feed).collect()}
    lines = _feed_lines(root)
    assert set(got) == set(lines)
    for row_id, raw in lines.items():
        status, doc = model.parse(raw)
        has_id = status == "ok" and model.text(model.get(doc, "id")) not in (None, "")
        assert got[row_id] == (status, has_id), (row_id, raw)


def test_flatten(spark, root):
    got = {r.row_id: r.asDict() for r in parse.flatten_payments(Sources(spark, root).payment_feed).collect()}
    expected = {}
    for row_id, raw in _feed_lines(root).items():
        status, doc = model.parse(raw)
        if status == "ok":
            expected[row_id] = model.flatten(doc)
    assert set(got) == set(expected)
    for row_id, exp in expected.items():
        g = got[row_id]
        for col in ["payer_id_is_json_null", "amount_is_absent", "created_text", "description", "metadata",
                    "operation_type", "status", "status_detail", "sub_unit", "external_reference"]:
            assert g[col] == exp[col], (row_id, col, g[col], exp[col])
        for col in ["txn_id", "payer_id", "amount_text"]:
            a, b = g[col], exp[col]
            if a != b:
                assert a is not None and b is not None and Decimal(a) == Decimal(b), (row_id, col, a, b)


def test_dispositions(spark, root):
    src = Sources(spark, root)
    judged = ingest.judge(parse.feed_payments(src.payment_feed), src.accounts)
    got = {r.row_id: r.asDict() for r in judged.select(
        "row_id", "disposition", "reason", "payer_id", "amount", "created_at", "metadata", "operation_type",
        "description").collect()}
    accounts = _accounts(root)
    lines = _feed_lines(root)
    assert set(got) == set(lines)
    for row_id, raw in lines.items():
        exp = model.judge(raw, accounts)
        g = got[row_id]
        assert (g["disposition"], g["reason"]) == (exp["disposition"], exp["reason"]), (row_id, raw, g, exp)
        if exp["disposition"] == "staged":
            for col in ["payer_id", "amount", "created_at", "metadata", "operation_type", "description"]:
                assert g[col] == exp[col], (row_id, col, g[col], exp[col])


def test_staging_quarantine_keeps_the_line(spark, root):
    from cuadra import queries

    accounts = _accounts(root)
    lines = _feed_lines(root)
    got = {r.row_id: (r.raw, r.reject_reason) for r in queries.staging_quarantine(spark, root).collect()}
    expected = {}
    for row_id, raw in lines.items():
        verdict = model.judge(raw, accounts)
        if verdict["disposition"] == "quarantined" and model.parse(raw)[0] == "ok":
            expected[row_id] = (raw, verdict["reason"])
    assert got == expected


def test_staging_append_writes_the_accepted_lines(spark, data_dir):
    from cuadra import queries

    root = f"{data_dir}/sf0.001"
    accounts = _accounts(root)
    verdicts = {i: model.judge(raw, accounts) for i, raw in _feed_lines(root).items()}
    next_batch = max(pq.read_table(f"{root}/staging.parquet", columns=["batch_id"]).column(0).to_pylist()) + 1
    got = {r.row_id: r for r in queries.staging_append(spark, root).collect()}
    assert set(got) == {i for i, v in verdicts.items() if v["disposition"] == "staged"}
    for row_id, r in got.items():
        assert r.batch_id == next_batch
        for col in ["payer_id", "amount", "created_at", "metadata", "operation_type", "description"]:
            assert r[col] == verdicts[row_id][col], (row_id, col)


def test_stamp_batch_numbers_the_lines_after_the_newest_staged_payment(spark, data_dir):
    from cuadra import queries

    root = f"{data_dir}/sf0.001"
    staged = pq.read_table(f"{root}/staging.parquet", columns=["batch_id", "created_at"]).to_pylist()
    newest, next_batch = max(r["created_at"] for r in staged), max(r["batch_id"] for r in staged) + 1
    expected = set()
    for row_id, raw in _feed_lines(root).items():
        status, doc = model.parse(raw)
        created = model.local_ts(model.flatten(doc)["created_text"]) if status == "ok" else None
        if created is None or created > newest:
            expected.add((row_id, next_batch))
    assert sorted(tuple(r) for r in queries.stamp_batch(spark, root).collect()) == sorted(expected)
