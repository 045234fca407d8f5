"""Every per-line query over the whole feed against the plain-Python model."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cuadra import queries as q

import payment_model as model

PATHS = ["id", "payer.identification.number", "transaction_amount", "date_created", "description", "metadata",
         "operation_type", "status", "status_detail", "external_reference",
         "point_of_interaction.business_info.sub_unit"]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def docs(root):
    out = {}
    for r in pq.read_table(f"{root}/payment_feed.parquet", columns=["row_id", "raw", "fetched_at"]).to_pylist():
        status, doc = model.parse(r["raw"])
        if status == "ok":
            out[r["row_id"]] = (doc, r)
    return out


@pytest.fixture(scope="module")
def accounts(root):
    return {a for a in pq.read_table(f"{root}/accounts.parquet", columns=["account_id"]).column(0).to_pylist() if a}


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def test_json_path_text(spark, root, docs):
    got = {(r.row_id, r.path): r for r in q.json_path_text(spark, root).collect()}
    assert len(got) == len(docs) * len(PATHS)
    for row_id, (doc, _) in docs.items():
        for path in PATHS:
            v = model.get(doc, path)
            g = got[(row_id, path)]
            state = "absent" if v is model.ABSENT else "null" if v is None else "value"
            assert g.state == state, (row_id, path)
            if state == "value":
                assert g.kind == kind(v), (row_id, path, g.kind)
                if isinstance(v, str):
                    assert g.value == v
                elif kind(v) == "number":
                    assert Decimal(g.value) == Decimal(v)
            else:
                assert g.kind is None and g.value is None


def test_money_timestamps_digits(spark, root, docs):
    money = {r.row_id: (r.amount, r.posting_amount) for r in q.money_cast(spark, root).collect()}
    times = {r.row_id: (r.created_text, r.created_at) for r in q.local_timestamp_query(spark, root).collect()}
    digits = {r.row_id: (r.external_reference, r.all_digits) for r in q.is_all_digits(spark, root).collect()}
    expected_digits = {}
    for row_id, (doc, _) in docs.items():
        flat = model.flatten(doc)
        amount = model.money(flat["amount_value"])
        assert money[row_id] == (amount, amount), row_id
        assert times[row_id] == (flat["created_text"], model.local_ts(flat["created_text"])), row_id
        ext = model.get(doc, "external_reference")
        if isinstance(ext, str):
            expected_digits[row_id] = (ext, model.all_digits(ext))
    assert digits == expected_digits


def _tagged(doc):
    r = model.flatten(doc)
    r["is_payment_link"] = r["sub_unit"] == "payment_link"
    if r["is_payment_link"]:
        r["metadata"] = "link de pago"
    r["is_telesales"] = r["metadata"] == "{}" and model.all_digits(r["external_reference"])
    if r["is_telesales"]:
        r.update(payer_id=r["external_reference"], payer_id_is_json_null=False, operation_type="Pago Televentas",
                 description="Pago Televentas", metadata="Pago Televentas")
    return r


def test_tags_eligibility_recovery_gate(spark, root, docs, accounts):
    links = {r.row_id: (r.is_payment_link, r.metadata) for r in q.tag_payment_links(spark, root).collect()}
    tele = {r.row_id: r.asDict() for r in q.tag_telesales(spark, root).collect()}
    eligible = {r.row_id for r in q.eligible_payments(spark, root).collect()}
    recovered = {r.row_id: (r.payer_id, r.recovered) for r in q.recover_payer_id(spark, root).collect()}
    verify = {r.row_id: r.needs_account for r in q.transfers_to_verify(spark, root).collect()}
    gates = {r.row_id: r.gate for r in q.transfer_account_gate(spark, root).collect()}
    exp_eligible = set()
    for row_id, (doc, raw_row) in docs.items():
        r = _tagged(doc)
        assert links[row_id][0] == r["is_payment_link"]
        t = tele[row_id]
        assert (t["is_telesales"], t["payer_id"], t["operation_type"], t["description"], t["metadata"]) == (
            r["is_telesales"], r["payer_id"], r["operation_type"], r["description"], r["metadata"]), row_id
        verdict = model.judge(raw_row["raw"], accounts)
        if verdict.get("eligible"):
            exp_eligible.add(row_id)
            payer = model.cuit(r["metadata"]) if r["payer_id_is_json_null"] else r["payer_id"]
            assert recovered[row_id] == (payer, bool(r["payer_id_is_json_null"] and payer is not None)), row_id
            assert verify[row_id] == verdict["needs_account"], row_id
            assert gates[row_id] == ("held" if verdict["disposition"] == "held" else "pass"), row_id
    assert eligible == exp_eligible == set(recovered) == set(verify) == set(gates)


def test_slice_and_dispositions(spark, root, docs, accounts):
    staging = pq.read_table(f"{root}/staging.parquet", columns=["created_at", "txn_id"]).to_pylist()
    lower = max(r["created_at"] for r in staging) + dt.timedelta(seconds=1)
    lines = {r["row_id"]: r["raw"] for r in pq.read_table(f"{root}/payment_feed.parquet").to_pylist()}
    kept = {}
    for row_id, raw in lines.items():
        status, doc = model.parse(raw)
        created = model.local_ts(model.flatten(doc)["created_text"]) if status == "ok" else None
        if created is None or created >= lower:
            kept[row_id] = raw
    got_slice = {r.row_id for r in q.incremental_slice(spark, root).collect()}
    assert got_slice == set(kept)
    disp = {r.row_id: (r.disposition, r.reason) for r in q.ingest_disposition(spark, root).collect()}
    assert disp == {row_id: (model.judge(raw, accounts)["disposition"], model.judge(raw, accounts)["reason"])
                    for row_id, raw in kept.items()}
    staged = {r.row_id for r in q.ingest_payments(spark, root).collect()}
    assert staged == {row_id for row_id, (d, _) in disp.items() if d == "staged"}


def test_late_approved(spark, root, docs):
    staging = pq.read_table(f"{root}/staging.parquet", columns=["created_at", "txn_id"]).to_pylist()
    lower = max(r["created_at"] for r in staging) + dt.timedelta(seconds=1)
    staged_ids = {r["txn_id"] for r in staging}
    groups = {}
    for row_id, (doc, raw_row) in docs.items():
        flat = model.flatten(doc)
        created = model.local_ts(flat["created_text"])
        if (flat["status"] == "approved" and flat["txn_id"] is not None and created is not None and created < lower
                and flat["txn_id"] not in staged_ids):
            fetched = raw_row["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            g = groups.setdefault(flat["txn_id"], [created, fetched, set()])
            g[0], g[1] = min(g[0], created), max(g[1], fetched)
            g[2].add(row_id)
    got = {r.txn_id: (r.created_at, r.last_fetched_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
                      if r.last_fetched_at.tzinfo else r.last_fetched_at, r.n_rows)
           for r in q.late_approved_payments(spark, root).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in groups.items()}


def test_eligible_rows_pass_the_original_assertions(spark, root):
    """Every eligible payment: payer, amount and date present (a NULL payer id is allowed),
    approved, non-empty metadata, not point of sale, and no excluded description phrase."""
    rows = q.eligible_payments(spark, root).collect()
    assert rows
    for r in rows:
        assert r.payer_id != "" and r.amount_text != "" and r.created_text
        assert r.status == "approved"
        assert r.metadata != "{}"
        assert r.operation_type != "pos_payment"
        assert not any(p in (r.description or "") for p in model.PHRASES)
