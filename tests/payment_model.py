"""A plain-Python model of the ingest rules, written from their specification.

It judges one feed line at a time with the standard library only, so the Spark jobs can
be checked against it row by row over whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ABSENT = object()
PHRASES = ("Venta presencial", "Producto", "Pago Bank Transfer QR V3 3.0")
REFUND = "Devolución de Percepciones Generales"
WIDTHS = [("txn_id", 11, "id_too_long"), ("payer_id", 20, "payer_id_too_long")]
LATE_WIDTHS = [("description", 100, "description_too_long"), ("operation_type", 20, "operation_type_too_long"),
               ("status", 30, "status_too_long"), ("status_detail", 30, "status_detail_too_long")]
LOCAL_DT = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{1,2})(?:\.(\d{1,6}))?", re.ASCII)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def parse(raw):
    """(parse_status, document)."""
    if raw is None:
        return "null_raw", None
    dup = [False]

    def pairs(items):
        if len({k for k, _ in items}) != len(items):
            dup[0] = True
        return dict(items)

    def reject(name):
        raise ValueError(name)

    try:
        doc = json.loads(raw, object_pairs_hook=pairs, parse_constant=reject, parse_float=Decimal)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if dup[0]:
        return "duplicate_key", None
    return "ok", doc


def get(doc, path):
    cur = doc
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return ABSENT
        cur = cur[key]
    return cur


def text(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str)


def metadata_text(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, str):
        return v.strip('"').replace("'", '"')
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str)


def money(v):
    if isinstance(v, bool) or v is ABSENT or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        s = v.strip()
        if not NUMBER.fullmatch(s):
            return None
        try:
            d = Decimal(s)
        except InvalidOperation:
            return None
    else:
        return None
    if not d.is_finite() or abs(d) >= Decimal("99999999.995"):
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def local_ts(created_text):
    if created_text is None:
        return None
    m = LOCAL_DT.fullmatch(created_text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def all_digits(s):
    return s is not None and re.match(r"^\d+$", s) is not None


def cuit(metadata):
    if metadata is None:
        return None
    m = re.search(r'"cuit_rp":\s*"*(\d+)', metadata)
    return m.group(1) if m else None


def flatten(doc):
    payer = get(doc, "payer.identification.number")
    amount = get(doc, "transaction_amount")
    created = get(doc, "date_created")
    row = {
        "txn_id": text(get(doc, "id")),
        "payer_id": text(payer),
        "payer_id_is_json_null": payer is None,
        "amount_text": text(amount),
        "amount_is_absent": amount is ABSENT,
        "amount_value": amount,
        "created_text": created[:-6] if isinstance(created, str) and len(created) > 6 else None,
        "description": text(get(doc, "description")),
        "metadata": metadata_text(get(doc, "metadata")),
        "operation_type": text(get(doc, "operation_type")),
        "status": text(get(doc, "status")),
        "status_detail": text(get(doc, "status_detail")),
        "external_reference": text(get(doc, "external_reference")),
        "sub_unit": text(get(doc, "point_of_interaction.business_info.sub_unit")),
    }
    return row


def judge(raw, accounts):
    """The disposition of one feed line: a dict with the tagged values and the verdict."""
    status, doc = parse(raw)
    if status != "ok":
        return {"disposition": "quarantined", "reason": status}
    r = flatten(doc)
    r["is_payment_link"] = r["sub_unit"] == "payment_link"
    if r["is_payment_link"]:
        r["metadata"] = "link de pago"
    r["is_telesales"] = r["metadata"] == "{}" and all_digits(r["external_reference"])
    if r["is_telesales"]:
        r.update(payer_id=r["external_reference"], payer_id_is_json_null=False, operation_type="Pago Televentas",
                 description="Pago Televentas", metadata="Pago Televentas")
    eligible = (r["payer_id"] != "" and not r["amount_is_absent"] and r["amount_text"] != ""
                and r["created_text"] not in (None, "") and r["status"] == "approved"
                and r["metadata"] != "{}" and r["operation_type"] != "pos_payment"
                and not any(p in (r["description"] or "") for p in PHRASES))
    r["eligible"] = eligible
    if not eligible:
        r.update(disposition="rejected", reason=None)
        return r
    if r["payer_id_is_json_null"]:
        r["payer_id"] = cuit(r["metadata"])
    r["needs_account"] = r["operation_type"] == "money_transfer" and r["description"] != REFUND
    if r["needs_account"] and r["payer_id"] not in accounts:
        r.update(disposition="held", reason="no_account")
        return r
    r["amount"] = money(r["amount_value"])
    r["created_at"] = local_ts(r["created_text"])
    reason = None
    checks = [("missing_id", r["txn_id"] in (None, ""))]
    checks += [(name, r[c] is not None and len(r[c]) > w) for c, w, name in WIDTHS]
    checks += [("bad_amount", r["amount"] is None), ("bad_created_at", r["created_at"] is None)]
    checks += [(name, r[c] is not None and len(r[c]) > w) for c, w, name in LATE_WIDTHS]
    for name, failed in checks:
        if failed:
            reason = name
            break
    r.update(disposition="quarantined" if reason else "staged", reason=reason)
    return r
