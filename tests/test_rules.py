"""Hand-built payments exercising each ingest rule, its order and absent-versus-null.

All payments, ids and tax ids here are made up for the tests.
"""

import copy
import datetime as dt
import json
from decimal import Decimal

import pytest

from cuadra.operators import parse
from cuadra.plans import ingest

from helpers import feed_frame

BASE = {"id": 10000000001, "payer": {"identification": {"number": "20000000001"}},
        "transaction_amount": 1500.5, "date_created": "2024-01-15T23:30:15.123-04:00",
        "description": "Cuota mensual", "metadata": {"cuit_rp": "20000000002"},
        "operation_type": "regular_payment", "status": "approved", "status_detail": "accredited",
        "external_reference": None,
        "point_of_interaction": {"business_info": {"sub_unit": "checkout_pro"}}}
ACCOUNT = "20000000001"
DROP = object()


def variant(**changes):
    doc = copy.deepcopy(BASE)
    for key, value in changes.items():
        path = key.split("__")
        cur = doc
        for p in path[:-1]:
            cur = cur[p]
        if value is DROP:
            del cur[path[-1]]
        else:
            cur[path[-1]] = value
    return json.dumps(doc, ensure_ascii=False)


CASES = {
    "base": (variant(), "staged", None),
    "pending": (variant(status="pending"), "rejected", None),
    "empty_metadata": (variant(metadata={}), "rejected", None),
    "absent_metadata": (variant(metadata=DROP), "staged", None),
    "null_metadata": (variant(metadata=None), "staged", None),
    "link_not_telesales": (variant(metadata={}, external_reference="123",
                                   point_of_interaction__business_info__sub_unit="payment_link"), "staged", None),
    "telesales_pos": (variant(metadata={}, external_reference="123", operation_type="pos_payment"), "staged", None),
    "reference_not_digits": (variant(metadata={}, external_reference="12a"), "rejected", None),
    "payer_null": (variant(payer__identification__number=None), "staged", None),
    "payer_absent": (variant(payer__identification__number=DROP), "staged", None),
    "payer_empty": (variant(payer__identification__number=""), "rejected", None),
    "payer_null_link": (variant(payer__identification__number=None,
                                point_of_interaction__business_info__sub_unit="payment_link"), "staged", None),
    "payer_parent_null": (variant(payer=None), "staged", None),
    "amount_zero": (variant(transaction_amount=0), "staged", None),
    "amount_null": (variant(transaction_amount=None), "quarantined", "bad_amount"),
    "amount_overflow": (variant(transaction_amount=100000000), "quarantined", "bad_amount"),
    "amount_absent": (variant(transaction_amount=DROP), "rejected", None),
    "long_id": (variant(id=100000000001), "quarantined", "id_too_long"),
    "long_description": (variant(description="x" * 101), "quarantined", "description_too_long"),
    "product": (variant(description="Mi Producto 1"), "rejected", None),
    "upper_in_person": (variant(description="VENTA PRESENCIAL"), "staged", None),
    "transfer_known": (variant(operation_type="money_transfer"), "staged", None),
    "transfer_unknown": (variant(operation_type="money_transfer", payer__identification__number="27999999999"),
                         "held", "no_account"),
    "transfer_refund": (variant(operation_type="money_transfer", payer__identification__number="27999999999",
                                description="Devolución de Percepciones Generales"), "staged", None),
    "transfer_refund_decomposed": (variant(operation_type="money_transfer", payer__identification__number="27999999999",
                                           description="Devolucio\u0301n de Percepciones Generales"), "held", "no_account"),
    "truncated": (variant()[:-5], "quarantined", "invalid_json"),
    "trailing_garbage": (variant() + " x", "quarantined", "invalid_json"),
    "trailing_brace": (variant() + "}", "quarantined", "invalid_json"),
    "array": ("[" + variant() + "]", "quarantined", "not_object"),
    "string": ('"10000000001"', "quarantined", "not_object"),
    "json_null": ("null", "quarantined", "not_object"),
    "duplicate_nested": (variant().replace('"number": "20000000001"',
                                           '"number": "20000000001", "number": "1"'), "quarantined", "duplicate_key"),
    "array_with_duplicates": ('[{"a": 1, "a": 2}]', "quarantined", "not_object"),
    "pretty": (json.dumps(BASE, indent=2), "staged", None),
    "single_quoted": ("{'id': 10000000001}", "quarantined", "invalid_json"),
    "raw_newline_in_string": (variant().replace('"Cuota mensual"', '"Cuota\nmensual"'), "quarantined",
                              "invalid_json"),
    "raw_tab_in_string": (variant().replace('"Cuota mensual"', '"Cuota\tmensual"'), "quarantined", "invalid_json"),
    "apostrophe_with_duplicate": (variant(description="it's").replace('"status": "approved"',
                                                                      '"status": "approved", "status": "x"'),
                                  "quarantined", "duplicate_key"),
    "null_raw": (None, "quarantined", "null_raw"),
    "date_z": (variant(date_created="2024-01-15T23:30:15.123Z"), "staged", None),
    "date_not_iso": (variant(date_created="15/01/2024 23:30"), "quarantined", "bad_created_at"),
    "status_upper": (variant(status="APPROVED"), "rejected", None),
}


@pytest.fixture(scope="module")
def judged(spark):
    names = list(CASES)
    feed = feed_frame(spark, [CASES[n][0] for n in names])
    accounts = spark.createDataFrame([(1, ACCOUNT, "Holder", dt.date(2020, 1, 1), "active")],
                                     "account_no long, account_id string, holder string, opened_on date, status string")
    rows = ingest.judge(parse.feed_payments(feed), accounts).collect()
    return {names[r.row_id - 1]: r for r in rows}


@pytest.mark.parametrize("name", list(CASES))
def test_disposition(judged, name):
    _, disposition, reason = CASES[name]
    assert (judged[name].disposition, judged[name].reason) == (disposition, reason)


def test_staged_values(judged):
    base = judged["base"]
    assert base.amount == Decimal("1500.50")
    assert base.created_at == dt.datetime(2024, 1, 15, 23, 30, 15, 123000)
    assert base.payer_id == ACCOUNT and base.metadata == '{"cuit_rp":"20000000002"}'


def test_tagging_and_recovery(judged):
    assert judged["link_not_telesales"].metadata == "link de pago"
    assert judged["link_not_telesales"].payer_id == ACCOUNT
    tele = judged["telesales_pos"]
    assert (tele.payer_id, tele.operation_type, tele.description, tele.metadata) == (
        "123", "Pago Televentas", "Pago Televentas", "Pago Televentas")
    assert judged["payer_null"].payer_id == "20000000002"
    assert judged["payer_absent"].payer_id is None
    assert judged["payer_null_link"].payer_id is None
    assert judged["payer_parent_null"].payer_id is None
    # A 'Z' suffix cuts into the seconds, as the offset rule says.
    assert judged["date_z"].created_at == dt.datetime(2024, 1, 15, 23, 30, 1)


def test_money_and_digits(spark):
    from pyspark.sql import functions as F
    from cuadra.functions.money import money_cast
    from cuadra.functions.text import is_all_digits

    df = spark.createDataFrame([(" 1.5005E+03 ",), ("12.345",), ("-2.675",), ("99999999.995",), ("abc",)], "t string")
    got = [r[0] for r in df.select(money_cast(F.col("t"))).collect()]
    assert got == [Decimal("1500.50"), Decimal("12.35"), Decimal("-2.68"), None, None]
    df = spark.createDataFrame([("123",), ("\u0661\u0662\u0663",), ("123\n",), ("123\n\n",), ("12 3",), ("",)], "t string")
    assert [r[0] for r in df.select(is_all_digits(F.col("t"))).collect()] == [True, True, True, False, False, False]


def test_metadata_text_forms(spark):
    raws = ['{"metadata": "\\"{\'cuit_rp\': \'20111111111\'}\\""}', '{"metadata": {"b": 1, "a": "é"}}',
            '{"metadata": []}', '{"metadata": 5}', '{"metadata": null}', '{"x": 1}']
    rows = parse.metadata_texts(feed_frame(spark, raws)).orderBy("row_id").collect()
    assert [r.metadata for r in rows] == ['{"cuit_rp": "20111111111"}', '{"b":1,"a":"é"}', "[]", "5", None, None]


def test_json_path_states(spark):
    raws = ['{"id": 1, "payer": null, "metadata": {"k": 1}, "status": null}']
    rows = {r.path: r for r in parse.json_path_text(feed_frame(spark, raws)).collect()}
    assert (rows["id"].state, rows["id"].kind, rows["id"].value) == ("value", "number", "1")
    assert rows["payer.identification.number"].state == "absent"
    assert (rows["status"].state, rows["status"].kind, rows["status"].value) == ("null", None, None)
    assert rows["metadata"].kind == "object"
    assert rows["description"].state == "absent"
