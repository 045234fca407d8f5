"""Numbers beyond 38 digits keep their digits and their value."""

import decimal
import json

from cuadra.operators import parse

from helpers import feed_frame

LONG = "1" * 44 + "7"


def test_long_numbers(spark):
    feed = feed_frame(spark, [
        '{"id": %s, "transaction_amount": 1.00%s, "external_reference": -%s}' % (LONG, "4" + "9" * 40, LONG),
        '{"id": "%s", "transaction_amount": 1e3, "payer": {"identification": {"number": %s}}}' % (LONG, LONG)])
    one, two = parse.flatten_payments(feed).orderBy("row_id").collect()
    assert (one.txn_id, one.external_reference, two.txn_id, two.payer_id) == (LONG, "-" + LONG, LONG, LONG)
    assert float(two.amount_text) == 1000
    amounts = [r.amount for r in parse.money_values(feed).orderBy("row_id").collect()]
    assert amounts == [decimal.Decimal("1.00"), decimal.Decimal("1000.00")]
    values = {(r.row_id, r.path): r.value for r in parse.json_path_text(feed).collect()}
    assert values[1, "id"] == values[2, "payer.identification.number"] == LONG


def test_documents_that_hold_the_mark(spark):
    notes = ["\ue000", "\ue0001", "\ue001a", "\ue001b\ue000", "\\ue000", "\\ue001a", "\\\\ue000", "\\\\\\ue0007"]
    feed = feed_frame(spark, ['{"metadata": {"n": 1.50, "note": "%s", "m": 2e1}}' % note for note in notes])
    texts = [r.metadata for r in parse.flatten_payments(feed).orderBy("row_id").collect()]
    assert all('"n":1.50,' in text and '"m":2e1' in text for text in texts)
    assert [json.loads(text)["note"] for text in texts] == [json.loads(f'"{note}"') for note in notes]


def test_long_numbers_with_an_exponent(spark):
    feed = feed_frame(spark, ['{"transaction_amount": %s}' % n for n in ("1.00499999999999999999e0", "100499999999999999999E-20", "1005e-3", "5e1")])
    assert [str(r.amount) for r in parse.money_values(feed).orderBy("row_id").collect()] == ["1.00", "1.00", "1.01", "50.00"]
