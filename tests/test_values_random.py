"""Amounts and creation times of generated payments against the plain-Python model.

The payments are made up for the test.
"""

import json
import random

from cuadra.operators import parse

from helpers import feed_frame
import payment_model as model


def amount(rng):
    roll = rng.random()
    digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 10)))
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 4)))
    text = digits + ("." + frac if frac else "")
    if roll < 0.35:
        number = float(text) if frac else int(digits)
        return number if rng.random() < 0.5 else -number
    if roll < 0.7:
        return rng.choice(["", " ", "\t"]) + rng.choice(["", "-", "+"]) + text + rng.choice(["", " ", "e2", "E-1"])
    return rng.choice([None, True, "abc", "1,5", "NaN", "Infinity", "1e400", "99999999.995", "99999999.994", [],
                       {"v": 1}, "0", "-0.005", "0.005", "1_000"])


def created(rng):
    roll = rng.random()
    base = (f"{rng.randint(1990, 2030):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
            f"{rng.choice(['T', ' ', 't'])}{rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}")
    frac = rng.choice(["", ".1", ".123", ".123456", ".1234567"])
    offset = rng.choice(["-04:00", "-03:00", "+00:00", "Z", ""])
    if roll < 0.8:
        return base + frac + offset
    return rng.choice([None, 20240115, "", "short", "06/04/2026 17:29", "2024-01-15T23:30:15.123-04:00\n"])


def test_random_amounts_and_times(spark):
    rng = random.Random(7)
    docs = [{"id": i, "transaction_amount": amount(rng), "date_created": created(rng)} for i in range(3000)]
    lines = [json.dumps(d) for d in docs]
    got = {r.row_id: r for r in parse.flatten_documents(parse.with_documents(feed_frame(spark, lines)))
           .select("row_id", "amount_text", "created_text").collect()}
    from cuadra.functions.money import money_cast
    from cuadra.functions.times import local_timestamp
    from pyspark.sql import functions as F

    typed = {r.row_id: r for r in parse.flatten_documents(parse.with_documents(feed_frame(spark, lines))).select(
        "row_id", money_cast(F.col("amount_text")).alias("amount"),
        local_timestamp(F.col("created_text")).alias("created_at")).collect()}
    bad = []
    for i, line in enumerate(lines, start=1):
        flat = model.flatten(model.parse(line)[1])
        exp_amount = model.money(flat["amount_value"])
        exp_time = model.local_ts(flat["created_text"])
        if (typed[i].amount, typed[i].created_at, got[i].created_text) != (exp_amount, exp_time, flat["created_text"]):
            bad.append((line, typed[i].amount, exp_amount, typed[i].created_at, exp_time))
    assert not bad, bad[:5]
