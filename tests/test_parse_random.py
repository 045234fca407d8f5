"""Parse classification of many generated lines against Python's strict JSON parser.

The lines are made up for the test: random JSON values, some damaged on purpose
(truncated, trailing text, repeated keys, single quotes, raw control characters).
"""

import json
import random

from cuadra.operators import parse

from helpers import feed_frame
import payment_model as model

KEYS = ["id", "payer", "number", "metadata", "a", "b", "cuit_rp", "ü", "x y"]


def value(rng, depth=0):
    roll = rng.random()
    if depth > 3 or roll < 0.3:
        return rng.choice([None, True, False, 0, -7, 12345678901234, 1.5, 2.25e3, "", "s", "it's", "é́",
                           "line\nfeed", "١٢"])
    if roll < 0.65:
        return {rng.choice(KEYS): value(rng, depth + 1) for _ in range(rng.randint(0, 4))}
    return [value(rng, depth + 1) for _ in range(rng.randint(0, 3))]


def damage(rng, text):
    roll = rng.random()
    if roll < 0.1 and len(text) > 2:
        return text[: rng.randint(1, len(text) - 1)]
    if roll < 0.2:
        return text + rng.choice([" x", "}", "]", ",1", " ", "\n"])
    if roll < 0.3 and text.startswith("{") and len(text) > 2:
        return '{"a": 1, "a": 2, ' + text[1:] if text != "{}" else '{"a": 1, "a": 2}'
    if roll < 0.35:
        return text.replace('"', "'")
    if roll < 0.4:
        return text.replace("\\n", "\n")
    if roll < 0.45:
        return json.dumps(json.loads(text), indent=rng.choice([1, 2, "\t"]))
    return text


def test_random_lines(spark):
    rng = random.Random(20260501)
    lines = []
    for _ in range(3000):
        v = value(rng)
        if rng.random() < 0.7:
            v = {"id": rng.randint(1, 10**12), "payer": v, "metadata": value(rng)}
        lines.append(damage(rng, json.dumps(v, ensure_ascii=rng.random() < 0.5)))
    got = {r.row_id: r.parse_status for r in parse.raw_payment_parse(feed_frame(spark, lines)).collect()}
    mismatches = [(i + 1, line, got[i + 1], model.parse(line)[0]) for i, line in enumerate(lines)
                  if got[i + 1] != model.parse(line)[0]]
    assert not mismatches, mismatches[:5]
