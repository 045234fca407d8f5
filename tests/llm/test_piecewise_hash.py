"""Fingerprints: stable under edits, compared by true edit distance, whole tables covered."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cuadra.llm.piecewise_hash import compare_with_next, edit_distance, fingerprint, likeness, spliced


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance(a, b):
    assert edit_distance(a, b) == plain_distance(a, b)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.mark.parametrize("n", [5, 40, 400, 20_000])
def test_likeness_follows_shared_text(n):
    rng = random.Random(n)
    a, b = words(rng, n), words(rng, n)
    whole, half, other = (likeness(fingerprint(a), fingerprint(x)) for x in (a, spliced(a, b), b))
    assert whole == 1 and 0.3 < half < 0.8 and other < 0.35
    inserted = a[:len(a) // 3] + "new " + a[len(a) // 3:]
    assert likeness(fingerprint(a), fingerprint(inserted)) > 0.6


def test_odd_texts():
    assert fingerprint("") == "1::"
    assert likeness("1::", "1::") == 1 and likeness("1::", fingerprint("abc")) == 0
    for text in ("a" * 100_000, "For " * 30_000, "é" * 7, "x"):
        assert len(fingerprint(text)) < 300
    assert likeness(fingerprint("ab" * 40), fingerprint("word and " * 9000)) < 1


def test_each_row_meets_the_next(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", words(rng, 3), words(rng, 60)]), "kept out") for i in rng.sample(range(1000), 150)]
    rows += [(5000, "same id", ""), (5000, "same id", ""), (-7, "the end" * 9000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(7)
    got = sorted(map(tuple, compare_with_next(docs).collect()), key=str)
    rows = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (-r[0], r[1]))
    want = []
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        prints = fingerprint(text), fingerprint(edited)
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), *prints,
                     likeness(*prints), likeness(prints[0], fingerprint(after))))
    assert got == sorted(want, key=str)


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "only one")], "doc_id long, text string")
    assert compare_with_next(docs).select("doc_id", "near_next").collect() == [(1, 1.0)]
    assert compare_with_next(docs.limit(0)).collect() == []
