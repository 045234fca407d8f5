"""Removed lines against a brute-force comparison of all lines."""

import random
import re

import pytest

from cuadra.llm import line_dedup
from cuadra.llm.line_dedup import drop_repeated_lines, line_words


def plain(rows):
    """What stays, by comparing every line with every earlier one."""
    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < line_dedup.NEAR_WORDS - 1 or max(len(a), len(b)) < line_dedup.NEAR_WORDS:
            return False
        if min(len(a), len(b)) < line_dedup.NEAR_WORDS or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    seen, out = [], {}
    for doc_id, text in sorted(rows):
        stay = []
        for line in text.split("\n"):
            words = line_words(line)
            if not words or not any(near(words, s) for s in seen):
                stay.append(line)
            if words:
                seen.append(words)
        out[doc_id] = "\n".join(stay)
    return out


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_against_all_pairs(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    lines = [" ".join(rng.choices("one two three four five six seven".split(), k=rng.randint(1, 14))) for _ in range(60)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randint(0, 5)):
            words = rng.choice(lines).split()
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], [words[at], "new"], [rng.choice("abcdefgh") * 3]])
                words = words or ["x"]
            text.append(rng.choice(["", "  ", "- "]) + " ".join(words).capitalize() + rng.choice(["", ".", "!"]))
        rows.append((i, "\n".join(text)))
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, place string, lines_removed int")
    got = drop_repeated_lines(docs.repartition(5)).collect()
    assert {r.doc_id: r.text for r in got} == plain(rows)
    assert all(r.place == "kept" for r in got) and len(got) == len(rows)
    before = dict(rows)
    assert all(r.lines_removed == before[r.doc_id].count("\n") - r.text.count("\n") or not r.text for r in got)


def test_words_of_ascii_lines():
    for code in range(128):
        line = f"One{chr(code)}tWo {chr(code)}"
        assert line_words(line) == re.findall(r"\w+", line.lower()) == line_words(line + " \u2026")


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "say it"), (5, "Say it!\n---"), (5, "other\nsay it"), (6, "say it\n" * 3), (7, "w " * 90_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text, r.emptied) for r in drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(1, None, False), (2, "", False), (3, "\n\n", False), (4, "say it", False), (5, "---", True),
                          (5, "other", False), (6, "", True), (7, "w " * 90_000, False)], key=str)
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_equal_rows(spark):
    rows = [(1, "first line\n--\nsecond line")] * 3 + [(2, "second line\nthird line"), (3, None), (3, None), (4, "--"), (4, "--")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(((r.doc_id, r.text, r.lines_removed, r.emptied) for r in drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(1, rows[0][1], 0, False), (1, "--", 2, True), (1, "--", 2, True), (2, "third line", 1, False),
                          (3, None, 0, False), (3, None, 0, False), (4, "--", 0, False), (4, "--", 0, False)], key=str)
