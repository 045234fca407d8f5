"""Planted passages against a comparison with every window."""

import random

import numpy as np

from cuadra.llm import decontamination as dc
from cuadra.llm.edits import edit_distance


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [words[at], "extra"], ["other"]])
    return words


def test_finds_what_all_windows_show():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 60)))) for i in range(40)]
    bench = dc.Benchmark(items, 0.99)
    want = found = wrong = 0
    for _ in range(250):
        item_id, text = rng.choice(items)
        item = text.split()
        words = rng.choices(vocabulary, k=rng.randint(0, 80)) + edited(rng, item, rng.randint(0, len(item) // 6)) + rng.choices(vocabulary, k=rng.randint(0, 80))
        size, bound = len(item), next(x.bound for x in bench.items if x.item_id == item_id)
        near = min(edit_distance(item, words[s:s + size]) for s in range(max(1, len(words) - size + 1))) <= bound
        got = item_id in {p[0] for p in bench.passages(" ".join(words).upper().replace(" ", ", "))}
        want, found, wrong = want + near, found + (got and near), wrong + (got and not near)
    assert want > 150 and found >= 0.98 * want and not wrong


def test_walks_stay_close_after_edits():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 1000, (1, 60))
    other = words.copy()
    other[0, 30] = 0
    a, b, c = (dc.embed(w, 120, 40) for w in (words, other, rng.integers(1, 1000, (1, 60))))
    assert (a == a).all() and (a != b).mean() < 0.35 < 0.8 < (a != c).mean()


def test_tables(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 2)
    passage = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    bench = [(1, passage), (1, passage), (2, None), (3, ""), (4, "two words"), (5, "a b c"), (6, "unseen text of some more words here")]
    docs = [(10, f"start {passage.upper()}! end"), (11, passage.replace("seven", "eight")), (11, passage), (12, None), (13, ""),
            (14, "fox jumps over"), (15, "x " * 50_000 + passage), (16, "A, b; c")]
    got = dc.contaminated_passages(spark.createDataFrame([(*r, 9) for r in docs], "doc_id long, text string, item_id int"),
                                   spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(10, 1, 1, 13, 0), (11, 1, 0, 13, 0), (11, 1, 0, 13, 1), (15, 1, 50_000, 13, 0), (16, 5, 0, 3, 0)]
    assert dc.contaminated_passages(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_finds_every_edited_passage_of_long_items():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    for size in (200, 600):
        item = rng.choices(vocabulary, k=size)
        bench = dc.Benchmark([(1, " ".join(item))], 0.99)
        for _ in range(25):
            passage = list(item)
            for at in rng.sample(range(size), bench.items[0].bound):
                passage[at] = "other"
            words = rng.choices(vocabulary, k=50) + passage + rng.choices(vocabulary, k=50)
            assert bench.passages(" ".join(words)) == [(1, 50, size, bench.items[0].bound)]
