"""Byte balance, groups kept whole, gapless slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cuadra.llm import sharding


def loads(sizes, placed, shards, start=None):
    held = list(start or [0] * shards)
    for size, shard in zip(sizes, placed):
        held[shard] += size
    return held


@pytest.mark.parametrize("shards", [1, 2, 8])
def test_differencing_is_tight(shards):
    rng = random.Random(shards)
    sizes = [int(rng.lognormvariate(7, 1.3)) + 1 for _ in range(3000)]
    held = loads(sizes, sharding.difference(sizes, shards), shards)
    assert max(held) - min(held) <= 20


def test_differencing_evens_out_what_shards_hold():
    rng = random.Random(1)
    sizes, start = [rng.randint(1, 900) for _ in range(3000)], [50_000, 0, 70_000, 10]
    held = loads(sizes, sharding.difference(sizes, 4, start), 4, start)
    assert max(held) - min(held) <= 20


def test_differencing_example():
    # Two lanes, by hand: 8 and 7 differ by 1, 6 and 5 by 1, these cancel and 4 is left.
    held = loads([8, 7, 6, 5, 4], sharding.difference([8, 7, 6, 5, 4], 2), 2)
    assert sorted(held) == [14, 16]
    assert sharding.difference([], 3) == []


@pytest.mark.parametrize("cell_groups, chunk_rows, slack", [(20_000, 200_000, 60), (100, 50, 200)])
def test_shards(spark, monkeypatch, cell_groups, chunk_rows, slack):
    monkeypatch.setattr(sharding, "CELL_GROUPS", cell_groups)
    monkeypatch.setattr(sharding, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(2)
    texts = ["x" * int(rng.lognormvariate(5, 1.2)) + str(i) for i in range(900)] + ["copied text"] * 300 + [None, "", "é"]
    texts.append("long " * 9000)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.shard_by_bytes(docs, F.col("text"), 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    held, slots, home = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
        home[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in home.values())
    rest = sorted(held.values())[:-1]  # one shard holds the text longer than a fair share
    assert set(held) == set(range(8)) and max(rest) - min(rest) <= slack


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_by_bytes(docs, F.col("text"), 8).collect() == []
