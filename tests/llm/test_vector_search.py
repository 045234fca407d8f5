"""Best inner products against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadra.llm import vector_search
from cuadra.llm.vector_search import top_products


def plain(rows, k):
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
             if v is not None and not any(x is None or not math.isfinite(x) for x in v)]
    out = []
    for query_id, q in whole:
        if query_id % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole if i != query_id)
            out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_against_all_products(spark, monkeypatch, spread):
    for name, value in {"BAND": 20, "LANE": 60, "LONGEST": 10, "TOGETHER": 16, "MULTIPLIED": 50}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.1, 12) * np.exp(spread * rng.normal(size=(300, 1)))).astype(np.float32)
    vectors[200:260] = vectors[200]  # Copies: equal scores go by id.
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (305, [1.0, None] * 6), (310, [float("nan")] * 12), (315, [float("inf")] * 12), (320, []), (325, [0.5, -0.5])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, vector string, score int")
    assert sorted(map(tuple, top_products(df.repartition(4), F.col("vec_id") % 5 == 0, 5).collect())) == plain(rows, 5)


def test_few_rows_and_large_components(spark):
    rows = [(0, [1e12, 1.0]), (1, [1e12, 3.0]), (2, [3e38, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_products(df, F.col("vec_id") == 0, 5).orderBy("rank").collect()]
    assert got == [(0, 1, 1, (1 << 63) - 1), (0, 2, 2, (1 << 63) - 1)]
    exact = spark.createDataFrame([(0, [2e6, 1.0]), (1, [2e6, 3 / 256]), (2, [2e6, 1 / 256])], "vec_id long, embedding array<double>")
    assert [r.score for r in top_products(exact, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == [512_000_000**2 + 768, 512_000_000**2 + 256]
    assert top_products(df.limit(0), F.col("vec_id") == 0, 5).collect() == []
    assert top_products(df, F.lit(False), 5).collect() == []


def test_repeated_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (None, [9.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_products(df, F.col("vec_id") == 0, 5).collect())) == [(0, 1, 1, 131072), (0, 2, 1, 131072)]
