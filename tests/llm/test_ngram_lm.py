"""Scores against the textbook formulas on plain dictionaries."""

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cuadra.llm import ngram_lm


def tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split() + ["<end>"]


def plain(rows):
    """Expected (n_tokens, n_known, train_tokens, base_score, score) of each row."""
    single, pair = Counter(), Counter()
    for _, text, learned in rows:
        if learned:
            single.update(tokens(text))
            pair.update(zip(["<start>"] + tokens(text), tokens(text)))
    before = Counter(w for _, w in pair)
    total, distinct = sum(single.values()), len(single)

    def cuts(counter):
        n = Counter(counter.values())
        return ngram_lm.discounts(n[1], n[2], n[3], n[4])

    cut, low_cut = cuts(pair), cuts(before)
    held = {v: [c for (a, _), c in pair.items() if a == v] for v in {v for v, _ in pair}}
    spare = sum(low_cut[min(c, 3)] for c in before.values()) / sum(before.values()) if before else 1

    def p(v, w):
        low = spare / (distinct + 1) + ((before[w] - low_cut[min(before[w], 3)]) / sum(before.values()) if before else 0)
        if v not in held:
            return low
        all_v = sum(held[v])
        return (pair[v, w] - cut[min(pair[v, w], 3)]) / all_v + sum(cut[min(c, 3)] for c in held[v]) / all_v * low

    for _, text, _ in rows:
        t = tokens(text)
        yield (len(t), sum(w in single for w in t), total,
               sum(math.log10((single[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t),
               sum(math.log10(p(v, w)) for v, w in zip(["<start>"] + t, t)))


@pytest.mark.parametrize("block, shard", [(1_200_000, 8 << 20), (90, 200)])
def test_against_plain_counts(spark, monkeypatch, block, shard):
    monkeypatch.setattr(ngram_lm, "BLOCK_TOKENS", block)
    monkeypatch.setattr(ngram_lm, "SHARD_BYTES", shard)
    monkeypatch.setattr(ngram_lm, "SAMPLED", 3)
    rng = random.Random(1)
    rows = [(i, " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 30))), i % 5 != 1) for i in range(200)]
    rows += [(500, None, True), (501, "", False), (502, "never seen words É", False), (502, "W1 w1 W1 " * 400, True)]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, learned boolean, score double").coalesce(3)
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in ngram_lm.score_texts(docs).collect())
    want = sorted((r[0], *x) for r, x in zip(rows, plain(rows)))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4:] for g in got], [w[4:] for w in want])


def test_input_split_anew_between_steps(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ngram_lm, "BLOCK_TOKENS", 60)
    monkeypatch.setattr(ngram_lm, "SHARD_BYTES", 500)
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{rng.randint(0, 40)}" for _ in range(rng.randint(0, 20))), i % 5 != 1) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, learned boolean").repartition(12).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    sizes, setting = iter(range(1, 100)), "spark.sql.files.maxPartitionBytes"
    before, write = spark.conf.get(setting), ngram_lm.stored

    def write_and_split_anew(df, label):
        table = write(df, label)
        spark.conf.set(setting, str(next(sizes) * 3000))
        return table

    monkeypatch.setattr(ngram_lm, "stored", write_and_split_anew)
    try:
        got = sorted((r.doc_id, r.n_tokens, r.n_known, r.score) for r in ngram_lm.score_texts(docs).collect())
    finally:
        spark.conf.set(setting, before)
    want = sorted((r[0], x[0], x[1], x[4]) for r, x in zip(rows, plain(rows)))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want])


def test_followers_of_a_frequent_word_are_spread(spark):
    rows = [(i, " ".join(f"the w{i}x{j}" for j in range(50)), True) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean").withColumn("part", F.lit(0).cast("long"))
    found = ngram_lm._frequent_words(docs, 5)
    assert found.frequent.tolist() == [xxh3_64_intdigest(b"the")] and found.parts.tolist() == [16]
    codes = np.arange(1000)
    to, order = ngram_lm._destinations(codes, np.arange(1000) * 32 // 1000, np.full(1000, 16), 5)
    assert np.bincount(to, minlength=32)[:16].min() > 40 and sorted(order) == codes.tolist()


def test_nothing_learned_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, False)], "doc_id long, text string, learned boolean")
    got = ngram_lm.score_texts(docs).collect()
    assert len(got) == 2 and all(math.isfinite(r.score) and math.isfinite(r.base_score) and r.n_known == 0 for r in got)
    assert ngram_lm.score_texts(docs.limit(0)).collect() == []


def test_beats_word_frequencies_on_held_out_texts(spark, data_dir):
    from cuadra.llm import queries

    got = queries.language_model_scores(spark, os.path.join(data_dir, "sf0.01")).where("held_out").toPandas()
    assert got["score"].sum() > got["base_score"].sum() and (got["score"] < 0).all()


def test_counts_beyond_four_bytes():
    word, many = np.array([5 << 40], np.uint64).tobytes(), 3 * 10**9
    rows = [(0, block, "ask", word, ngram_lm._packed(np.array([many]))) for block in (1, 2)]
    rows += [(0, shard, "after", word, ngram_lm._packed(np.array([many, 1, 2, 3]))) for shard in (0, 1)]
    out = ngram_lm._single_words((0,), pd.DataFrame(rows, columns=["target", "shard", "kind", "a", "b"]))
    for row in out[out["kind"] == "words"].itertuples():
        assert ngram_lm._counts(row.c).tolist() == [2 * many]
        assert ngram_lm._counts(row.b).tolist() == [2 * many, 2, 4, 6]
    for values in ([], [0], [255, 256], [1, 2**32, 2**53]):
        assert ngram_lm._counts(ngram_lm._packed(np.array(values, np.int64))).tolist() == values
