"""Accuracy on texts that were not learned from, rejection, and odd rows."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cuadra.llm import language_id

# Sentences made up for the test, in languages and scripts of their own.
WORDS = {"aa": "the house and this water are there with them", "bb": "das haus und dieses wasser sind nicht dort mit ihnen",
         "cc": "la maison et cette eau ne sont pas là avec eux"}


def rows(n):
    rng = np.random.default_rng(n)
    for i in range(n):
        lang = list(WORDS)[i % 3]
        yield i, " ".join(rng.choice(WORDS[lang].split(), 12)), lang


def test_learns_and_rejects(spark):
    learned = [*rows(300), (900, None, "aa"), (901, "no language", None), (901, "no language", None)]
    model = language_id.fit(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert set(model.langs) == set(WORDS)
    predict = language_id.predictor(spark, model)
    asked = [(1, "this house and the water"), (2, "nicht das wasser"), (3, "cette maison là"), (4, None), (5, ""),
             (6, "12 -- 34"), (7, "漢字仮名交じり文の例です"), (8, "THE HOUSE " * 50_000)]
    docs = spark.createDataFrame(asked, "doc_id long, text string").withColumn("lang_pred", F.lit("kept"))
    got = {r.doc_id: r for r in docs.select("doc_id", "lang_pred", predict(F.col("text")).alias("p")).collect()}
    assert [got[i].p.lang_pred for i in (1, 2, 3, 8)] == ["aa", "bb", "cc", "aa"]
    assert all(got[i].p == ("und", 0.0, True) for i in (4, 5, 6))
    assert got[7].p.rejected and not got[1].p.rejected and 0 < got[1].p.score <= 1


def test_nothing_to_learn_from(spark):
    model = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict(["text", None]) == [("und", 0.0, True)] * 2


def test_held_out_accuracy(spark, data_dir):
    from cuadra.llm import queries

    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    got = queries.predicted_languages(spark, root).where("held_out").join(docs, "doc_id")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_rejects_long_texts_of_a_language_left_out(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    for left_out in ("de", "fr"):
        model = language_id.fit(docs.where(F.col("lang") != left_out))
        rejected = language_id.predictor(spark, model)(F.col("text")).rejected.cast("double")
        share = {r.unknown: r.share for r in docs.where("length(text) > 500").groupBy((F.col("lang") == left_out).alias("unknown"))
                 .agg(F.avg(rejected).alias("share")).collect()}
        assert share[True] > 0.9 and share[False] < 0.02, (left_out, share, model.thresholds)


def test_every_text_is_learned_from(spark, monkeypatch):
    """The centroid of a language is the mean direction of all its texts, however many there are."""
    monkeypatch.setattr(language_id, "CLUSTERS", 1)
    # Words made up for the test; the last texts share no trigram with the many others.
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words.split(), 12)) for words, n in (("the house and this water are there", 4_000), ("zyx qvk wjq xzv", 5)) for _ in range(n)]
    docs = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    mean = language_id._vectors(language_id._counts(texts), model.idf).astype(float).sum(axis=0)
    assert model.langs == ["aa"] and np.allclose(model.centroids[0], mean / np.linalg.norm(mean), atol=1e-5)
    again = language_id.fit(docs.repartition(3))
    assert np.array_equal(again.centroids, model.centroids) and np.array_equal(again.thresholds, model.thresholds)


def test_features_take_little_memory_beside_the_texts():
    """A batch may hold ten thousand texts; the features of all of them are never in memory at once."""
    # Letters made up for the test.
    letters = np.random.default_rng(2).choice(list("abcdefghijklmnopqrstuvwxyz "), (3_000, 600))
    texts = ["".join(row) for row in letters]
    batch = pa.record_batch({"text": texts, "lang": ["aa"] * len(texts), "draw": [0.5] * len(texts)})
    done, size = 0, 0
    tracemalloc.start()
    try:
        for some in language_id._counted(iter([batch])):
            for text, features, counts in zip(texts[done:], some["features"].to_pylist(), some["counts"].to_pylist()):
                used, found = language_id._unpacked(features, counts)
                assert np.array_equal(np.bincount(used, found, language_id.FEATURES), language_id.trigram_counts(text))
                size += len(features) + len(counts)
            done += some.num_rows
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert done == len(texts) and peak < size / 4


def test_counts_of_any_size_are_kept():
    for most in (1, 255, 256, 65_536):
        used, found = language_id._unpacked(np.array([3, 9], "<u2").tobytes(), language_id._packed(np.array([1, most])))
        assert used.tolist() == [3, 9] and found.tolist() == [1, most]
    assert [len(x) for x in language_id._unpacked(b"", language_id._packed(np.array([], int)))] == [0, 0]
