"""Each stage takes effect and keeps clean documents."""

import os

import corpus_pipeline


def test_stages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    copied = docs.where("lang = 'en' and n_chars between 2000 and 4000").first().text
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("item_id = 2").first().text
    planted = [(10**9 + i, text, "en", "planted", 0) for i, text in enumerate([
        "漢字仮名交じり文の例です。", None, "", item, copied, copied, "Thes and onther inly wasthed of therand."])]
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(planted, docs.schema))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = corpus_pipeline.stored(stage(spark, rows, root), "stage")
        left[name] = {r.doc_id - 10**9 for r in rows.where("source = 'planted'").collect()}
        if name != "tokens":
            assert rows.columns == docs.columns
    assert left["language"] == {3, 4, 5, 6}
    assert left["lines"] <= {3, 6} and left["benchmarks"] == left["tokens"] == {6}
    assert rows.where("octet_length(token_ids) <> 4 * n_tokens or text is null").count() == 0
    assert rows.count() > 0.7 * docs.count()


def test_missing_and_repeated_ids(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("item_id = 2").first().text
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))
    rows = [(None, one), (None, one), (None, two), (5, three), (5, two), (5, item), (None, item), (6, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.one_of_each_group(spark, docs, root)
    assert {(r.doc_id, r.text.split()[0]) for r in left.collect()} >= {(6, "red0"), (5, "green0"), (5, "blue0")}
    assert left.count() == 4
    clean = corpus_pipeline.without_benchmarks(spark, docs, root)
    assert sorted(r.text for r in clean.collect()) == sorted(text for _, text in rows if item not in text)
    nameless = corpus_pipeline.one_of_each_group(spark, docs.where("doc_id is null"), root)
    assert {r.text.split()[0] for r in nameless.collect()} >= {"red0", "green0"} and nameless.count() == 3


def test_odd_tables(spark, data_dir):
    """Unlabelled documents all pass the first stage; empty tables and columns named like inner ones pass all."""
    root = os.path.join(data_dir, "sf0.01")
    text = " ".join(f"word{i}" for i in range(60))
    inner = "_row long, _language string, _key string, _gone int, _copy int, number int, document string, tokens int"
    rows = [(1, text, None, None, len(text), 7, "a", "b", 1, 2, 3, "c", 4), (2, "long " * 100_000, None, None, 500_000, *[None] * 8)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars int, {inner}")
    for given in (docs, docs.limit(0)):
        left = given
        for name, stage in corpus_pipeline.STAGES:
            left = corpus_pipeline.stored(stage(spark, left, root), "stage")
        assert left.columns == [*docs.columns, "token_ids", "n_tokens"]
        assert sorted(tuple(r)[:-2] for r in left.collect()) == sorted(tuple(r) for r in given.collect())
