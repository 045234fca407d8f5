"""Findings, and a forest that tells made-up keys from made-up checksums and names."""

import hashlib

from cuadra.llm import secret_scan


def text(i):
    """A text with one run, and whether it is a secret. All values are made up for the test."""
    hexes = hashlib.sha256(str(i).encode()).hexdigest()
    kind = i % 4
    return [(f'so we set api_key = "{hexes[:40]}" there', "src/app.env", True), (f"fixed in commit {hexes[:40]} today", "docs/changes.md", False),
            (f'password: "your-example-password-{i}" here', "docs/setup.md", False), (f"the secret {hexes[:20].upper()}x{hexes[20:30]} ok", "conf/main.yaml", True)][kind]


def frame(spark, numbers):
    rows = [(i, text(i)[1], text(i)[0], "kept") for i in numbers]
    return spark.createDataFrame(rows, "doc_id long, path string, text string, probability string")


def test_forest_sorts_findings(spark):
    found = secret_scan.find(frame(spark, range(400))).toPandas()
    assert found["doc_id"].tolist() == list(range(400))
    found["secret"] = [text(i)[2] for i in found["doc_id"]]
    forest = secret_scan.fit(spark.createDataFrame(found))
    fresh = secret_scan.classify(secret_scan.find(frame(spark, range(1000, 1200))), forest).collect()
    assert len(fresh) == 200 and all((r.probability > 0.5) == text(r.doc_id)[2] for r in fresh)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", ""), (3, None, "a1" * 60_000), (4, "p", "longwordswithoutanydigit"), (5, "p", "k=ab12" + "cd34" * 4), (5, "p", "k=ab12" + "cd34" * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = secret_scan.find(docs)
    assert sorted((r.doc_id, r.first_char, len(r.found)) for r in found.collect()) == [(3, 0, 120_000), (5, 0, 22), (5, 0, 22)]
    assert secret_scan.fit(found.selectExpr("*", "true as secret")) is None
    assert {r.probability for r in secret_scan.classify(found, None).collect()} == {1.0}
    assert secret_scan.find(docs.limit(0)).collect() == []
