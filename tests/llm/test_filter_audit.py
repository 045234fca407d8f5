"""Counts of every order of the filters against a plain application of the filters."""

import random
import re
from itertools import permutations

from cuadra.llm.filter_audit import MICRO_BATCHES, failure_counts, filter_orders

SCHEMA = "doc_id long, text string, lang string, part string, fails string"


def fails(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (same or "") == text for other, same, *_ in rows)}


def plain(rows, labels):
    """The audit by applying the filters one after the other, in each order."""
    out, shapley = {}, {}
    parts = {lang or "" for _, _, lang, *_ in rows}
    failed = {doc_id: fails(doc_id, text or "", rows) for doc_id, text, *_ in rows}
    for part in parts:
        for order in map("".join, permutations("ABCDE")):
            left = here = [doc_id for doc_id, _, lang, *_ in rows if (lang or "") == part]
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if failed[d][letter]]
                left = [d for d in left if not failed[d][letter]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(failed[d][letter] for d in here) - len(gone),
                    sum(failed[d][letter] and sum(failed[d].values()) == 1 for d in here),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in out.items()}


def got(counts):
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in filter_orders(counts).collect()}


def made_up(n):
    rng = random.Random(n)
    texts = [None, "", " \t\n", "é" * 9 + "A"]
    for _ in range(12):
        text = " ".join(rng.choice("ab") * rng.randint(1, rng.choice([8, 300])) for _ in range(rng.choice([50, 100, 150])))
        texts.append(text.upper() if rng.random() < 0.3 else text + rng.choice(["", "", " 5 %"]))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x", "y") for i in range(n)]
    return rows, {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, n, 2)}


def test_smaller_ids_land_later(spark, tmp_path):
    rows, labels = made_up(120)
    folder, labelled = str(tmp_path / "docs"), spark.createDataFrame([(d, *x) for d, x in labels.items()], "doc_id long, quality int, toxic int")
    later = [r for r in rows if r[0] < 30]
    first = [r for r in rows if r[0] >= 30]
    for start in (90, 60, 30):  # Larger ids lie in the first files.
        spark.createDataFrame([r for r in first if start <= r[0] < start + 30], SCHEMA).coalesce(2).write.mode("append").parquet(folder)
    work = str(tmp_path / "work")
    assert got(failure_counts(spark, folder, labelled, work)) == plain(first, labels)
    assert len(list((tmp_path / "work" / "changes").glob("batch=*"))) in (2, 3, MICRO_BATCHES)
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    assert got(failure_counts(spark, folder, labelled, work)) == plain(rows, labels)


def test_odd_rows(spark, tmp_path):
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", None), (2, "w " * 300_000, "en")]
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    folder = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(folder)
    found = {(r.part, r.fails, r.good, r.toxic): r.documents for r in failure_counts(spark, folder, labels).where("documents <> 0").collect()}
    assert found == {("en", "A", True, True): 1, ("en", "AE", True, True): 1, ("", "AE", False, False): 1, ("en", "B", False, False): 1}
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "none"))
    assert filter_orders(failure_counts(spark, str(tmp_path / "none"), labels)).count() == 0
