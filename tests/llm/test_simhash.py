"""Fingerprints against their definition; components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from cuadra.llm import components, simhash


def plain_fingerprint(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c", "A b C d", "É x y z w \x1c v", "same " * 50, "a b c d e f g a b c d"])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def roots(nodes, pairs):
    home = {n: n for n in nodes}

    def find(x):
        while home[x] != x:
            x = home[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        home[b] = a
    return {n: find(n) for n in nodes}


def families(rng, n, bits):
    out = {0, (1 << 64) - 1}
    while len(out) < n:
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 30])):
            out.add(base)
            for _ in range(rng.randint(1, bits)):
                base ^= 1 << rng.randrange(64)
    return list(out)


@pytest.mark.parametrize("tree_size", [20_000, 5])
def test_links_give_the_components_of_all_pairs(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    prints = families(random.Random(tree_size), 400, 7)
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    want = roots(range(len(prints)), pairs)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4).collect()
    at = {p: i for i, p in enumerate(signed)}
    assert all((prints[at[a]] ^ prints[at[b]]).bit_count() <= 64 for a, b in links)
    assert roots(range(len(prints)), [(at[a], at[b]) for a, b in links]) == want


def test_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, x) for x in range(101, 180)] + [(7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(-5, 399)]
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    want = roots({n for a, b in edges if a != b for n in (a, b)}, edges)
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and dict(map(tuple, got)) == want
    assert components.components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_documents(spark):
    rng = random.Random(9)
    base = " ".join(str(rng.random()) for _ in range(400))
    rows = [(5, base), (3, base), (8, base + " tail"), (9, "other words here now"), (1, None), (2, ""), (4, " "), (4, " ")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(docs, 4, 4).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (3, 3), (4, 1), (4, 1), (5, 3), (8, 3), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0), 4, 4).collect() == []
