"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A bit of a fingerprint is the majority of that bit over the hashes of a text's word
shingles, so texts with most shingles in common differ in few bits. Equal fingerprints are
reduced to one before any search.

Two fingerprints that differ in at most ``radius`` bits agree in at least two of
``radius + 2`` groups of bits. For each pair of groups, fingerprints equal in both form a
bucket, and each bucket is searched through a BK-tree: a node's children are keyed by their
distance to it, and a search with radius r at distance d from a node follows only the
edges d-r to d+r. A bucket too large for one tree is dealt to several; each tree then also
answers for the fingerprints of the trees after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from cuadra.llm.components import components
from cuadra.llm.tables import stored
from cuadra.llm.words import ascii_words

#: Fingerprints in one BK-tree.
TREE_SIZE = 20_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's overlapping shingles, repeats included; 0 without any word."""
    words = ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)), "<u8", len(ends))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprints as signed 64-bit integers. NULL counts as an empty text."""

    @pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle_words) for t in batch], np.uint64)
            yield pd.Series(found.view(np.int64))

    return run(text)


def linked_within(tree: np.ndarray, asking: np.ndarray, radius: int) -> np.ndarray:
    """Labels of ``tree`` then ``asking``: equal if a chain of links through the tree joins them.

    Builds the BK-tree top-down and sends all searches through it together. Fingerprints in
    ``asking`` are not compared with each other.
    """
    values = np.concatenate([tree, asking])
    labels = np.arange(len(values))
    todo = [(np.arange(len(tree)), np.arange(len(tree), len(values)))]
    while todo:
        nodes, searches = todo.pop()
        root, nodes = nodes[0], nodes[1:]
        others = np.concatenate([nodes, searches])
        if not len(others):
            continue
        away = np.bitwise_count(values[others] ^ values[root]).astype(np.int64)
        met = np.unique(labels[others[away <= radius]])
        met = met[met != labels[root]]
        if len(met):
            labels[np.isin(labels, met)] = labels[root]
        below = away[:len(nodes)]
        for edge in np.unique(below):
            # A pair in two subtrees meets in the one with the smaller edge.
            near = abs(away - edge) <= radius
            near[:len(nodes)] &= below > edge
            todo.append((nodes[below == edge], others[near]))
    return labels


def _links(radius: int):
    """Links in each run of rows with the same bucket; rows come sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                rows, whole = waiting, waiting.shape[1]
            else:
                rows = np.concatenate([waiting, np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)])], axis=1)
                whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            waiting = rows[:, whole:]
            borders = np.concatenate([[0], np.flatnonzero(np.diff(rows[0, :whole])) + 1, [whole]])
            long = np.flatnonzero(np.diff(borders) > 1)
            out = []
            for a, b in zip(borders[long].tolist(), borders[long + 1].tolist()):
                prints, asks = rows[1, a:b], rows[2, a:b] == 1
                tree, asking = prints[~asks], prints[asks]
                if not len(tree):
                    continue
                labels = linked_within(tree.view(np.uint64), asking.view(np.uint64), radius)
                prints = np.concatenate([tree, asking])
                tied = labels != np.arange(len(labels))
                out.append(np.stack([prints[tied], prints[labels[tied]]]))
            if out:
                a, b = np.concatenate(out, axis=1)
                yield pa.record_batch({"a": a, "b": b})

    return run


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs within ``radius`` bits.

    ``prints`` has one column ``fingerprint`` of distinct signed 64-bit integers.
    """
    groups = radius + 2
    borders = [64 * g // groups for g in range(groups + 1)]
    masks = [sum((1 << borders[g + 1]) - (1 << borders[g]) for g in pair) for pair in combinations(range(groups), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("pair", "key"))
    keys = keys.select("fingerprint", F.xxhash64("pair", "key").alias("bucket"))
    large = (keys.groupBy("bucket").count().where(F.col("count") > TREE_SIZE)
             .select("bucket", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("trees")))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("trees", F.lit(1))).cast("int")
    rows = (keys.join(large, "bucket", "left").withColumn("own", own)
            .select("fingerprint", "bucket", "own", F.explode(F.sequence(F.lit(0), "own")).alias("tree")))
    rows = rows.select(F.xxhash64("bucket", "tree").alias("bucket"), "fingerprint", (F.col("tree") < F.col("own")).cast("int").alias("asks"))
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """``doc_id``, its ``fingerprint`` and ``component_id``, the smallest id linked to it.

    Links join documents whose fingerprints differ in at most ``radius`` bits, and pass on.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(firsts.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    firsts = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(firsts.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
