"""The vectors with the highest inner products, exactly, with most products never computed.

Candidates are processed by descending length. No product exceeds that of both lengths
(Cauchy-Schwarz), so a query is done as soon as the next candidate is too short for its
list of best ones. Before that, vectors are rotated so that the first coordinates hold most
of their length: the product over these, plus the product of the two remaining lengths, is
an upper bound as well. Only pairs whose bound reaches the list are multiplied out, in
whole numbers.

Queries form bands and candidates lanes; a task compares one band with one lane.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.tables import stored

#: Components are multiplied by this and rounded down, for products in whole numbers.
SCALE = 256
#: Vectors, in expectation, that the rotation is made from. It decides the speed alone.
SAMPLED = 4_096
#: Share of the squared lengths that the first coordinates hold.
LEADING = 0.85
#: The longest vectors, which give every query its first lower bound.
LONGEST = 1_024
#: Queries in a band, and the least candidates in a lane.
BAND, LANE = 8_192, 8_192
#: With more candidates lanes grow, so that queries aren't sent to too many.
LANES = 1_024
#: Queries and candidates whose bounds are computed at once, and pairs that are multiplied out.
TOGETHER, MULTIPLIED = 1_024, 1 << 16
_LONG = (1 << 63) - 1


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in whole numbers and their lengths, without those that lack a finite component."""
    for batch in batches:
        out = []
        for vec_id, asks, vector in zip(batch["vec_id"].to_pylist(), batch["asks"].to_pylist(), batch["vector"]):
            if vec_id is not None and vector.is_valid and not vector.values.null_count:
                whole = np.floor(SCALE * vector.values.to_numpy().astype("<f8"))
                if np.isfinite(whole).all():
                    out.append((vec_id, bool(asks), whole.tobytes(), float(np.linalg.norm(whole))))
        kinds = {"vec_id": pa.int64(), "asks": pa.bool_(), "vector": pa.binary(), "length": pa.float64()}
        yield pa.record_batch([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _matrix(vectors: list[bytes], size: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * size, b"\0") for v in vectors), "<f8").reshape(-1, size)


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner product of each pair of rows; beyond 64 bits, the nearest 64-bit number."""
    products = np.einsum("ij,ij->i", one, other)
    inexact = np.linalg.norm(one, axis=1) * np.linalg.norm(other, axis=1) >= 1 << 53
    whole = np.where(inexact, 0, products).astype(np.int64)
    for i in np.flatnonzero(inexact):
        whole[i] = max(-_LONG - 1, min(_LONG, sum(int(a) * int(b) for a, b in zip(one[i], other[i]))))
    return whole


class _Band:
    """Some queries with their best candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, rotation: np.ndarray, leading: int):
        self.ids, self.vectors, self.k, self.rotation, self.leading = ids, vectors, k, rotation, leading
        self.lengths, self.first, self.rest = self._parts(vectors)
        #: Place of the query, score and id of each best candidate, ordered by place and rank.
        self.best = np.zeros((3, 0), np.int64)
        #: Scores that a candidate has to reach.
        self.least = np.full(len(ids), -np.inf)

    def _parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rotated = vectors @ self.rotation
        return np.linalg.norm(vectors, axis=1), rotated[:, :self.leading], np.linalg.norm(rotated[:, self.leading:], axis=1)

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Take candidates into the lists; false if they, and so all shorter ones, are too short for any."""
        lengths, first, rest = self._parts(vectors)
        # Bounds are rounded, so they get a little slack.
        waiting = np.flatnonzero(self.lengths * lengths.max() * (1 + 1e-9) + 1e-6 >= self.least)
        for start in range(0, len(waiting), TOGETHER):
            rows = waiting[start:start + TOGETHER]
            bounds = self.first[rows] @ first.T + np.outer(self.rest[rows], rest)
            bounds += 1e-9 * np.outer(self.lengths[rows], lengths) + 1e-6
            asked, given = np.nonzero((bounds >= self.least[rows, None]) & (self.ids[rows, None] != ids))
            asked = rows[asked]
            scores = [_products(self.vectors[asked[i:i + MULTIPLIED]], vectors[given[i:i + MULTIPLIED]]) for i in range(0, len(asked), MULTIPLIED)]
            if scores:
                self._keep(np.stack([asked, np.concatenate(scores), ids[given]]))
        return len(waiting) > 0

    def _keep(self, found: np.ndarray) -> None:
        found = np.concatenate([self.best, found[:, found[1] >= self.least[found[0]]]], axis=1)
        found = found[:, np.lexsort((found[2], ~found[1], found[0]))]
        starts = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - starts
        self.best = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[1])


def _rotation(rows: DataFrame, size: int, count: int) -> tuple[np.ndarray, int]:
    """Right singular vectors of a sample, largest first, and how many hold enough of the length."""
    scale = 1 << 40
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(scale)) < min(scale, scale * SAMPLED // count)).select("vector").toArrow()
    vectors = _matrix(sample["vector"].to_pylist(), size)
    if not vectors.any():
        return np.eye(size), size
    values, rotation = np.linalg.svd(vectors / np.abs(vectors).max(), full_matrices=True)[1:]
    shares = np.cumsum(values ** 2) / np.sum(values ** 2)
    return rotation.T, int(np.searchsorted(shares, LEADING)) + 1


def top_products(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each vector that ``asks``.

    ``vectors`` has ``vec_id`` and ``embedding``. Every row is a candidate, but for those with
    the query's own ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; of equal scores, the smaller ``vec_id`` comes first. Rows without an id, and
    vectors that are NULL or hold a NULL, infinite or undefined component, take no part;
    shorter vectors count as if they ended in zeros. Of several queries with one id, only one
    is answered: that whose vector has the smallest bytes.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select("vec_id", asks.alias("asks"), F.col("embedding").alias("vector")).mapInArrow(
        _whole, "vec_id long, asks boolean, vector binary, length double"), "whole_vectors")
    found = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks"), F.max(F.octet_length("vector")).alias("bytes")).first()
    size, bands = max(1, (found["bytes"] or 0) // 8), max(1, -(-found["asks"] // BAND))
    lanes = max(1, min(LANES, -(-found["rows"] // LANE)))
    rotation, leading = _rotation(rows, size, max(1, found["rows"]))
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "vector").toArrow()
    shared = spark.sparkContext.broadcast((rotation, leading, longest["vec_id"].to_numpy(), longest["vector"].to_pylist()))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
        """Runs of rows of one band and lane, either queries or candidates."""
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("band", "lane", "candidate")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()] if len(batch) else []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield (int(keys[0, start]), int(keys[1, start])), bool(keys[2, start]), batch.slice(start, end - start)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, leading, long_ids, long_vectors = shared.value
        for _, together in groupby(parts(batches), key=lambda part: part[0]):
            queries, band, open_lists = [], None, True
            for _, candidate, batch in together:
                if not candidate:
                    queries.append(batch)
                    continue
                if not queries or not open_lists:
                    continue
                if band is None:
                    asked = pa.Table.from_batches(queries)
                    band = _Band(asked["vec_id"].to_numpy(), _matrix(asked["vector"].to_pylist(), size), k, rotation, leading)
                    # These only give lower bounds; they return as candidates of their lanes.
                    band.compare(long_ids, _matrix(long_vectors, size))
                    band.best = band.best[:, :0]
                ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"].to_pylist(), size)
                for start in range(0, len(ids), TOGETHER):
                    open_lists = open_lists and band.compare(ids[start:start + TOGETHER], vectors[start:start + TOGETHER])
            if band is not None:
                place, scores, ids = band.best
                yield pa.record_batch({"query_id": band.ids[place], "vec_id": ids, "score": scores})

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    queries = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = queries.select(dealt(bands).alias("band"), every(lanes).alias("lane"), F.lit(False).alias("candidate"),
                             F.lit(0.0).alias("length"), "vec_id", "vector")
    candidates = rows.select(every(bands).alias("band"), dealt(lanes).alias("lane"), F.lit(True).alias("candidate"), "length", "vec_id", "vector")
    best = (queries.union(candidates).repartition(bands * lanes, "band", "lane")
            .sortWithinPartitions("band", "lane", "candidate", F.desc("length"))
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
