"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of the byte trigrams of its words. The texts of a
language form clusters, since news, tables or shouted text use different trigrams; each
cluster's mean direction is a centroid. A text gets the language of the centroid with the
highest cosine, and is rejected if even that one is too far away.

How far that is follows from the learned texts: from what they reach to their own language
and to the others. Both grow with a text's length, so there is a threshold for each length,
found with pieces of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cuadra.llm.tables import stored

FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
CLUSTERS = 4
#: Clusters are final when another pass brings texts closer to their centroids by less than this share.
GAIN = 0.01
#: Texts whose vectors are held at once.
TOGETHER = 128
#: Vectors are summed in whole multiples of 1 / UNIT, so that no order of the texts changes a sum.
UNIT = 1 << 16
#: Steps that cosines are counted in to find thresholds.
STEPS = 10_000
#: Thresholds reject this share of texts in other languages, but keep it of the learned ones.
CONFIDENCE = 0.99
#: Characters of the pieces that thresholds are found with, besides whole texts.
PIECES = (6, 24, 96, 384, 1536)
#: Lengths from 4 ** LEVELS trigrams on have one threshold.
LEVELS = 6

UNKNOWN = "und"
PREDICTION = "lang_pred string, score double, rejected boolean"
_LETTER = regex.compile(r"\p{L}").search
_SPACED = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams over lower-case words, each with a space on both sides."""
    words = text.lower().encode("utf-8").translate(_SPACED).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    trigrams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return np.bincount(trigrams * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    while some := list(islice(rows, TOGETHER)):
        yield some


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``TOGETHER`` at a time: what Python makes of them never fills a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(start, TOGETHER)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one needs, nearly always one."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)).newbyteorder("<")).tobytes()


def _unpacked(features: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's features and the count of each."""
    used = np.frombuffer(features, "<u2")
    return used, np.frombuffer(counts, f"<u{len(counts) // max(len(used), 1) or 1}")


def _counts(texts: list[str]) -> np.ndarray:
    return np.stack([trigram_counts(text) for text in texts]).astype(np.float32)


def _levels(trigrams: np.ndarray) -> np.ndarray:
    """Length classes of texts, each up to four times as long as the one before."""
    return np.minimum(np.log2(np.maximum(trigrams, 1)) // 2, LEVELS).astype(np.int64)


def _weights(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """What a text's normalised vector holds at the features that it has."""
    weights = np.log1p(counts) * idf[used]
    return weights / max(math.sqrt(weights @ weights), 1e-9)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised vectors of texts; overwrites ``counts``."""
    np.log1p(counts, out=counts)
    counts *= idf
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Centroids of all learned languages; its size depends on their number alone."""

    langs: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    #: Lowest cosine of a text that is not rejected, by length class.
    thresholds: np.ndarray

    def predict(self, texts: list[str | None] | pa.Array) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether rejected; an Arrow array is turned into strings ``TOGETHER`` at a time."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        out = [(UNKNOWN, 0.0, True)] * len(texts)
        known = [i for i, text in enumerate(texts) if _LETTER(text.as_py() or "")] if self.langs else []
        for start in range(0, len(known), TOGETHER):
            rows = known[start:start + TOGETHER]
            counts = _counts([texts[i].as_py() for i in rows])
            least = self.thresholds[_levels(counts.sum(axis=1))].tolist()
            cosines = _vectors(counts, self.idf) @ self.centroids.T
            for i, best, cosine, enough in zip(rows, cosines.argmax(axis=1), cosines.max(axis=1).tolist(), least):
                out[i] = self.langs[best], min(max(cosine, 0.0), 1.0), cosine < enough
        return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``features`` and ``counts`` in place of ``text``."""
    for batch in _slices(batches):
        features, counts = [], []
        for text in batch["text"]:
            found = trigram_counts(text.as_py())
            used = np.flatnonzero(found)
            features.append(used.astype("<u2").tobytes())
            counts.append(_packed(found[used]))
        yield pa.record_batch({"lang": batch["lang"], "draw": batch["draw"], "features": pa.array(features, pa.binary()),
                               "counts": pa.array(counts, pa.binary())})


def _features(labelled: DataFrame) -> DataFrame:
    """Each text's features and their counts, written once for all passes over them.

    ``draw`` is a number between 0 and 1 that depends on the text alone.
    """
    draw = (F.pmod(F.xxhash64("text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = labelled.select("text", "lang", draw.alias("draw"))
    return stored(rows.mapInArrow(_counted, "lang string, draw double, features binary, counts binary"), "trigrams")


def _assigned(features: DataFrame, names: list[str], owners: np.ndarray, centroids: np.ndarray,
              idf: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray], float]:
    """One pass of spherical k-means over all texts, each compared with its own language's centroids.

    Returns the sum of each centroid's texts, a next centroid for each language, and how far
    all texts are from their centroids. The next centroid is a text drawn with a chance in
    proportion to that distance; the draw depends on the texts alone.
    """
    parts = {lang: np.flatnonzero(owners == i) for i, lang in enumerate(names)}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {lang: np.ascontiguousarray(centroids[those].T) for lang, those in parts.items()}
        sums, far, drawn = {}, {}, {}
        for batch in _slices(batches):
            for lang, draw, *packed in zip(*(batch[c].to_pylist() for c in ("lang", "draw", "features", "counts"))):
                used, counts = _unpacked(*packed)
                weights = _weights(used, counts.astype(np.uint32), idf)
                near = weights @ own[lang][used]
                nearest = int(near.argmax())
                c, apart = int(parts[lang][nearest]), 1 - float(near[nearest]) if len(used) else 0.0
                if c not in sums:
                    sums[c], far[c] = np.zeros(FEATURES), 0.0
                sums[c][used] += np.rint(weights * UNIT)
                far[c] += apart
                if apart > 1e-3 and (chance := math.log(draw) / apart) > drawn.get(lang, (-math.inf,))[0]:
                    drawn[lang] = chance, used, weights
        found = [(c, far[c], total) for c, total in sums.items()]
        for lang, (chance, used, weights) in drawn.items():
            vector = np.zeros(FEATURES)
            vector[used] = weights
            found.append((len(owners) + names.index(lang), chance, vector))
        for c, value, vector in found:
            yield pa.record_batch({"part": pa.array([c], pa.int32()), "value": [value], "vector": [vector.tobytes()]})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((value, np.frombuffer(vector.as_py())) for batch in batches for value, vector in zip(batch["value"].to_pylist(), batch["vector"]))
        value, vector = next(rows)
        for v, w in rows:
            if key[0].as_py() < len(owners):
                value, vector = value + v, vector + w
            elif v > value:
                value, vector = v, w
        yield pa.record_batch({"part": pa.array([key[0].as_py()], pa.int32()), "value": [value], "vector": [vector.tobytes()]})

    layout = "part int, value double, vector binary"
    found = features.mapInArrow(assign, layout).groupBy("part").applyInArrow(merge, layout).collect()
    sums, following = np.zeros(centroids.shape), {}
    for r in found:
        if r.part < len(owners):
            sums[r.part] = np.frombuffer(r.vector)
        else:
            following[r.part - len(owners)] = np.frombuffer(r.vector).astype(np.float32)
    return sums, following, sum(r.value for r in sorted(found) if r.part < len(owners))


def _clusters(features: DataFrame, names: list[str], idf: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Centroids of up to ``CLUSTERS`` clusters per language, over all its texts, and their languages."""
    owners, centroids, before = np.arange(len(names)), np.zeros((len(names), FEATURES), np.float32), np.inf
    while True:
        sums, following, apart = _assigned(features, names, owners, centroids, idf)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids).astype(np.float32)
        more = [lang for lang in sorted(following) if (owners == lang).sum() < CLUSTERS]
        if more:
            owners, centroids = np.append(owners, more), np.vstack([centroids, *(following[lang] for lang in more)])
        elif apart >= before * (1 - GAIN):
            return [names[i] for i in owners], centroids
        else:
            before = apart


def _thresholds(labelled: DataFrame, langs: list[str], centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Cosines that tell texts of learned languages from others, by length class.

    To the other languages' centroids, a learned text is one in a language not learned.
    """
    names = np.array(langs)

    def cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, by_feature = np.zeros((2, LEVELS + 1, STEPS + 1), np.int64), np.ascontiguousarray(centroids.T)
        rows = ((text.as_py(), lang) for batch in _slices(batches) for text, lang in zip(batch["text"], batch["lang"].to_pylist()))
        pieces = ((piece, lang) for text, lang in rows
                  for piece in (*(text[:size] for size in PIECES if size < len(text)), text) if _LETTER(piece))
        for some in _chunks(pieces):
            trigrams, near = np.zeros(len(some)), np.zeros((len(some), len(names)))
            for i, (piece, _) in enumerate(some):
                counts = trigram_counts(piece)
                used = np.flatnonzero(counts)
                trigrams[i], near[i] = counts.sum(), _weights(used, counts[used], idf) @ by_feature[used]
            levels = _levels(trigrams)
            own = names == np.array([lang for _, lang in some])[:, None]
            for other, those in enumerate((own, ~own)):
                if those.any(axis=1).all():
                    steps = np.clip(np.where(those, near, 0).max(axis=1) * STEPS, 0, STEPS).astype(np.int64)
                    np.add.at(seen[other], (levels, steps), 1)
        other, level, step = np.nonzero(seen)
        yield pa.record_batch({"other": other == 1, "level": level, "step": step, "texts": seen[other, level, step]})

    found = labelled.select("text", "lang").mapInArrow(cosines, "other boolean, level long, step long, texts long")
    seen = np.zeros((2, LEVELS + 1, STEPS + 1), np.int64)
    for r in found.groupBy("other", "level", "step").agg(F.sum("texts").alias("texts")).collect():
        seen[int(r.other), r.level, r.step] = r.texts
    least = {}
    for level in np.flatnonzero(seen[0].any(axis=1)).tolist():
        own, other = (int((np.cumsum(n) >= share * n.sum()).argmax()) / STEPS for n, share in zip(seen[:, level], (1 - CONFIDENCE, CONFIDENCE)))
        # With a single language nothing shows how near others come.
        least[level] = min(own, other) if seen[1, level].any() else own / 2
    return np.interp(np.arange(LEVELS + 1), list(least), list(least.values())) if least else np.zeros(LEVELS + 1)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text`` and ``lang``; rows without text or lang are left out.

    Document frequencies, clusters and thresholds cover every row. The texts' features are
    stored and read about ten times; memory grows with the number of languages alone.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros(LEVELS + 1))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in _slices(batches):
            for used in batch["features"].to_pylist():
                seen[np.frombuffer(used, "<u2")] += 1
        used = np.flatnonzero(seen)
        yield pa.record_batch({"feature": used.astype(np.int32), "texts": seen[used]})

    features = _features(labelled)
    found = features.select("features").mapInArrow(frequencies, "feature int, texts long").groupBy("feature").sum("texts").toPandas()
    texts = np.zeros(FEATURES)
    texts[found["feature"]] = found["sum(texts)"]
    idf = (np.log((1 + sum(sizes.values())) / (1 + texts)) + 1).astype(np.float32)
    langs, centroids = _clusters(features, sorted(sizes), idf)
    return LanguageModel(langs, centroids, idf, _thresholds(labelled, langs, centroids, idf))


def predictor(spark: SparkSession, model: LanguageModel):
    """A function of a text column that gives a struct: language, cosine, whether rejected.

    NULL and texts without a letter get ``und``, 0 and true.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()})
        for batch in batches:
            yield pa.array(shared.value.predict(batch), kind)

    def of(text: Column) -> Column:
        return predict(text)

    return of
