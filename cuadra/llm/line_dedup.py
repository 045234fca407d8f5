"""Removal of lines that repeat an earlier line, word for word or but for one word.

Lines are compared as sequences of lower-case words, without punctuation. Equal lines are
found by a hash of the sequence. Lines one edit apart are found through their deletion
neighbourhood: the hashes of a line and of the line without each of its words. Two lines
share a variant if one word was added, left out or replaced.

Emitting a row for every word of the corpus would cost more than the corpus itself, so
only lines that can have a neighbour do so. One edit leaves the first or the last half of a
line as it was, hence a line that shares neither half with another has no neighbour.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_64_intdigest

from cuadra.llm.edits import edit_distance
from cuadra.llm.tables import stored

#: Shorter lines are only compared for equality; one edit would change too much of them.
NEAR_WORDS = 8
#: Keys up to this many are broadcast (16 bytes each), more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Keys, or characters of text, that go from Python to Spark in one batch.
BATCH_SIZE = 1 << 20
_WORDS = re.compile(r"\w+").findall
#: Lower-cases ASCII letters and turns what is no part of a word into spaces.
_PLAIN = {code: chr(code).lower() if _WORDS(chr(code)) else " " for code in range(128)}
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def line_words(line: str) -> list[str]:
    """Lower-case words of a line; ASCII lines take a shorter way to the same words."""
    return line.translate(_PLAIN).split() if line.isascii() else _WORDS(line.lower())


def _hash(words: list[str], kind: int = 0) -> int:
    """A signed 64-bit hash of a word sequence, another one for each kind."""
    value = xxh3_64_intdigest(" ".join(words).encode("utf-8"), kind)
    return value - (1 << 64) if value >> 63 else value


def halves(words: list[str]) -> list[int]:
    """Keys of which two lines at one edit from each other share at least one."""
    if len(words) < NEAR_WORDS:
        return []
    sizes = {len(words) // 2, (len(words) - 1) // 2}
    return [_hash(part, kind) for h in sizes for kind, part in ((1, words[:h]), (2, words[-h:]))]


def _mixed(hashes: np.ndarray, places: np.ndarray | int = 0) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(places, np.uint64) * np.uint64(0x94D049BB133111EB)
    return (hashes ^ hashes >> np.uint64(29)).view(np.int64)


def variants(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys that join a line with its neighbours, in two lists.

    Lines with a key of the first list in common are neighbours: one names the line itself,
    the others its words but one, with the place and so the length. The second list has the
    line without each of its words; a line is the neighbour of the one that such a key names.

    A line's hash is a polynomial over its words, so that leaving a word out takes one step.
    """
    size = len(words)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _BASE, np.uint64)]))[:size]
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array([xxh3_64_intdigest(w) for w in words], np.uint64) * powers)])
    lacking = upto[:-1] + (upto[-1] - upto[1:]) * _INVERSE
    return np.concatenate([_mixed(upto[-1:]), _mixed(lacking, np.arange(1, size + 1))]), _mixed(lacking)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, doc_key, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            for number, line in enumerate((text.as_py() or "").split("\n")):
                if words := line_words(line):
                    out.append((doc_id, doc_key, number, _hash(words), halves(words)))
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                  names=["doc_id", "doc_key", "line", "line_hash", "halves"])


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of first occurrences that are one edit from an earlier line."""
    keys = firsts.select("place", F.explode("halves").alias("key"))
    shared = keys.groupBy("key").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a <> b").select("key")
    places = stored(keys.join(shared, "key").select("place.*").distinct().groupBy("doc_key").agg(
        F.collect_set("line").alias("lines")), "near_lines")
    places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "line", "doc_key", "words"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string()]
        out, size = [], 0
        for batch in batches:
            for doc_id, doc_key, text, numbers in zip(*(batch[c] for c in ("doc_id", "doc_key", "text", "lines"))):
                lines = text.as_py().split("\n")
                for number in numbers.as_py():
                    out.append((doc_id.as_py(), number, doc_key.as_py(), " ".join(line_words(lines[number]))))
                    size += len(out[-1][-1])
                    if size >= BATCH_SIZE:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                        out, size = [], 0
        if out:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keyed(batch: pa.RecordBatch, rows: list[int], keys: list[np.ndarray], named: list[np.ndarray]) -> pa.RecordBatch:
            own = pa.array(np.repeat(rows, [len(k) for k in keys]))
            return pa.record_batch([*(batch[c].take(own) for c in ("doc_id", "line", "doc_key")),
                                    pa.array(np.concatenate(keys)), pa.array(np.concatenate(named))],
                                   names=["doc_id", "line", "doc_key", "key", "named"])

        for batch in batches:
            rows, keys, named, size = [], [], [], 0
            for row, words in enumerate(batch["words"]):
                one, two = variants(words.as_py().split(" "))
                rows.append(row)
                keys.append(np.concatenate([one, two]))
                named.append(np.arange(len(keys[-1])) < len(one))
                size += len(keys[-1])
                if size >= BATCH_SIZE:
                    yield keyed(batch, rows, keys, named)
                    rows, keys, named, size = [], [], [], 0
            if rows:
                yield keyed(batch, rows, keys, named)

    place = F.struct("doc_id", "line", "doc_key").alias("place")
    rows = stored(docs.join(places, "doc_key").select("doc_id", "doc_key", "text", "lines").dropDuplicates(["doc_key"])
                  .mapInArrow(pick, "doc_id long, line int, doc_key long, words string"), "near_words")
    lines = rows.select(place, "words")
    keyed = rows.mapInArrow(vary, "doc_id long, line int, doc_key long, key long, named boolean").select(place, "key", "named")
    # Lines that lack different words of a third are its neighbours, but not each other's.
    earliest = keyed.groupBy("key").agg(F.min("place").alias("any"), F.min(F.when(F.col("named"), F.col("place"))).alias("line"))
    pairs = (keyed.join(earliest, "key").withColumn("earlier", F.when(F.col("named"), F.col("any")).otherwise(F.col("line")))
             .where("earlier < place").select("place", "earlier").distinct())

    @pandas_udf("int")
    def edits(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(a.split(), b.split()) for a, b in zip(one, other)], dtype="int32")

    texts = lines.select("place", "words")
    return (pairs.join(texts, "place").join(texts.select(F.col("place").alias("earlier"), F.col("words").alias("before")), "earlier")
            .where(edits("words", "before") <= 1).select("place").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_key`` and the ``lines`` (from 0) to remove from each document with any.

    ``docs`` has ``doc_id``, ``doc_key`` (a hash of the row) and ``text``.
    """
    rows = stored(docs.select("doc_id", "doc_key", "text").mapInArrow(
        _lines, "doc_id long, doc_key long, line int, line_hash long, halves array<long>")
        .withColumn("place", F.struct("doc_id", "line", "doc_key")).drop("doc_id", "doc_key", "line"), "lines")
    firsts = rows.groupBy("line_hash").agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
    near = _near_repeats(docs, firsts)
    kept = firsts.select("place").join(near, "place", "left_anti")
    return (rows.select("place").join(kept, "place", "left_anti")
            .groupBy("place.doc_key").agg(F.collect_set("place.line").alias("lines")))


def _with_copies_marked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_copy``: whether another row with the same ``_key`` counts as the first."""
    repeated = stored(rows.groupBy("_key").count().where("count > 1").select("_key"), "repeated_rows")
    if repeated.isEmpty():
        return rows.withColumn("_copy", F.lit(False))
    several = stored(rows.join(repeated, "_key", "left_semi").withColumn("_row", F.monotonically_increasing_id()), "equal_rows")
    firsts = several.groupBy("_key").agg(F.min("_row").alias("_row")).select("_row", F.lit(False).alias("_copy"))
    several = several.join(firsts, "_row", "left").withColumn("_copy", F.coalesce("_copy", F.lit(True))).drop("_row")
    return rows.join(repeated, "_key", "left_anti").withColumn("_copy", F.lit(False)).unionByName(several)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; other columns stay as they are.

    Earlier means a smaller ``doc_id``, then a smaller line number. A line goes if any
    earlier line is equal or one word-edit away, whether or not that one stays. Of rows with the
    same ``doc_id`` and text, any one comes first and the others repeat all its lines. Lines
    without a word stay. The columns ``lines_removed`` and ``emptied`` (no line with a word
    is left, but there was one) are added, or replaced if there. NULL texts stay NULL.
    """
    key = F.xxhash64("doc_id", "text")
    gone = repeated_lines(docs.select("doc_id", key.alias("doc_key"), "text"))

    @pandas_udf("text string, lines_removed int, emptied boolean")
    def remove(texts: pd.Series, gone: pd.Series, copies: pd.Series) -> pd.DataFrame:
        out = []
        for text, numbers, copy in zip(texts, gone, copies):
            if copy and text:
                numbers = np.array([i for i, line in enumerate(text.split("\n")) if _WORDS(line)])
            if numbers is not None and len(numbers):
                numbers = set(numbers.tolist())
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
                out.append((text, len(numbers), not _WORDS(text)))
            else:
                out.append((text, 0, False))
        return pd.DataFrame(out, columns=["text", "lines_removed", "emptied"])

    # Spark would run a deterministic function again for each condition on its result.
    remove = remove.asNondeterministic()
    names = [c for c in docs.columns if c not in ("lines_removed", "emptied")]
    rows = docs.select(F.struct(*names).alias("document"), key.alias("_key"))
    joined = _with_copies_marked(rows).join(gone.withColumnsRenamed({"doc_key": "_key", "lines": "_gone"}), "_key", "left")
    done = joined.select("document", remove("document.text", "_gone", "_copy").alias("_done"))
    return done.select(*(F.col("_done.text") if c == "text" else F.col("document").getField(c).alias(c) for c in names),
                       "_done.lines_removed", "_done.emptied")
