"""Context-triggered piecewise hashing: document fingerprints that survive edits.

A rolling hash over the last seven bytes decides where a text is cut, so an edit moves only
the cuts near it. Each piece becomes one of 64 characters; their sequence is the
signature. A fingerprint is ``block:signature:signature at twice the block``, where the
block, a power of two, is the mean length of a piece in bytes and follows the length of
the text. Fingerprints are compared by the edit distance of signatures made at the same
block, which exist if the blocks are equal or one is twice the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.edits import edit_distance
from cuadra.llm.tables import stored

WINDOW = 7
#: A signature has about half to all of this many characters, and never over twice as many.
PIECES = 64
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _cut_levels(data: np.ndarray) -> np.ndarray:
    """For each byte, the number of low zero bits of the rolling hash of the window it ends."""
    rolled = np.zeros(len(data), np.uint32)
    for back in range(min(WINDOW, len(data))):
        rolled[back:] += data[:len(data) - back] * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA6B)
    rolled ^= rolled >> np.uint32(13)
    return np.bitwise_count((rolled & (~rolled + np.uint32(1))) - np.uint32(1))


def _signature(data: bytes, ends: np.ndarray) -> str:
    """One character for each piece; more than three equal ones in a row count as three."""
    view, out, start = memoryview(data), [], 0
    for end in [*ends.tolist(), len(data)]:
        if end > start:
            sign = ALPHABET[crc32(view[start:end]) & 63]
            if out[-3:] != [sign] * 3:
                out.append(sign)
            start = end
    return "".join(out)


def fingerprint(text: str) -> str:
    """Fingerprint of a whole text; an empty one has ``1::``."""
    data = text.encode("utf-8")
    block = 0
    while PIECES << block < len(data):
        block += 1
    levels = _cut_levels(np.frombuffer(data, np.uint8).astype(np.uint32))
    places = np.flatnonzero(levels >= block)
    levels = levels[places]
    while True:
        signature = _signature(data, places[levels >= block] + 1)
        if len(signature) <= 2 * PIECES:
            return f"{1 << block}:{signature}:{_signature(data, places[levels >= block + 1] + 1)}"
        block += 1


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 if nothing is alike or the blocks can't be compared."""
    if a == b:
        return 1.0
    (block_a, *signs_a), (block_b, *signs_b) = a.split(":"), b.split(":")
    at_a, at_b = int(block_a), int(block_b)
    if at_a == at_b:
        one, two = signs_a[0], signs_b[0]
    elif at_a == 2 * at_b:
        one, two = signs_a[0], signs_b[1]
    elif at_b == 2 * at_a:
        one, two = signs_a[1], signs_b[0]
    else:
        return 0.0
    return 1.0 - edit_distance(one, two) / max(len(one), len(two), 1)


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


class _Marked(tuple):
    """(doc_id, text, fingerprint) of the row that waits for the one after it."""


def _compare(row: _Marked, following: _Marked) -> tuple:
    doc_id, text, own = row
    edited = spliced(text, following[1])
    edited_print = own if edited == text else fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), own, edited_print,
            likeness(own, edited_print), likeness(own, following[2]))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")
_RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                           ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                           ("near_edited", pa.float64()), ("near_next", pa.float64())])
_EDGES = "part int, first_id long, first_text string, last_id long, last_text string"


def _along(compare: Callable) -> Callable:
    """Rows of a sorted partition, each compared with the next, and the two at its ends."""
    schema = pa.schema([*_RESULT_ARROW, ("part", pa.int32()), ("first_id", pa.int64()), ("first_text", pa.string()),
                        ("last_id", pa.int64()), ("last_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                row = _Marked((doc_id, text, fingerprint(text)))
                if last is None:
                    first = row
                else:
                    out.append(compare(last, row) + (None,) * 5)
                last = row
            if out:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        if last is not None:
            ends = (None,) * 7 + (TaskContext.get().partitionId(), *first[:2], *last[:2])
            yield pa.record_batch([pa.array([c], f.type) for c, f in zip(ends, schema)], schema=schema)

    return run


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with its spliced form and the next document.

    The next document is the one with the next smaller ``doc_id``; the first follows the
    last. Rows with equal ids stand in the order of their texts. A NULL text is an empty
    one. Texts move once, into ranges of ``doc_id``; only the two documents at the ends
    of each range are compared in a second, small step.
    """
    ranged = (docs.select("doc_id", "text").repartitionByRange(F.desc("doc_id"))
              .sortWithinPartitions(F.desc("doc_id"), "text"))
    rows = stored(ranged.mapInArrow(_along(_compare), f"{RESULT}, {_EDGES}"), "fingerprints")
    names = _RESULT_ARROW.names
    edges = rows.where("part is not null")
    # A row of numbers for each partition, so one task can order them.
    order = Window.orderBy("part")
    parts = edges.select("part").withColumns({
        "next_part": F.coalesce(F.lead("part").over(order), F.first("part").over(order))})
    pairs = (edges.select("part", "last_id", "last_text").join(parts, "part")
             .join(edges.select(F.col("part").alias("next_part"), "first_id", "first_text"), "next_part"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                last, first = ((row[f"{k}_id"], row[f"{k}_text"], fingerprint(row[f"{k}_text"])) for k in ("last", "first"))
                out.append(_compare(last, first))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _RESULT_ARROW)], schema=_RESULT_ARROW)

    return rows.where("part is null").select(names).union(pairs.mapInArrow(close, RESULT))
