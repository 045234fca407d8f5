"""Benchmark passages inside documents, exact or edited.

An item is compared with windows of its own length in words. Windows and items are embedded
by random walks: a walk copies the word it stands on and moves on or stays by a coin that
depends on the step and the word. Two sequences with few edits fall back into step after
each, so their walks differ in few places. Each repetition samples some places of a fresh
walk; a window that agrees with the item there is a candidate, whose edit distance is then
computed exactly. The number of repetitions follows from the recall wanted.

Walks over long items drift further apart, so they can miss a window. The other windows are
therefore compared exactly too, except those that an edit distance nearby rules out.

Embedding every window of a large corpus is needless: a window within the edit bound must
have a certain number of three-word sequences in common with the item, so only stretches
that have them are embedded.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.edits import edit_distance

#: Edits allowed, as a share of an item's words.
EDIT_SHARE = 0.2
#: Places sampled in each repetition, and the share of places where the walks of a window
#: within the bound differ from the item's, at most, in most cases.
SAMPLED = 2
DIFFERING = 0.6
GRAM = 3
#: Items searched for at once; their words are held by every worker.
ITEMS_AT_ONCE = 50_000
_WORDS = re.compile(r"\w+").findall
RESULT = "doc_id long, item_id long, first_word int, words int, edits int"


def repetitions(recall: float) -> int:
    """Repetitions after which a window within the bound has been a candidate, with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - DIFFERING) ** SAMPLED))


def embed(words: np.ndarray, steps: int, walks: int) -> np.ndarray:
    """Random walks over each row of word numbers; shape (rows, walks, steps).

    Past the end of a row a walk copies -1.
    """
    padded = np.concatenate([words, np.full((len(words), 1), -1, words.dtype)], axis=1).astype(np.int64)
    rows = np.arange(len(words))[:, None]
    at = np.zeros((len(words), walks), np.int64)
    seeds = np.arange(1, walks + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out = np.empty((len(words), walks, steps), np.int64)
    for step in range(steps):
        seen = out[:, :, step] = padded[rows, at]
        coin = (seen.astype(np.uint64) + seeds + np.uint64(step * 0xD1B54A32D192ED03 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        coin = (coin ^ coin >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        at = np.minimum(at + (coin >> np.uint64(63)).astype(np.int64), words.shape[1])
    return out


def _grams(numbers: np.ndarray) -> np.ndarray:
    wide = numbers.astype(np.uint64)
    return (wide[:-2] * np.uint64(0x9E3779B97F4A7C15) + wide[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + wide[2:]


@dataclass
class Item:
    item_id: int
    words: np.ndarray
    bound: int
    shared: int
    walks: np.ndarray | None = None


class Benchmark:
    """Items prepared for the search; finds their passages in a text."""

    def __init__(self, items: list[tuple[int, str]], recall: float):
        self.numbers: dict[str, int] = {}
        self.items: list[Item] = []
        grams = defaultdict(list)
        self.walks = repetitions(recall)
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in _WORDS(text.lower())], np.int64)
            if len(words) < GRAM:
                continue
            # Each edit takes at most GRAM sequences away; at least one has to be left.
            bound = min(int(EDIT_SHARE * len(words)), (len(words) - GRAM) // GRAM)
            item = Item(item_id, words, bound, len(words) - GRAM + 1 - GRAM * bound)
            for gram in set(_grams(words).tolist()):
                grams[gram].append(len(self.items))
            self.items.append(item)
        self.grams = dict(grams)
        self.sorted = np.sort(np.fromiter(grams, np.uint64, len(grams)))

    def _stretches(self, words: np.ndarray) -> Iterator[tuple[Item, int, int]]:
        """Items with the first and last place where a window near them can start."""
        grams = _grams(words)
        found = np.searchsorted(self.sorted, grams)
        found[found == len(self.sorted)] = 0
        places = np.flatnonzero(self.sorted[found] == grams)
        by_item = defaultdict(list)
        for place, gram in zip(places.tolist(), grams[places].tolist()):
            for item in self.grams[gram]:
                by_item[item].append(place)
        for number, at in by_item.items():
            item = self.items[number]
            at, need, size = np.array(at), item.shared, len(item.words)
            if len(at) < need:
                continue
            close = np.flatnonzero(at[need - 1:] - at[:len(at) - need + 1] <= size)
            start = end = None
            for first, last in zip(at[close + need - 1] - size, at[close]):
                if end is not None and first > end + 1:
                    yield item, start, end
                    start = None
                start, end = max(first, 0) if start is None else start, last
            if end is not None:
                yield item, start, end

    @staticmethod
    def _closest(item: Item, words: np.ndarray, first: int, last: int, limit: int) -> tuple[int, int] | None:
        """Start and edits of the closest window with under ``limit`` edits, if there is one.

        Moving a window by one word changes its edits by two at most, which shows how many of
        the next windows can't be closer.
        """
        own, found = item.words.tolist(), None
        while first <= last and limit > 0:
            edits = edit_distance(own, words[first:first + len(own)].tolist())
            if edits < limit:
                found, limit = (first, edits), edits
            first += (edits - limit) // 2 + 1
        return found

    def passages(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, first word, words, edits) of the closest window per item found in the text."""
        found = _WORDS(text.lower())
        if len(found) < GRAM or not self.items:
            return []
        numbers = self.numbers.get
        words = np.fromiter((numbers(w, 0) for w in found), np.int64, len(found))
        best: dict[int, tuple[int, int, int, int]] = {}
        for item, start, end in self._stretches(words):
            size = len(item.words)
            starts = np.arange(start, min(end, max(len(words) - size, 0)) + 1)
            if not len(starts):
                starts = np.array([max(len(words) - size, 0)])
            steps = 2 * size
            if item.walks is None:
                item.walks = embed(item.words[None, :], steps, self.walks)[0]
            sampled = np.random.default_rng(size).integers(0, steps, (self.walks, SAMPLED))
            picked = np.arange(self.walks)[:, None]
            for some in np.array_split(starts, -(-len(starts) // 256)):
                windows = words[np.minimum(some[:, None] + np.arange(size), len(words) - 1)]
                same = embed(windows, steps, self.walks)[:, picked, sampled] == item.walks[picked, sampled]
                for window, first in zip(windows[same.all(axis=2).any(axis=1)], some[same.all(axis=2).any(axis=1)].tolist()):
                    edits = edit_distance(item.words.tolist(), window.tolist())
                    if edits <= item.bound and (item.item_id not in best or edits < best[item.item_id][3]):
                        best[item.item_id] = item.item_id, first, min(size, len(words) - first), edits
            limit = best[item.item_id][3] if item.item_id in best else item.bound + 1
            if closer := self._closest(item, words, int(starts[0]), int(starts[-1]), limit):
                best[item.item_id] = item.item_id, closer[0], min(size, len(words) - closer[0]), closer[1]
        return sorted(best.values())


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, recall: float = 0.99) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    One row per document and item: the closest window's first word, its length and its edits, which are at
    most a fifth of the item's words. Words are compared in lower case without
    punctuation. Items with under three words, and NULL texts, match nothing. A benchmark of
    any size is searched for in slices that fit a worker. ``recall`` is what random walks aim at
    before the remaining windows are compared; it changes the work, not which passages are found.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct()
    slices = max(1, -(-items.count() // ITEMS_AT_ONCE))
    out = None
    for part in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()
        shared = spark.sparkContext.broadcast(Benchmark(sorted((r.item_id, r.text) for r in rows), recall))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *passage) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for passage in shared.value.passages(text.as_py() or "")]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["doc_id", "item_id", "first_word", "words", "edits"])

        found = docs.select("doc_id", "text").mapInArrow(search, RESULT)
        out = found if out is None else out.union(found)
    return out
