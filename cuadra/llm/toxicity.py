"""Toxicity by a weighted lexicon, robust to disguised spelling.

Texts are folded first: look-alike letters of other scripts, digits and signs written for
letters become plain letters. An Aho-Corasick automaton then finds all terms in one pass.
Hits inside an exception phrase don't count. The weights of the other hits, in relation to
the text's length, give the score.

The lexicon is learned from labelled texts: words and beginnings of words that occur in
toxic texts far more often than chance allows.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cuadra.llm.tables import stored

#: Labelled texts, in expectation, that a lexicon is learned from.
LEARNED_TEXTS = 20_000
#: Lengths of the beginnings of words that can be terms.
STEMS = range(3, 8)
#: Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "rodeo clown", "pond scum", "soap scum",
              "killer whale", "dumb bell", "screw driver")

#: Cyrillic and Greek letters that look like Latin ones, and digits written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o",
    "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "ѵ": "v", "ԝ": "w", "х": "x", "у": "y",
    "α": "a", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "γ": "y",
    "ı": "i", "ɑ": "a", "ɡ": "g", "ℓ": "l",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
}
_INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans({**LOOK_ALIKES, **dict.fromkeys(string.punctuation + string.whitespace, " "), **dict.fromkeys(_INVISIBLE, "")})
_SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
_SIGN = re.compile(r"[@$!|](?=[^\W_])")
_WIDE = str.maketrans({chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})


def fold(text: str) -> str:
    """Lower-case words in plain letters, each with a space on both sides."""
    if not text.isascii():
        text = text.translate(_WIDE)
    text = _SIGN.sub(lambda sign: _SIGNS[sign[0]], text.lower())
    return f" {' '.join(text.translate(_FOLD).split())} "


@dataclass
class Lexicon:
    """Weights of folded terms, and how their sum becomes a score.

    A term starts with a space, as a word does; one that also ends with a space is a whole
    word, any other matches all words that begin so.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -1.0
    automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def weight(self, text: str) -> float:
        """Sum of the weights of all hits, over the root of the number of thousand characters."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self.automaton.add_word(term, (len(term), weight))
            for phrase in map(fold, self.exceptions):
                self.automaton.add_word(phrase, (len(phrase), 0.0))
            self.automaton.make_automaton()
        if not self.weights:
            return 0.0
        folded = fold(text)
        hits, excused = [], []
        for end, (length, weight) in self.automaton.iter(folded):
            (hits if weight else excused).append((end - length + 1, end, weight))
        if excused:  # These are in the order of their ends; so the earliest start of all that end later decides.
            ends = [end for _, end, _ in excused]
            starts = [*accumulate((start for start, _, _ in reversed(excused)), min)][::-1] + [len(folded)]
            hits = [h for h in hits if starts[bisect_left(ends, h[1])] > h[0]]
        return sum(weight for _, _, weight in hits) / math.sqrt(1 + len(folded) / 1000)

    def score(self, text: str | None) -> float:
        """Likelihood, 0 to 1, that the text is toxic. NULL counts as an empty text."""
        z = self.slope * math.log1p(self.weight(text or "")) + self.offset
        return 1 / (1 + math.exp(-z))


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def _chosen(found: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms whose excess in toxic texts isn't chance, with their log odds as weights."""
    share, limit = toxic / (toxic + clean), 2 * math.log(len(found) + 1)
    kept = {}
    for term, (bad, good) in found.items():
        rate = bad / (bad + good)
        if rate <= share or bad < 3:
            continue
        excess = 2 * (bad * math.log(rate / share) + (good * math.log((1 - rate) / (1 - share)) if good else 0))
        if excess > limit:
            kept[term] = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
    # Of terms that begin alike: a longer one that is clearly purer, or loses nothing, replaces
    # the shorter one; any other longer one is covered by it.
    starts = [(term[:n], term) for term in kept for n in range(3, len(term)) if term[:n] in kept]
    wide = {short for short, term in starts if kept[term] > kept[short] + 1 or found[term][0] >= 0.95 * found[short][0]}
    covered = {term for short, term in starts if short not in wide}
    return {term: weight for term, weight in kept.items() if term not in wide and term not in covered}


def _calibrated(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over log weights."""
    x = np.stack([np.log1p(weights), np.ones(len(weights))], axis=1)
    share = np.full(len(x), 1 / len(x))
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (share * (p - toxic)) + 0.002 * beta
        curvature = (x * (share * p * (1 - p))[:, None]).T @ x + 0.002 * np.eye(2)
        beta -= np.linalg.solve(curvature, gradient)
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1; others are left out).

    Uses a sample of about ``LEARNED_TEXTS`` labels, drawn by a hash of ``doc_id``, so that
    only their texts are read again. Without texts of both labels the lexicon is empty and
    all scores are low.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    scale = 1 << 40
    share = min(scale, scale * LEARNED_TEXTS // max(labels.count(), 1))
    # An id that has very many labels can't make the sample larger than this.
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < share).limit(2 * LEARNED_TEXTS)
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id"), "labelled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (bad if toxic else good).update(_terms(text) | {""})
        terms = list(bad.keys() | good.keys())
        yield pa.record_batch({"term": pa.array(terms, pa.string()), "bad": pa.array([bad[t] for t in terms], pa.int64()),
                               "good": pa.array([good[t] for t in terms], pa.int64())})

    terms = sample.mapInArrow(count, "term string, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    # A term in under three toxic texts can't be told from chance.
    rows = terms.where("bad >= 3 or term = ''").toPandas()
    found = dict(zip(rows["term"], zip(rows["bad"].tolist(), rows["good"].tolist())))
    toxic, clean = found.pop("", (0, 0))
    if not toxic or not clean:
        return Lexicon({}, exceptions)
    lexicon = Lexicon(_chosen(found, toxic, clean), exceptions)

    @pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.weight)

    seen = sample.select(weigh("text").alias("weight"), "toxic").toPandas()
    lexicon.slope, lexicon.offset = _calibrated(seen["weight"].to_numpy(), seen["toxic"].to_numpy() == 1)
    return lexicon


def scorer(spark: SparkSession, lexicon: Lexicon):
    """A function of a text column that gives its score. The lexicon's size is bounded by its sample."""
    shared = spark.sparkContext.broadcast(lexicon)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    def of(text: Column) -> Column:
        return score(text)

    return of
