"""An interpolated modified Kneser-Ney bigram model, counted and applied in Spark.

The model is a set of sorted hash arrays: word hashes, and for each word as a context the
hashes of the words after it, with their counts. It grows with the corpus, so no worker
holds all of it. It is cut into shards and texts are cut into blocks:

1. Each block sends a shard the contexts that belong there, with the distinct words that
   follow them and how often they do so in the texts learned from. Contexts belong to ranges
   of their hash; those of a frequent word are spread over several shards by the word after.
2. Each shard adds up the blocks' pairs and answers every block for just the pairs that it
   asked about, in the order of the question, so that answers need no keys.
3. What is known of single words is added up the same way in shards by the word's own hash:
   its count, the number of different contexts before it and, from all shards that hold some
   of its followers, how many of those there are.
4. Each block puts its answers together and scores its texts.

Only packed arrays move, once for each distinct pair in a block, not for each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cuadra.llm.tables import stored
from cuadra.llm.words import ascii_words
from cuadra.session import checkpoint_root

#: Tokens in a block of texts (a single longer text is a block of its own).
BLOCK_TOKENS = 1_200_000
#: UTF-8 bytes of text behind a shard of the model.
SHARD_BYTES = 8 << 20
#: One document of so many is counted to see which words are frequent; this only balances shards.
SAMPLED = 64
START, END = 1, 2
_REMEMBERED = 200_000


class _WordHashes(dict):
    """Word to 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = max(xxh3_64_intdigest(word), END + 1)
        return value


@dataclass
class _Block:
    """Texts as places in ``words``, the sorted distinct hashes; context 0 stands for the start."""

    number: int
    doc_ids: list[int]
    sizes: np.ndarray
    learned: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        before = np.concatenate([[0], self.tokens[:-1]])
        before[np.cumsum(self.sizes) - self.sizes] = 0
        return before


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[_Block]:
    """Blocks of a partition, numbered from its own number on."""
    hashes, number = _WordHashes(), None
    doc_ids, texts, learned, size = [], [], [], 0

    def block() -> _Block:
        words, places = np.unique(np.concatenate([np.array([START], np.uint64), *texts]), return_inverse=True)
        return _Block(number, doc_ids, np.array([len(t) for t in texts]), np.array(learned, bool), words, places[1:])

    for batch in batches:
        if number is None and len(batch):
            number = batch["part"][0].as_py() << 24
        for doc_id, text, learn in zip(batch["doc_id"].to_pylist(), batch["text"], batch["learned"].to_pylist()):
            words = ascii_words(text.as_py() or "")
            tokens = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            if size and size + len(tokens) > limit:
                yield block()
                doc_ids, texts, learned, size, number = [], [], [], 0, number + 1
            doc_ids.append(doc_id)
            texts.append(np.append(tokens, np.uint64(END)))
            learned.append(bool(learn))
            size += len(tokens) + 1
    if texts:
        yield block()


def _pairs(block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (context, word) codes in order, and the place of each token's pair in them."""
    return np.unique(block.contexts * len(block.words) + block.tokens, return_inverse=True)


def _short(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash, enough to tell words after one context apart."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unshort(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _packed(values: np.ndarray) -> bytes:
    """As many bytes a number as the largest needs, told by a first byte.

    All lowest bytes come first: the mostly empty upper ones compress well.
    """
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _counts(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.int64)
    columns = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, :data[0]] = columns.T
    return out.view("<i8").ravel()


def _hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u8")


def _joined(column: pd.Series, read=_counts) -> np.ndarray:
    return np.concatenate([read(x) for x in column]) if len(column) else read(b"")


def _shards(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _ranges(shards: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(shard, first, end) of each run of equal shards."""
    borders = np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]])
    return ((int(shards[a]), int(a), int(b)) for a, b in zip(borders[:-1], borders[1:]) if b > a)


@dataclass
class _Spread:
    """Over how many shards the followers of frequent words (sorted hashes) are spread."""

    bits: int
    frequent: np.ndarray
    parts: np.ndarray

    def parts_of(self, words: np.ndarray) -> np.ndarray:
        parts = np.ones(len(words), np.int64)
        _, here, there = np.intersect1d(words, self.frequent, assume_unique=True, return_indices=True)
        parts[here] = self.parts[there]
        return parts


def _destinations(codes: np.ndarray, shards: np.ndarray, parts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards of the distinct pairs of a block, in order, and the pairs' places in that order."""
    context, follower = np.divmod(codes, len(shards))
    to = shards[context] + shards[follower] % parts[context] & (1 << bits) - 1
    order = np.argsort(to, kind="stable")
    return to[order], order


#: A block with the shards of its words; ``target`` is the block's number.
_PACKED = "target long, a binary, b binary, c binary, learned binary, words binary, shards binary, parts binary"
_QUESTION = "shard long, block long, words binary, runs binary, followers binary, pair_counts binary"
_ANSWER = ("target long, shard long, kind string, a binary, b binary, c binary, "
           "n1 long, n2 long, n3 long, n4 long, tokens long, distinct long")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _count_of_counts(counts: np.ndarray) -> tuple[int, int, int, int]:
    return tuple(int((counts == k).sum()) for k in (1, 2, 3, 4))


def _add_up(bits: int):
    """Step 2: one shard's pairs, answers to the blocks, and its share of step 3."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        words, word_at = np.unique(_joined(rows["words"], _hashes), return_inverse=True)
        context, followers = np.repeat(word_at, _joined(rows["runs"])), _joined(rows["followers"], _unshort)
        mixed = (words[context] * np.uint64(0x9E3779B97F4A7C15) ^ followers) * np.uint64(0xD1B54A32D192ED03)
        _, first, pair_at = np.unique(mixed, return_index=True, return_inverse=True)
        pairs = np.bincount(pair_at, _joined(rows["pair_counts"]), len(first)).astype(np.int64)
        context, followers = context[first], followers[first]
        held = [np.bincount(context, pairs, len(words))] + [np.bincount(context[kept], minlength=len(words))
                                                            for kept in (pairs == 1, pairs == 2, pairs > 2)]
        held = np.stack(held, axis=1)
        out = [(None, key[0], "totals", None, None, None, *_count_of_counts(pairs), int(pairs.sum()), 0)]
        answers, start = pairs[pair_at], 0
        for block, asked in zip(rows["block"], rows["followers"]):
            end = start + len(asked) // 6
            out.append((block, key[0], "pairs", _packed(answers[start:end]), *(None,) * 8))
            start = end
        for shard, a, b in _ranges(_shards(words, bits)):
            out.append((shard, key[0], "after", words[a:b].tobytes(), _packed(held[a:b].ravel()), *(None,) * 7))
        after, contexts = np.unique(followers[pairs > 0], return_counts=True)
        for shard, a, b in _ranges(_shards(after, bits)):
            out.append((shard, key[0], "before", after[a:b].tobytes(), _packed(contexts[a:b]), *(None,) * 7))
        return _frame(out, _ANSWER)

    return run


def _single_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Step 3: each word's count, contexts before it and words after it, for the blocks that ask."""
    asked, before, after = (rows[rows["kind"] == kind] for kind in ("ask", "before", "after"))
    words, at = np.unique(_joined(asked["a"], _hashes), return_inverse=True)
    counts = np.bincount(at, _joined(asked["b"]), len(words)).astype(np.int64)
    told, told_at = np.unique(_joined(before["a"], _hashes), return_inverse=True)
    told_contexts = np.bincount(told_at, _joined(before["b"]), len(told)).astype(np.int64)
    short = words >> np.uint64(16) << np.uint64(16)
    place = np.searchsorted(told, short)
    found = np.append(told, np.uint64(0))[place] == short
    contexts = np.where(found, np.append(told_contexts, 0)[place], 0)
    parts = _joined(after["b"]).reshape(-1, 4)
    holder = np.searchsorted(words, _joined(after["a"], _hashes))
    held = np.stack([np.bincount(holder, part, len(words)) for part in parts.T], axis=1)
    out = [(None, key[0], "totals", None, None, None, *_count_of_counts(told_contexts), int(told_contexts.sum()), int((counts > 0).sum()))]
    start = 0
    for block, own in zip(asked["shard"], asked["a"]):
        own, start = at[start:start + len(own) // 8], start + len(own) // 8
        out.append((block, key[0], "words", _packed(contexts[own]), _packed(held[own].ravel()), _packed(counts[own]), *(None,) * 6))
    return _frame(out, _ANSWER)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from how many items were counted 1 to 4 times."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


RESULT = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _scorer(pairs: dict, words: dict, bits: int):
    """Step 4, with the totals of both orders."""
    cut, cut_low = (discounts(*(t[k] for k in ("n1", "n2", "n3", "n4"))) for t in (pairs, words))
    total, distinct = pairs["tokens"], words["distinct"]
    rare = words["n1"], words["n2"], words["distinct"] - words["n1"] - words["n2"]
    spare = float(cut_low[1:] @ rare) / words["tokens"] if words["tokens"] else 1.0

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows[rows["kind"] == "texts"].iloc[0]
        rows = rows.sort_values("shard")
        single = rows[rows["kind"] == "words"]
        before, counts = _joined(single["a"]).astype(float), _joined(single["c"])
        held = _joined(single["b"]).reshape(-1, 4).astype(float)
        lower = spare / (distinct + 1)
        if words["tokens"]:
            lower = lower + (before - cut_low[np.minimum(before, 3).astype(int)]) / words["tokens"]
        doc_ids, sizes, tokens = np.frombuffer(texts["a"], "<i8"), _counts(texts["b"]), _counts(texts["c"])
        block = _Block(0, [], sizes, None, counts, tokens)
        codes, at = _pairs(block)
        _, order = _destinations(codes, _counts(texts["shards"]), _counts(texts["parts"]), bits)
        pair_counts = np.empty(len(codes), np.int64)
        pair_counts[order] = _joined(rows.loc[rows["kind"] == "pairs", "a"])
        seen, contexts = pair_counts[at], block.contexts
        after, given_up = held[:, 0], held[:, 1:] @ cut[1:]
        lower = np.broadcast_to(lower, counts.shape)[tokens]
        with np.errstate(divide="ignore", invalid="ignore"):
            upper = (seen - cut[np.minimum(seen, 3)] + given_up[contexts] * lower) / after[contexts]
        score = np.log10(np.where(after[contexts] > 0, upper, lower))
        base = np.log10((counts[tokens] + 0.5) / (total + 0.5 * (distinct + 1)))
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame({
            "doc_id": doc_ids, "learned": np.frombuffer(texts["learned"], bool), "n_tokens": sizes,
            "n_known": np.add.reduceat((counts[tokens] > 0).astype(np.int64), starts), "train_tokens": total,
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts)})

    return run


def _frequent_words(docs: DataFrame, bits: int) -> _Spread:
    """Words whose followers would fill a shard of their own or more, at most one per shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_TOKENS):
            yield pa.record_batch({"word": block.words.view(np.int64), "n": np.bincount(block.contexts, minlength=len(block.words))})

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    counted = some.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    found = counted.where(F.col("n") * (1 << bits) > total).toPandas().astype("int64")
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    parts = -(-found["n"].to_numpy() * (1 << bits) // max(total, 1))
    return _Spread(bits, words[order], parts[order])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, np.ndarray, np.ndarray]]:
    """The blocks of the stored table, each with the shards of its words and over how many those are spread."""
    for batch in batches:
        for row in range(len(batch)):
            number, sizes, tokens, learned, words, shards, parts = (
                batch[c][row].as_py() for c in ("target", "b", "c", "learned", "words", "shards", "parts"))
            yield (_Block(number, [], _counts(sizes), np.frombuffer(learned, bool), _hashes(words), _counts(tokens)),
                   _counts(shards), _counts(parts))


def _stored_blocks(docs: DataFrame, bits: int) -> DataFrame:
    """All texts as numbered blocks, written once.

    The steps of the model refer to a block by its number. Were the blocks made anew for each
    step, a number could stand for other texts after the input had been split differently, as
    happens when executors come or go.
    """
    spread, limit = _frequent_words(docs, bits), BLOCK_TOKENS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, limit):
            yield pa.record_batch({
                "target": [block.number], "a": [np.array(block.doc_ids, "<i8").tobytes()], "b": [_packed(block.sizes)],
                "c": [_packed(block.tokens)], "learned": [block.learned.tobytes()], "words": [block.words.tobytes()],
                "shards": [_packed(_shards(block.words, bits))], "parts": [_packed(spread.parts_of(block.words))]})

    return stored(docs.mapInArrow(pack, _PACKED), "blocks")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``learned``).

    The model learns from the rows where ``learned`` is true. Tokens are a text's words in
    ASCII lower case and one end. ``base_score`` is that of smoothed word frequencies alone;
    ``n_known`` counts the tokens seen in learning. A NULL text is an empty one.
    """
    docs = docs.select("doc_id", "text", "learned", F.spark_partition_id().cast("long").alias("part"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // SHARD_BYTES).bit_length())
    checkpoint_root(docs.sparkSession)
    blocks = _stored_blocks(docs, bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, shards, parts in _unpacked(batches):
            codes, at = _pairs(block)
            pair_counts = np.bincount(at, np.repeat(block.learned, block.sizes), len(codes))
            to, order = _destinations(codes, shards, parts, bits)
            context, follower = np.divmod(codes[order], len(block.words))
            pair_counts = pair_counts[order]
            for shard, a, b in _ranges(to):
                own, runs = np.unique(context[a:b], return_counts=True)
                yield pa.record_batch({
                    "shard": [shard], "block": [block.number], "words": [block.words[own].tobytes()], "runs": [_packed(runs)],
                    "followers": [_short(block.words[follower[a:b]])], "pair_counts": [_packed(pair_counts[a:b])]})

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, shards, _ in _unpacked(batches):
            counts = np.bincount(block.tokens, np.repeat(block.learned, block.sizes), len(block.words))
            for shard, a, b in _ranges(shards):
                yield pa.record_batch({"target": [shard], "shard": [block.number], "kind": ["ask"], "a": [block.words[a:b].tobytes()],
                                       "b": [_packed(counts[a:b])]})

    counted = stored(blocks.mapInArrow(ask, _QUESTION).groupBy("shard").applyInPandas(_add_up(bits), _ANSWER), "pairs")
    words = (counted.where("kind in ('before', 'after')").select("target", "shard", "kind", "a", "b")
             .union(blocks.mapInArrow(ask_words, "target long, shard long, kind string, a binary, b binary")))
    single = stored(words.groupBy("target").applyInPandas(_single_words, _ANSWER), "words")
    sums = [t.where("kind = 'totals'").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n1", "n2", "n3", "n4", "tokens", "distinct")))
            .first().asDict() for t in (counted, single)]
    parts = blocks.drop("words").withColumns({"shard": F.lit(-1).cast("long"), "kind": F.lit("texts")})
    for answers, kind in ((counted, "pairs"), (single, "words")):
        parts = parts.unionByName(answers.where(F.col("kind") == kind).select("target", "shard", "kind", "a", "b", "c"), allowMissingColumns=True)
    return parts.groupBy("target").applyInPandas(_scorer(*sums, bits), RESULT)
