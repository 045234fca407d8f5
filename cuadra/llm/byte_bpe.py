"""Byte-level BPE: texts to token ids and back, by the merge ranks of a public vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern; each pre-token's bytes are
merged pair by pair, lowest rank first and leftmost among equals. Pending merges wait in a
queue with one bucket per merge rank. A bitmap of several levels says which buckets hold
positions, so the next rank is found with a few find-first-set steps however long the
pre-token is; positions whose pair has changed meanwhile are skipped when they come up.
A pre-token can be megabytes long, where rescanning all pairs for each merge would take
quadratic time. New pre-tokens of many texts share one queue.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf

#: Splits text into words with their leading space, numbers, punctuation and white space.
#: Letters and numbers are those of the installed ``regex``'s Unicode version.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens up to this many characters are remembered, up to so many of them per worker.
REMEMBERED_CHARS = 64
REMEMBERED_TOKENS = 250_000
#: Texts are split and merged together up to this many characters; a longer one goes alone.
TOGETHER_CHARS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankBitmap:
    """A set of ranks that finds its lowest member in one step per level.

    Bit r of the first level stands for rank r; a bit of each further level says whether a
    64-bit word of the level below has any bit set.
    """

    def __init__(self, size: int):
        self.levels: list[list[int]] = []
        while not self.levels or size > 1:
            size = (size + 63) // 64
            self.levels.append([0] * size)

    def add(self, rank: int) -> None:
        for level in self.levels:
            before = level[rank >> 6]
            level[rank >> 6] = before | 1 << (rank & 63)
            if before:
                return
            rank >>= 6

    def take_lowest(self) -> int | None:
        """Remove and return the lowest rank; None if there is none."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            rank = rank << 6 | ((bits & -bits).bit_length() - 1)
        at = rank
        for level in self.levels:
            level[at >> 6] ^= 1 << (at & 63)
            if level[at >> 6]:
                break
            at >>= 6
        return rank


class ByteBpe:
    """Encoder and decoder for one vocabulary. It remembers the ids of short pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pair_ranks = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pair_ranks[token[0] << 8 | token[1]] = rank
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pre-tokens, none of them empty. Merges never cross their borders."""
        text = b"".join(pieces)
        starts = np.cumsum([0, *map(len, pieces)])
        starts_piece = np.zeros(len(text) + 1, bool)
        starts_piece[starts] = True
        values = np.frombuffer(text, np.uint8)
        # pair[i]: rank of merging the token at i with the next one, -1 if they don't merge.
        pair = np.full(len(text), -1, np.int32)
        pair[:-1] = self.pair_ranks[values[:-1].astype(np.int32) << 8 | values[1:]]
        pair[starts_piece[1:]] = -1
        places = np.flatnonzero(pair >= 0)
        places = places[np.argsort(pair[places], kind="stable")]
        found, first = np.unique(pair[places], return_index=True)
        waiting = RankBitmap(self.size)
        buckets = {}
        for rank, bucket in zip(found.tolist(), np.split(places, first[1:])):
            buckets[rank] = bucket.tolist()
            waiting.add(rank)

        border, pair = bytearray(starts_piece), pair.tolist()
        token = self.byte_ranks[values].tolist()
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        alive = bytearray(b"\1") * len(text)
        rank_of = self.ranks.get
        while (rank := waiting.take_lowest()) is not None:
            bucket = buckets.pop(rank)
            bucket.sort()
            for done, left in enumerate(bucket, 1):
                if pair[left] != rank:  # stale: one of the two tokens has been merged since
                    continue
                gone = after[left]
                right = after[left] = after[gone]
                token[left], alive[gone], pair[gone], pair[left] = rank, 0, -1, -1
                lower = False
                changed = []
                if not border[right]:
                    before[right] = left
                    changed.append((left, after[right]))
                if not border[left]:
                    changed.append((before[left], right))
                for start, end in changed:
                    pair[start] = new = rank_of(text[start:end], -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(start)
                        else:
                            buckets[new] = [start]
                            waiting.add(new)
                        lower |= new < rank
                if lower:  # it goes first; the rest of this bucket waits again
                    if done < len(bucket):
                        buckets[rank] = bucket[done:]
                        waiting.add(rank)
                    break
        kept = np.frombuffer(alive, bool)
        ids = np.array(token, "<u4")[kept].tobytes()
        ends = (np.concatenate([[0], np.cumsum(kept)])[starts] * 4).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_TOKENS:
            self.known.clear()
        ids = self.known
        new = [t for t in set().union(*split) if t not in ids]
        pieces = [t.encode("utf-8") for t in new]
        whole = [self.ranks.get(piece) for piece in pieces]
        packed = {t: rank.to_bytes(4, "little") for t, rank in zip(new, whole) if rank is not None}
        parts = [(t, piece) for t, piece, rank in zip(new, pieces, whole) if rank is None]
        if parts:
            packed.update(zip((t for t, _ in parts), self.merge([piece for _, piece in parts])))
        ids.update(packed)
        out = [b"".join(map(ids.__getitem__, tokens)) for tokens in split]
        for t in new:
            if len(t) > REMEMBERED_CHARS:
                del ids[t]
        return out

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _by_size(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of bounded total length."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > TOGETHER_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


class Tokenizer:
    """BPE column functions for one vocabulary, which is broadcast to the workers once.

    The vocabulary has a fixed size of some ten thousand tokens, whatever the corpus holds.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path), pattern))

        @pandas_udf("binary")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = shared.value
            for batch in texts:
                for group in _by_size(batch):
                    ids = bpe.encode([text or "" for text in group])
                    yield pd.Series([None if text is None else x for text, x in zip(group, ids)], dtype=object)

        @pandas_udf("binary")
        def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = shared.value
            for batch in ids:
                yield pd.Series([None if packed is None else bpe.decode(packed) for packed in batch], dtype=object)

        @arrow_udf("ids binary, decoded binary")
        def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = shared.value
            for batch in texts:
                for group in _by_size(text.as_py() for text in batch):
                    ids = [None if text is None else x for text, x in zip(group, bpe.encode([text or "" for text in group]))]
                    decoded = [None if x is None else bpe.decode(x) for x in ids]
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], names=["ids", "decoded"])

        self._encode, self._decode, self._both = encode, decode, both

    def encode(self, text: Column) -> Column:
        """Ids of a text as little-endian unsigned 32-bit integers; NULL for NULL.

        An empty text gives empty ids. Strings of special tokens are ordinary text.
        """
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """UTF-8 bytes of packed ids; NULL for NULL."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the ``ids`` of a text and the bytes ``decoded`` from them, in one pass."""
        return self._both(text)
