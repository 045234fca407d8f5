"""Shards of nearly equal bytes from groups of rows that must stay together.

Karmarkar-Karp differencing: every group starts as a partial partition with its bytes in
one lane and nothing in the others. The two partial partitions with the largest spread
between lanes are combined, the fullest lane of one with the emptiest of the other, until
one is left.

Groups are spread over cells, which Spark tasks difference on their own. The few groups too
large for a cell to balance are placed first, and each cell starts from its share of the
lanes they fill, so that all cells together even them out.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappushpop
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.tables import stored

#: Groups in a cell, up to MOST_CELLS cells; beyond that, cells grow.
CELL_GROUPS = 20_000
MOST_CELLS = 2_048
#: A group with over this share of a lane of its cell is placed before the cells. With
#: MOST_CELLS there are at most MOST_CELLS / LARGE_SHARE times the shards such groups.
LARGE_SHARE = 0.25
#: Rows numbered together.
CHUNK_ROWS = 200_000


def difference(sizes: list[int], shards: int, start: list[int] | None = None) -> list[int]:
    """The shard of each size, by differencing. ``start``: what each shard holds already."""
    if not sizes:
        return []
    ties = count()
    # (-spread, tie-break, lanes); a lane is (bytes over the emptiest, items), and items nest.
    partial = [(-size, next(ties), [(0, None)] * (shards - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    start = start or [0] * shards
    least = min(start)
    lanes = sorted(((held - least, ~shard) for shard, held in enumerate(start)), key=lambda lane: lane[0])
    partial.append((-lanes[-1][0], next(ties), lanes))
    heapify(partial)
    one = heappop(partial)
    while partial:
        two = heappop(partial)
        lanes = [(a + b, y if x is None else x if y is None else (x, y))
                 for (a, x), (b, y) in zip(one[2], reversed(two[2]))]
        lanes.sort(key=lambda lane: lane[0])
        least = lanes[0][0]
        one = (least - lanes[-1][0], next(ties), [(held - least, items) for held, items in lanes])
        if partial:
            one = heappushpop(partial, one)
    out = [0] * len(sizes)
    for _, items in one[2]:
        found, todo, shard = [], [items], 0
        while todo:
            item = todo.pop()
            if isinstance(item, tuple):
                todo.extend(item)
            elif item is not None and item < 0:
                shard = ~item
            elif item is not None:
                found.append(item)
        for i in found:
            out[i] = shard
    return out


def assign(groups: DataFrame, keys: list[str], size: str, shards: int) -> DataFrame:
    """``keys`` of each group with its ``shard``. ``size``: a column of whole numbers >= 0.

    One row per group; deterministic for the same groups. The driver holds only the few
    groups named in the module's text, whose number is bounded.
    """
    groups = groups.select(*keys, F.col(size).cast("long").alias("_load"))
    total = groups.agg(F.count("*").alias("groups"), F.coalesce(F.sum("_load"), F.lit(0)).alias("load")).first()
    cells = min(MOST_CELLS, -(-total.groups // CELL_GROUPS)) or 1
    large = F.col("_load") > total.load * LARGE_SHARE / (cells * shards)
    first = groups.where(large).orderBy(F.desc("_load"), *keys).toPandas()
    first["shard"] = np.array(difference(first["_load"].tolist(), shards), "int32")
    share = [int(first.loc[first["shard"] == s, "_load"].sum()) // cells for s in range(shards)]

    def balance(cell: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_load", *keys], ascending=False, kind="stable")
        # Cells name equally full lanes in another order each, so small remainders even out.
        turn = np.random.default_rng(cell[0]).permutation(shards)
        placed = difference(rows["_load"].tolist(), shards, [share[s] for s in turn])
        return rows[keys].assign(shard=turn[placed].astype("int32"))

    kinds = ", ".join(f"{k} {groups.schema[k].dataType.simpleString()}" for k in keys)
    spread = (groups.where(~large).withColumn("cell", F.pmod(F.xxhash64(*keys), F.lit(cells)).cast("int"))
              .groupBy("cell").applyInPandas(balance, f"{kinds}, shard int"))
    if first.empty:
        return spread
    return spread.union(groups.sparkSession.createDataFrame(first[[*keys, "shard"]], spread.schema))


def shard_by_bytes(docs: DataFrame, text: Column, shards: int) -> DataFrame:
    """Put every row into a shard; equal texts share one, and the bytes are nearly equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one more for the separator; NULL counts as
    an empty text), ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard
    without gaps. Texts don't leave the tasks that read them.
    """
    text = F.coalesce(text, F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sizes")
    same = ["text_hash", "text_crc32", "size"]
    groups = stored(rows.groupBy(same).agg((F.count("*") * F.col("size")).alias("bytes")), "groups")
    placed = assign(groups, same, "bytes", shards)
    chunks = max(1, rows.count() // CHUNK_ROWS)
    rows = stored(rows.join(placed, same).drop("text_hash")
                  .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")), "placed")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", within - 1).join(offsets, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot")))
