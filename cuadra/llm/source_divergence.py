"""How the vocabulary of each source differs from that of its language and of other sources.

Sources that write alike can be sampled alike; a source with terms of its own may be
boilerplate, spam or a field that others lack. All sums are of whole numbers, so that the
result doesn't depend on the order of the work.

Terms are counted under 64-bit digests, and only digests and numbers are shuffled for all
terms. The strings wait in the stored counts: they are read for frequent terms alone, to
see by the smallest and the largest string of a digest whether several terms share it. If
so, these terms are told apart by their strings from then on. Reported terms get their
strings at the very end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cuadra.llm.tables import stored

#: A term counts from this many documents of its language on.
MIN_DOCUMENTS = 30
#: Reported terms of each source.
TOP_TERMS = 50
#: Added to the uses of each term, so that a term that a source lacks has a share as well.
SMOOTHING = 5
#: Shares are whole numbers of this part of all uses.
SCALE = 1_000_000_000
#: Terms that a task counts before it hands them on.
COUNTED_TOGETHER = 250_000
#: Shares, over all sources and some terms, that are compared at once.
COMPARED_TOGETHER = 1 << 16

#: Lower-cases A-Z and turns other ASCII characters into spaces; all else is part of a term.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_TERM = ["lang", "digest", "spelling"]


def terms(text: str) -> list[bytes]:
    """UTF-8 bytes of the runs of letters A-Z and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8").translate(_TERMS).split()


def _term_counts(docs: DataFrame, digest_bits: int) -> DataFrame:
    """Uses and documents by source and term, summed by task; a NULL term stands for the source."""
    def rows(group: tuple[str, str], uses: Counter, documents: Counter) -> pa.RecordBatch:
        found = list(uses)
        digests = np.array([xxh3_64_intdigest(term) >> 64 - digest_bits for term in found], np.uint64).view(np.int64)
        return pa.record_batch({"lang": [group[0]] * (len(found) + 1), "source": [group[1]] * (len(found) + 1),
                                "digest": pa.array([*digests.tolist(), None], pa.int64()),
                                "term": pa.array([*found, None], pa.binary()).cast(pa.string()),
                                "uses": pa.array([*(uses[term] for term in found), 0], pa.int64()),
                                "documents": pa.array([*(documents[term] for term in found), 0], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
                found, group = terms(text.as_py() or ""), (lang or "", source or "")
                uses[group].update(found)
                documents[group].update(set(found))
            if sum(map(len, uses.values())) > COUNTED_TOGETHER:
                yield from (rows(group, uses[group], documents[group]) for group in uses)
                uses, documents = defaultdict(Counter), defaultdict(Counter)
        yield from (rows(group, uses[group], documents[group]) for group in uses)

    return docs.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, digest long, term string, uses long, documents long")


def _distances(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of shares for each pair of sources, over one block of a language's terms.

    A row without a digest has the share of terms that its source lacks.
    """
    rows = pa.Table.from_batches(batches)
    lacking = rows["digest"].is_null()
    sources, rows = rows.filter(lacking).to_pandas().sort_values("source"), rows.filter(pc.invert(lacking)).to_pandas()
    names = sources["source"].to_numpy()
    term = rows.groupby(["digest", "spelling"]).ngroup().to_numpy()
    shares = np.repeat(sources["share"].to_numpy(np.int64)[:, None], term.max(initial=-1) + 1, axis=1)
    shares[np.searchsorted(names, rows["source"].to_numpy()), term] = rows["share"]
    for place in range(len(names) - 1):
        others = names[place + 1:]
        yield pa.record_batch({"lang": [key[0].as_py()] * len(others), "source": [names[place]] * len(others), "item": others,
                               "value": np.abs(shares[place + 1:] - shares[place]).sum(axis=1)})


def _share(uses: Column | str, all_uses: str) -> Column:
    """A term's smoothed share; decimals keep products beyond 64 bits exact."""
    part = (F.col(uses) if isinstance(uses, str) else uses).cast("decimal(19,0)") + SMOOTHING
    whole = F.greatest(F.col(all_uses) + SMOOTHING * F.col("terms"), F.lit(1)).cast("decimal(19,0)")
    return F.call_function("div", part * SCALE, whole) + 1


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, digest_bits: int = 64) -> DataFrame:
    """Distances between the sources of a language, and the terms that mark each source.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty. With ``part``
    "pair", ``value`` is the summed difference of the shares of all terms between ``source``
    and the source ``item``. With "term", it is how far the share of the term ``item``
    exceeds that in the language. ``rank`` starts from the largest value, ties by ``item``.
    ``digest_bits`` is smaller only to try out terms that share a digest.
    """
    counted = stored(_term_counts(docs, digest_bits), "term_counts")
    sums = [F.sum("uses").alias("uses"), F.sum("documents").alias("documents")]
    by_digest = stored(counted.where("digest is not null").groupBy("lang", "source", "digest").agg(*sums), "digest_counts")
    frequent = by_digest.groupBy("lang", "digest").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    spelled = stored(counted.join(frequent, ["lang", "digest"], "left_semi").groupBy("lang", "digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")), "spelled_terms")
    shared = spelled.where("term <> last").select("lang", "digest")
    counts = by_digest.withColumn("spelling", F.lit(""))
    if not shared.isEmpty():
        apart = counted.join(shared, ["lang", "digest"], "left_semi").groupBy("lang", "source", "digest", F.col("term").alias("spelling")).agg(*sums)
        counts = counts.join(shared, ["lang", "digest"], "left_anti").unionByName(apart)

    kept = counts.groupBy(_TERM).agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents).drop("documents")
    cells = stored(counts.drop("documents").join(kept, _TERM), "kept_terms")
    langs = cells.select(*_TERM, "lang_uses").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("all_lang_uses"))
    sources = counted.where("digest is null").select("lang", "source").distinct()
    sources = (sources.join(cells.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses")), ["lang", "source"], "left")
               .join(langs, "lang", "left").join(sources.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
               .na.fill(0, ["all_uses", "terms", "all_lang_uses"]))
    sources = stored(sources.withColumn("blocks", F.expr(f"1 + terms * sources div {COMPARED_TOGETHER}")), "compared_sources")
    cells = cells.join(sources, ["lang", "source"]).withColumn("share", _share("uses", "all_uses"))

    lacking = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
                             F.lit(None).cast("long").alias("digest"), F.lit("").alias("spelling"), _share(F.lit(0), "all_uses").alias("share"))
    blocks = cells.select("lang", F.pmod("digest", "blocks").alias("block"), "source", "digest", "spelling", "share").union(lacking)
    pairs = blocks.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.union(pairs.select("lang", "item", "source", "value"))

    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    marking = (cells.withColumn("value", F.col("share") - _share("lang_uses", "all_lang_uses")).where("value > 0")
               .withColumn("place", F.rank().over(largest)).where(F.col("place") <= TOP_TERMS))
    marking = marking.join(spelled, ["lang", "digest"]).select(
        "lang", "source", F.when(F.col("spelling") == "", F.col("term")).otherwise(F.col("spelling")).alias("item"), "value")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(largest.orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").union(ranked(marking, "term").where(F.col("rank") <= TOP_TERMS))
