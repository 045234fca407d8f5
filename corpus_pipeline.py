"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage works on everything the one before has kept and returns the columns of
``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``); the last one adds
the token ids. Stages are written as tables in the cluster's shared folder, so a failure
repeats one stage at most. ``doc_id`` may be missing or repeated: stages that choose among
documents tell their rows apart by a key of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from cuadra.llm.queries import MULTILINGUAL_RANKS
from cuadra.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages of ``lang``; texts without a letter and others go.

    If no document has a ``lang``, there is nothing to tell languages by, and all stay.
    """
    model = language_id.fit(docs)
    if not model.langs:
        return docs
    judged = docs.select(F.struct("*").alias("document"), language_id.predictor(spark, model)(F.col("text")).alias("language"))
    return judged.where("not language.rejected").select("document.*")


def fresh_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; a document with nothing left goes."""
    kept = line_dedup.drop_repeated_lines(docs).where("not emptied")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a ``document``, written with a ``number`` of its own."""
    return stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("number")), "numbered")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, if any has one."""
    rows = _numbered(docs)
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "number")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "document.text"), shingle_words=4, radius=4)
    firsts = groups.where("doc_id.number = component_id.number").select("doc_id.number")
    return rows.join(firsts, "number", "left_semi").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    rows = _numbered(docs)
    found = decontamination.contaminated_passages(rows.select(F.col("number").alias("doc_id"), "document.text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("document.*")


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their ``token_ids`` and ``n_tokens``; ``text`` is what the ids decode to."""
    bpe = byte_bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    done = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), bpe.round_trip(F.col("text")).alias("tokens"))
    kept = [F.col("tokens.decoded").cast("string").alias(c) if c == "text" else F.col("document").getField(c).alias(c)
            for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return done.select(*kept, F.col("tokens.ids").alias("token_ids"), (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
