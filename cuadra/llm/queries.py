"""The corpus operators applied to whole tables, as functions of (spark, root).

``root`` is a folder with ``documents.parquet``, ``benchmark.parquet`` and
``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import (byte_bpe, decontamination, filter_audit, language_id, line_dedup, ngram_lm, piecewise_hash, sharding,
                        simhash, source_divergence, toxicity, vector_search)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document's token ids and of the bytes they decode to.

    Shows that a corpus can be stored as ids alone. A NULL text counts as empty.
    """
    bpe = byte_bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    done = _table(spark, root, "documents").select("doc_id", bpe.round_trip(F.coalesce("text", F.lit(""))).alias("t"))
    return done.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """How alike each document's fingerprint is to its half-replaced form and to its neighbour.

    Tells how well a threshold on likeness separates edited copies from unrelated texts.
    """
    return piecewise_hash.compare_with_next(_table(spark, root, "documents"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts together, with each row's slot.

    The law ``bytes`` doesn't say where a row would go with one more shard, so
    ``grown_shard`` is NULL.
    """
    rows = sharding.shard_by_bytes(_table(spark, root, "documents"), F.col("text"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a row is kept from learning: one part of ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, root, "documents").withColumn("held_out", _held_out(4, 2))
    predict = language_id.predictor(spark, language_id.fit(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", predict(F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over four-word shingles."""
    rows = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, radius=4)
    return rows.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with where and how closely they match."""
    return decontamination.contaminated_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5, 0))
    score = toxicity.scorer(spark, toxicity.learn(docs, _table(spark, root, "labels").where(~_held_out(5, 0))))
    scored = docs.select("doc_id", "held_out", score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (~_held_out(5, 1)).alias("learned"))
    return ngram_lm.score_texts(docs).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes from each language, in every order of the filters."""
    # The pattern also finds a table that is a single file, which a stream can't read by its name.
    counts = filter_audit.failure_counts(spark, f"{root}/documents.parquet*", _table(spark, root, "labels"))
    return filter_audit.filter_orders(counts)


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in vocabulary, and the terms that mark each."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))


def closest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for each fiftieth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
