"""What each quality filter removes, in any order of the filters, kept up to date as files land.

A filter that runs after others looks useless if they have removed its texts already. The
audit therefore counts, for each part of the corpus, how many documents fail which set of
filters; any order can be worked out from these counts.

All filters but one judge a text alone. The last removes documents that repeat the text of
a document with a smaller id, and a smaller id may land later. Files are read as a stream,
and a table keyed by text holds the document with the smallest id so far. Every document is
first counted as a repeat; the first of each text is then moved to those that are none, and
moved back when a smaller id arrives. The counters only ever add such changes up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.session import fresh_work_dir

#: Letters of the filters; the last is that for repeated texts.
FILTERS = "ABCDE"
REPEATED = "E"
#: Micro-batches that a run over new files takes. Each reads all labels and known texts once.
MICRO_BATCHES = 4

_CAPITALS = bytes(range(65, 91))
_GROUP = ["part", "fails", "good", "toxic"]
_FIRST = "struct<doc_id: long, part: string, good: boolean, toxic: boolean>"


def failed_filters(text: str) -> str:
    """Letters of the filters that a text fails, without that for repeated texts.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    data = text.encode("utf-8")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text),
              "D": len(data) > len(data.translate(None, b"#$%&*|"))}
    return "".join(letter for letter, fails in failed.items() if fails)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or "" for text in batch["text"]]
        yield pa.record_batch({"doc_id": batch["doc_id"], "part": batch["lang"].fill_null(""),
                               "text_key": [sha256(text.encode("utf-8")).digest() for text in texts],
                               "fails": [failed_filters(text) for text in texts]})


def _moved(firsts: DataFrame, column: str, number: int) -> DataFrame:
    """Changes that take ``number`` documents out of the repeats, for each in ``column``."""
    first = firsts.where(F.col(column).isNotNull()).select(f"{column}.*", "fails")
    moves = F.explode(F.array(F.struct(F.col("fails"), F.lit(number).alias("change")),
                              F.struct(F.concat("fails", F.lit(REPEATED)).alias("fails"), F.lit(-number).alias("change"))))
    return first.select("part", "good", "toxic", moves.alias("move")).select("part", "move.fails", "good", "toxic", "move.change")


def failure_counts(spark: SparkSession, path: str, labels: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``documents`` for each ``part``, set of failed filters (``fails``) and pair of labels.

    ``path`` is a folder or pattern of Parquet files with ``doc_id``, ``text`` and ``lang``,
    the part; NULL counts as empty. ``labels`` has ``doc_id``, ``quality`` and ``toxic``;
    documents without are neither ``good`` nor ``toxic``. A later run with the same
    ``work_dir`` reads only the files that have landed since. Of documents with equal texts
    and ids, one counts as the first; documents without an id come last.
    """
    work_dir = work_dir or fresh_work_dir(spark, "filter_audit")
    given = spark.read.parquet(path)
    files = max(1, -(-len(given.inputFiles()) // MICRO_BATCHES))
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema + ", batch long").parquet(f"{work_dir}/{name}")

    def add(batch: DataFrame, number: int) -> None:
        """Writes only folders of this micro-batch, which a repeated try replaces."""
        def written(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch={number}")
            return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}/batch={number}")

        unlabelled = F.lit(False)
        rows = written(batch.join(labels, "doc_id", "left").groupBy(
            "text_key", "part", "fails", F.coalesce("good", unlabelled).alias("good"), F.coalesce("toxic", unlabelled).alias("toxic")
        ).agg(F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("doc_id"), F.count("*").alias("change")), "texts")
        known = rows.select("text_key", "fails", F.lit(None).cast(_FIRST).alias("before"), F.struct("doc_id", "part", "good", "toxic").alias("first"))
        if number:
            earlier = table("firsts", f"text_key binary, fails string, before {_FIRST}, first {_FIRST}").where(F.col("batch") < number)
            known = known.union(earlier.select("text_key", "fails", "first", F.lit(None).cast(_FIRST)))
        firsts = written(known.groupBy("text_key", "fails").agg(F.min("before").alias("before"), F.min("first").alias("first"))
                         .where("first is not null and (before is null or first < before)"), "firsts")
        repeats = rows.select("part", F.concat("fails", F.lit(REPEATED)).alias("fails"), "good", "toxic", "change")
        changes = repeats.union(_moved(firsts, "first", 1)).union(_moved(firsts, "before", -1))
        written(changes.groupBy(_GROUP).agg(F.sum("change").alias("change")), "changes")

    docs = spark.readStream.schema(given.schema).option("maxFilesPerTrigger", files).parquet(path)
    judged = docs.select("doc_id", "text", "lang").mapInArrow(_judged, "doc_id long, part string, text_key binary, fails string")
    (judged.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{work_dir}/stream")
     .foreachBatch(add).start().awaitTermination())
    counted = table("changes", "part string, fails string, good boolean, toxic boolean, change long")
    return counted.groupBy(_GROUP).agg(F.sum("change").alias("documents"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What each filter does in every order of the filters, for each part of the corpus.

    Takes the rows of :func:`failure_counts`. At each ``step`` of a ``filter_order``,
    ``kept`` documents are left, ``removed`` went here, ``redundant`` ones fail the filter
    but went before, and ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are among the removed. ``shapley`` sums what the filter removes over all
    orders, which is its fair share of all removals.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substr(filter_order, step, 1)"))
             .withColumn("fails_here", F.expr("contains(fails, filter)"))
             .withColumn("left_before", F.expr("translate(fails, left(filter_order, step - 1), '') = fails")))
    removed = F.col("fails_here") & F.col("left_before")

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    found = steps.groupBy("part", "filter_order", "step", "filter").agg(
        documents(~F.col("fails_here") & F.col("left_before")).alias("kept"), documents(removed).alias("removed"),
        documents(F.col("fails_here") & ~F.col("left_before")).alias("redundant"),
        documents(F.col("fails") == F.col("filter")).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"), documents(removed & F.col("toxic")).alias("toxic_lost"))
    shares = found.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return found.join(shares, ["part", "filter"]).drop("filter")
