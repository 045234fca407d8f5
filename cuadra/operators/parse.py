"""From landed feed lines to flat payment rows.

Lines delivered twice share a ``row_id`` and are identical copies, so they flatten to
identical rows. Parsing and flattening are per-line steps with no shuffle; the copies are
removed afterwards with a ``distinct`` over the flat rows, whose raw text is dropped (or
kept only where a row can end in quarantine). The one shuffle of the feed therefore
moves narrow rows, not whole documents; only the few copied lines are parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.functions import json_doc
from cuadra.functions.money import money_cast, posting_amount
from cuadra.functions.text import is_all_digits
from cuadra.functions.times import cut_offset, local_timestamp

FLAT_COLUMNS = ["row_id", "txn_id", "payer_id", "payer_id_is_json_null", "amount_text", "amount_is_absent",
                "created_text", "description", "metadata", "operation_type", "status", "status_detail",
                "external_reference", "sub_unit"]


def lines(feed: DataFrame) -> DataFrame:
    """The columns of the feed that parsing reads, spread over the cluster.

    A feed stored in many files is read in parallel as it is. A feed that reads as fewer
    partitions than the session's parallelism (a single small file is one task) is
    spread round-robin first, so that parsing uses every core even when one line was
    delivered very many times.
    """
    out = feed.select("row_id", "fetched_at", "raw")
    try:
        parallelism = feed.sparkSession.sparkContext.defaultParallelism
        partitions = out.rdd.getNumPartitions()
    except NotImplementedError:
        # Sessions without the RDD API (Spark Connect) read the feed as it is stored.
        return out
    if partitions < parallelism:
        out = out.repartition(parallelism)
    return out


def evaluate_once(df: DataFrame, keep: list[str], exprs: dict[str, F.Column]) -> DataFrame:
    """Add ``exprs`` as columns computed once per row.

    The optimizer pushes later filters below a projection by substituting its
    expressions, which would re-run the JSON parse inside every predicate. Columns made
    by a generator (a one-element ``inline``) are not substituted, so the parse runs
    once per line and later rules read plain columns.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def with_documents(lines: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed variant) and ``parse_status`` to each line."""
    keep = [c for c in lines.columns]
    docs = evaluate_once(lines, keep, {"doc": json_doc.parse_document(F.col("raw"))})
    return docs.withColumn("parse_status", json_doc.parse_status(F.col("raw"), F.col("doc")))


def has_id(doc, status) -> F.Column:
    id_leaf = json_doc.leaf(doc, "$.id")
    id_text = json_doc.leaf_text(id_leaf)
    return F.coalesce((status == "ok") & id_text.isNotNull() & (id_text != ""), F.lit(False))


def checked_lines(feed: DataFrame) -> DataFrame:
    """Each distinct feed line with why it is, or is not, a usable payment document.

    ``raw`` is kept only for lines that are not.
    """
    docs = with_documents(lines(feed))
    return docs.select("row_id", "fetched_at", "parse_status",
                       has_id(F.col("doc"), F.col("parse_status")).alias("has_id"),
                       F.when(F.col("parse_status") != "ok", F.col("raw")).alias("raw")).distinct()


def raw_payment_parse(feed: DataFrame) -> DataFrame:
    return checked_lines(feed).drop("raw")


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Project the eleven payment paths of each parsed line into flat text columns.

    Keeps ``parse_status``, ``fetched_at`` and ``raw`` so that later steps can quarantine
    a row with its original line. Absent and JSON-null values both become NULL; the two
    flags record the difference where a rule needs it. Each path is read once into a
    leaf column, and the JSON type of the leaves whose rules need it is computed once.
    """
    doc = F.col("doc")
    leaf_cols = {col: json_doc.leaf(doc, path).alias(f"_{col}") for _, path, col in json_doc.PAYMENT_PATHS}
    kinds = {"_kind_created": "date_created", "_kind_meta": "metadata_value", "_kind_ext": "external_reference"}
    with_leaves = docs.select(*docs.columns, json_doc.has_long_numbers(F.col("raw")).alias("_long"), *leaf_cols.values())
    with_leaves = with_leaves.select(*with_leaves.columns, *[
        F.schema_of_variant(F.col(f"_{col}")).alias(name) for name, col in kinds.items()])
    with_leaves = with_leaves.select(*[c for c in with_leaves.columns if c not in kinds], *[
        json_doc.kind_of_schema(F.col(name)).alias(name) for name in kinds])
    # One marked copy of the document serves all paths, where any path needs it.
    marked = F.when(F.col("_long") | (F.col("_kind_meta") != "string"), json_doc.mark_numbers(F.col("raw")))
    with_leaves = evaluate_once(with_leaves, with_leaves.columns, {"_marked": marked})

    def lf(col):
        return F.col(f"_{col}")

    text = {col: json_doc.exact_text(F.col("_marked"), F.col("_long"), lf(col), path) for _, path, col in json_doc.PAYMENT_PATHS}
    keep = [c for c in docs.columns if c not in ("doc", "parse_status")]
    return evaluate_once(with_leaves, keep, {
        "parse_status": F.col("parse_status"),
        "txn_id": text["txn_id"],
        "payer_id": text["payer_id"],
        "payer_id_is_json_null": F.coalesce(lf("payer_id").isNotNull() & F.is_variant_null(lf("payer_id")),
                                            F.lit(False)),
        "amount_text": text["amount_text"],
        "amount_is_absent": lf("amount_text").isNull(),
        "created_text": F.when(F.col("_kind_created") == "string", cut_offset(text["date_created"])),
        "description": text["description"],
        "metadata": json_doc.metadata_text(F.col("_marked"), lf("metadata_value"), F.col("_kind_meta")),
        "operation_type": text["operation_type"],
        "status": text["status"],
        "status_detail": text["status_detail"],
        "external_reference": text["external_reference"],
        "external_reference_is_string": F.coalesce(F.col("_kind_ext") == "string", F.lit(False)),
        "sub_unit": text["sub_unit"],
        "has_id": F.coalesce((F.col("parse_status") == "ok") & text["txn_id"].isNotNull() & (text["txn_id"] != ""),
                             F.lit(False)),
    })


def feed_payments(feed: DataFrame) -> DataFrame:
    """Every feed line, flattened, once per delivered copy; non-documents keep NULL fields."""
    return flatten_documents(with_documents(lines(feed)))


def parsed_payments(feed: DataFrame) -> DataFrame:
    """The distinct feed lines that are usable payment documents, flattened."""
    return feed_payments(feed).where(F.col("parse_status") == "ok").drop("raw").distinct()


def flatten_payments(feed: DataFrame) -> DataFrame:
    return parsed_payments(feed).select(*FLAT_COLUMNS)


def json_path_text(feed: DataFrame) -> DataFrame:
    """One row per parsed line and payment path, telling absent, null and value apart.

    Copies of a line are removed while it is still one narrow row: the values and a letter
    per path for their kinds. A row per path would take several times the memory.
    """
    docs = with_documents(lines(feed)).where(F.col("parse_status") == "ok")
    docs = docs.withColumn("_long", json_doc.has_long_numbers(F.col("raw")))
    docs = evaluate_once(docs, docs.columns, {"_marked": F.when(F.col("_long"), json_doc.mark_numbers(F.col("raw")))})
    letters, values = [], []
    for _, path, col in json_doc.PAYMENT_PATHS:
        v = json_doc.leaf(F.col("doc"), path)
        kind = json_doc.leaf_kind(v)
        letters.append(F.when(v.isNull(), " ").otherwise(F.coalesce(F.substring(kind, 1, 1), F.lit("-"))))
        values.append(F.when(kind.isin("object", "array"), json_doc.leaf_json(v))
                      .otherwise(json_doc.exact_text(F.col("_marked"), F.col("_long"), v, path)).alias(col))
    found = docs.select("row_id", F.concat(*letters).alias("letters"), *values).distinct()
    entries = []
    for i, (name, _, col) in enumerate(json_doc.PAYMENT_PATHS):
        letter = F.substring("letters", i + 1, 1)
        state = F.when(letter == " ", "absent").when(letter == "-", "null").otherwise("value")
        kind = F.coalesce(*(F.when(letter == k[0], k) for k in ("string", "number", "boolean", "object", "array")))
        entries.append(F.struct(F.lit(name).alias("path"), state.alias("state"), kind.alias("kind"), F.col(col).alias("value")))
    return found.select("row_id", F.inline(F.array(*entries)))


def metadata_texts(feed: DataFrame) -> DataFrame:
    return parsed_payments(feed).select("row_id", "metadata")


def local_timestamps(feed: DataFrame) -> DataFrame:
    return parsed_payments(feed).select("row_id", "created_text",
                                        local_timestamp(F.col("created_text")).alias("created_at"))


def money_values(feed: DataFrame) -> DataFrame:
    amount = money_cast(F.col("amount_text"))
    return parsed_payments(feed).select("row_id", amount.alias("amount"), posting_amount(amount).alias("posting_amount"))


def external_reference_digits(feed: DataFrame) -> DataFrame:
    return (parsed_payments(feed).where("external_reference_is_string")
            .select("row_id", "external_reference",
                    F.coalesce(is_all_digits(F.col("external_reference")), F.lit(False)).alias("all_digits")))
