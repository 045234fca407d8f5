"""Backlog and data-quality measures around reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.functions.times import wall_clock

QUANTILES = (0.5, 0.9, 0.99)


def repeated_staged_txn(staging: DataFrame) -> DataFrame:
    """Payment ids staged more than once, with their batch range and whether amounts differ."""
    return (staging.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("batch_id").alias("first_batch_id"),
                 F.max("batch_id").alias("last_batch_id"),
                 (F.count_distinct("amount") > 1).alias("amounts_differ"))
            .where(F.col("n_rows") >= 2))


def _key_quality(name: str, keys: DataFrame, padded: bool) -> DataFrame:
    per_key = keys.groupBy("k").agg(F.count(F.lit(1)).alias("c"))
    present = F.col("k").isNotNull()
    pad = (F.count(F.when(present & F.col("k").rlike(r"^\s|\s$"), 1)) if padded
           else F.lit(0).cast("long"))
    return per_key.agg(
        F.lit(name).alias("ledger"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(~present, F.col("c"))), F.lit(0)).cast("long").alias("n_null"),
        F.count(F.when(present, 1)).alias("n_distinct"),
        F.count(F.when(present & (F.col("c") >= 2), 1)).alias("n_repeated"),
        pad.alias("n_padded"))


def ledger_key_quality(primary_ledger: DataFrame, secondary_ledger: DataFrame) -> DataFrame:
    """Null, repeated and padded payment ids in each ledger."""
    primary = _key_quality("primary", primary_ledger.select(F.col("txn_id").alias("k")), True)
    secondary = _key_quality("secondary", secondary_ledger.select(F.col("payment_ref").cast("string").alias("k")),
                             False)
    return primary.unionByName(secondary)


def unmatched_by_day(report: DataFrame) -> DataFrame:
    """Report rows per creation day: count, distinct ids and exact total amount."""
    return (report.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("txn_id").alias("n_txn"),
                 F.sum(F.col("amount").cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_amount")))


def approx_distinct_txn(unmatched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct unmatched payment ids (about 1% error)."""
    return unmatched.agg(F.approx_count_distinct("txn_id", rsd).cast("double").alias("estimate"))


def approx_amount_quantiles(unmatched: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates of amount quantiles (rank error 1/accuracy)."""
    est = unmatched.where(F.col("amount").isNotNull()).agg(
        F.percentile_approx("amount", list(quantiles), accuracy).alias("a"), F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (est.where(F.col("n") > 0)
            .select(F.posexplode("a").alias("i", "amount"))
            .select(F.element_at(qs, F.col("i") + 1).alias("q"), F.col("amount").cast("decimal(10,2)").alias("amount")))


# Reference SQL (DuckDB, input tables as views of the same names) -------------------------

REPEATED_STAGED_TXN_SQL = """
SELECT txn_id, count(*) AS n_rows, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(DISTINCT amount) > 1 AS amounts_differ
FROM staging WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) >= 2"""

LEDGER_KEY_QUALITY_SQL = """
WITH keys AS (
    SELECT 'primary' AS ledger, txn_id AS k FROM primary_ledger
    UNION ALL SELECT 'secondary', CAST(payment_ref AS VARCHAR) FROM secondary_ledger),
per_key AS (SELECT ledger, k, count(*) AS c FROM keys GROUP BY ledger, k)
SELECT ledger, sum(c) AS n_rows, coalesce(sum(c) FILTER (WHERE k IS NULL), 0) AS n_null,
       count(*) FILTER (WHERE k IS NOT NULL) AS n_distinct,
       count(*) FILTER (WHERE k IS NOT NULL AND c >= 2) AS n_repeated,
       count(*) FILTER (WHERE k IS NOT NULL AND regexp_matches(k, '^\\s|\\s$')) AS n_padded
FROM per_key GROUP BY ledger"""


def _report_sql(tail: str) -> str:
    from cuadra.operators.reconcile import UNMATCHED_PAYMENTS_CTES

    return UNMATCHED_PAYMENTS_CTES + tail


UNMATCHED_BY_DAY_SQL = _report_sql("""
SELECT CAST(created_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT txn_id) AS n_txn,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM report GROUP BY CAST(created_at AS DATE)""")


# Backlog views of the unmatched payments ---------------------------------------------------

AGE_BUCKETS = ((0, 1, "0-1 days"), (2, 7, "2-7 days"), (8, 30, "8-30 days"), (31, None, "over 30 days"))


def _age_bucket(age_days: F.Column) -> F.Column:
    expr = None
    for low, high, label in AGE_BUCKETS:
        cond = age_days >= low if high is None else age_days.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def unmatched_aging(unmatched: DataFrame, as_of) -> DataFrame:
    """Unmatched payments per age bucket: whole days from creation to ``as_of``."""
    age = F.datediff(wall_clock(as_of).cast("date"), F.to_date("created_at"))
    return (unmatched.withColumn("age_bucket", _age_bucket(age))
            .groupBy("age_bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("txn_id").alias("n_txn"),
                 F.sum(F.col("amount").cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_amount"),
                 F.min("created_at").alias("oldest")))


def payer_backlog(unmatched: DataFrame) -> DataFrame:
    """Unmatched rows and amount per payer id, with each payer's share of the amount.

    A partial aggregation per payer collapses a payer holding a large share of the rows
    before the shuffle. The grand total is one value, computed first and applied as a
    literal.
    """
    amount = F.col("amount").cast("decimal(20,2)")
    total = unmatched.agg(F.sum(amount).alias("t")).first()["t"]
    per_payer = (unmatched.groupBy("payer_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(amount).cast("decimal(20,2)").alias("total_amount"),
                      F.max("created_at").alias("newest")))
    share = (F.col("total_amount").cast("double") / F.lit(float(total))) if total else F.lit(None)
    return per_payer.withColumn("amount_share", share.cast("double"))


def quarantine_summary(judged: DataFrame) -> DataFrame:
    """Quarantined feed rows per reason, with the fetch-time range they cover."""
    return (judged.where(F.col("disposition") == "quarantined")
            .groupBy(F.col("reason").alias("reject_reason"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))


def _unmatched_sql(tail: str) -> str:
    from cuadra.operators.reconcile import UNMATCHED_PAYMENTS_CTES

    return UNMATCHED_PAYMENTS_CTES + tail


PAYER_BACKLOG_SQL = _unmatched_sql("""
, per_payer AS (
    SELECT payer_id, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
           max(created_at) AS newest
    FROM unmatched GROUP BY payer_id)
SELECT payer_id, n_rows, total_amount, newest,
       CASE WHEN sum(total_amount) OVER () <> 0
            THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER () AS DOUBLE) END AS amount_share
FROM per_payer""")
