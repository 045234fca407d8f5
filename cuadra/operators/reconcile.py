"""Reconciliation: which pending payments does neither ledger hold?

Matching is an existence test on the payment id alone (amounts and dates are never
compared), written as anti and semi joins so that NULL or repeated ledger ids cannot
remove or multiply rows. A NULL payment id never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cuadra.functions.text import tax_id_by_pattern
from cuadra.session import checkpoint_root

#: Pending payment ids, of some 11 characters each, that are sent to every part of a ledger.
BROADCAST_IDS = 500_000
STAGING_KEY = ["batch_id", "row_id"]
PROJECTION = ["batch_id", "row_id", "txn_id", "tax_id", "amount", "created_at"]

# Report rules compare case-insensitively, with NULL read as the empty string.
REPORT_EXCLUDED_PHRASE = "venta presencial"
REPORT_EXCLUDED_TYPES = ("pos_payment", "money_transfer")


def pending_payments(staging: DataFrame, marks: DataFrame) -> DataFrame:
    """Staged rows that no reconciliation run has marked yet."""
    return staging.join(marks.select(*STAGING_KEY), STAGING_KEY, "left_anti")


def staging_with_flags(staging: DataFrame, marks: DataFrame) -> DataFrame:
    """Each staged row with its processed and reported flags and its latest run."""
    flags = (marks.groupBy(*STAGING_KEY)
             .agg(F.bool_or("reported").alias("reported"), F.max("run_id").alias("last_run_id")))
    return (staging.select(*STAGING_KEY, "txn_id").join(flags, STAGING_KEY, "left")
            .select(*STAGING_KEY, "txn_id", F.col("last_run_id").isNotNull().alias("processed"),
                    F.coalesce("reported", F.lit(False)).alias("reported"), "last_run_id"))


def asked_ids(ids: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct ``ids.id`` that ``rows`` ask for as ``txn_id``.

    Few payments are pending at a time, while ledgers keep growing. The pending ids are
    counted first; up to ``BROADCAST_IDS`` of them go to the ledger, which then isn't moved.
    """
    checkpoint_root(rows.sparkSession)
    asked = rows.select(F.col("txn_id").alias("id")).where("id is not null").distinct().checkpoint()
    few = asked.count() <= BROADCAST_IDS
    return ids.select("id").join(F.broadcast(asked) if few else asked, "id", "left_semi").distinct()


def _flag(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: the row's txn_id is among ``ids.id``.

    The ids are reduced to distinct values first, so the left join cannot duplicate rows.
    """
    distinct_ids = asked_ids(ids, rows).select(F.col("id").alias("_id")).withColumn(name, F.lit(True))
    return (rows.join(distinct_ids, rows.txn_id == F.col("_id"), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))).drop("_id"))


def ledger_match_flags(pending: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """For each pending row: is it in the primary ledger, the secondary ledger, or both?"""
    rows = pending.select(*STAGING_KEY, "txn_id")
    return _flag(_flag(rows, primary, "in_primary"), secondary, "in_secondary")


def unmatched_payments(pending: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Pending rows whose txn_id is in neither ledger; repeated txn_ids all survive."""
    booked = asked_ids(primary.select("id").union(secondary.select("id")), pending)
    return pending.join(booked, pending.txn_id == booked.id, "left_anti")


def reportable_payments(pending: DataFrame) -> DataFrame:
    """Pending rows that belong in the unmatched-payments report."""
    def low(c):
        return F.lower(F.coalesce(F.col(c), F.lit("")))
    return pending.where(~low("description").contains(REPORT_EXCLUDED_PHRASE)
                         & (low("status") == "approved")
                         & (low("metadata") != "{}")
                         & ~low("operation_type").isin(*REPORT_EXCLUDED_TYPES))


def unmatched_projection(unmatched: DataFrame, tax_id_from: str = "metadata") -> DataFrame:
    """The report columns; the tax id comes from metadata (report) or the payer id (posting)."""
    if tax_id_from == "metadata":
        tax_id = tax_id_by_pattern(F.col("metadata"))
    elif tax_id_from == "payer_id":
        tax_id = F.col("payer_id")
    else:
        raise ValueError("tax_id_from must be 'metadata' or 'payer_id'")
    return unmatched.select("batch_id", "row_id", "txn_id", tax_id.alias("tax_id"), "amount", "created_at")


def distinct_unmatched(projected: DataFrame) -> DataFrame:
    """Drop identical report rows; the row key is a column, so repeated txn_ids stay."""
    return projected.distinct()


def report_rows(pending: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """The report's unmatched list: reportable, in neither ledger, projected, distinct."""
    return distinct_unmatched(unmatched_projection(
        unmatched_payments(reportable_payments(pending), primary, secondary), "metadata"))


def unmatched_count(rows: DataFrame) -> DataFrame:
    """One row: how many report rows there are, and whether a digest is due."""
    return rows.agg(F.count(F.lit(1)).alias("n")).withColumn("has_rows", F.col("n") > 0)


def newest_first(rows: DataFrame) -> DataFrame:
    """The rows with ``pos``: 1 for the newest, ties broken by batch then row, descending."""
    return numbered(rows, F.col("created_at").desc(), F.col("batch_id").desc(), F.col("row_id").desc())


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with ``pos``, their place (from 1) in the given order.

    The sort is distributed (range partitioning) and its result is checkpointed, so the
    partitions and the order inside them are fixed. A row's position is its offset in its
    partition plus the rows of all earlier partitions; only the per-partition counts (one
    row per partition, as in ``zipWithIndex``) reach the driver.
    """
    from cuadra.session import checkpoint_root

    spark = rows.sparkSession
    checkpoint_root(spark)
    indexed = (rows.orderBy(*order).checkpoint(eager=True)
               .withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}))
    counts = sorted((r["_part"], r["_n"], r["_first"]) for r in indexed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")).collect())
    offsets, before = [], 0
    for part, n, first in counts:
        offsets.append((part, first, before))
        before += n
    table = spark.createDataFrame(offsets, "_part int, _first long, _before long")
    # One row per partition of the sorted data: a bounded broadcast.
    return (indexed.join(F.broadcast(table), "_part")
            .withColumn("pos", F.col("_before") + (F.col("_mono") - F.col("_first")) + 1)
            .drop("_part", "_mono", "_first", "_before"))


# Reference SQL (DuckDB, input tables as views of the same names) -------------------------

LEDGER_IDS_SQL = """
primary_ids AS (
    SELECT txn_id AS id FROM primary_ledger WHERE txn_id IS NOT NULL
    UNION ALL SELECT txn_id FROM postings WHERE txn_id IS NOT NULL),
secondary_ids AS (
    SELECT CAST(payment_ref AS VARCHAR) AS id FROM secondary_ledger WHERE payment_ref IS NOT NULL)"""

PENDING_PAYMENTS_SQL = """
SELECT s.* FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.batch_id = s.batch_id AND m.row_id = s.row_id)"""

STAGING_WITH_FLAGS_SQL = """
SELECT s.batch_id, s.row_id, s.txn_id, m.batch_id IS NOT NULL AS processed,
       coalesce(m.reported, false) AS reported, m.last_run_id
FROM staging s
LEFT JOIN (SELECT batch_id, row_id, bool_or(reported) AS reported, max(run_id) AS last_run_id
           FROM marks GROUP BY batch_id, row_id) m
  ON m.batch_id = s.batch_id AND m.row_id = s.row_id"""

UNMATCHED_PAYMENTS_CTES = f"""
WITH {LEDGER_IDS_SQL.strip()},
pending AS ({PENDING_PAYMENTS_SQL}),
unmatched AS (
    SELECT p.* FROM pending p
    WHERE NOT EXISTS (SELECT 1 FROM primary_ids i WHERE i.id = p.txn_id)
      AND NOT EXISTS (SELECT 1 FROM secondary_ids i WHERE i.id = p.txn_id)),
reportable AS (
    SELECT * FROM pending
    WHERE NOT contains(lower(coalesce(description, '')), 'venta presencial')
      AND lower(coalesce(status, '')) = 'approved'
      AND lower(coalesce(metadata, '')) <> '{{}}'
      AND lower(coalesce(operation_type, '')) NOT IN ('pos_payment', 'money_transfer')),
report AS (
    SELECT DISTINCT r.batch_id, r.row_id, r.txn_id,
           nullif(regexp_extract(r.metadata, '"cuit_rp":\\s*"*(\\d+)', 1), '') AS tax_id, r.amount, r.created_at
    FROM reportable r
    WHERE NOT EXISTS (SELECT 1 FROM primary_ids i WHERE i.id = r.txn_id)
      AND NOT EXISTS (SELECT 1 FROM secondary_ids i WHERE i.id = r.txn_id))"""

LEDGER_MATCH_FLAGS_SQL = f"""
WITH {LEDGER_IDS_SQL.strip()}, pending AS ({PENDING_PAYMENTS_SQL})
SELECT p.batch_id, p.row_id, p.txn_id,
       EXISTS (SELECT 1 FROM primary_ids i WHERE i.id = p.txn_id) AS in_primary,
       EXISTS (SELECT 1 FROM secondary_ids i WHERE i.id = p.txn_id) AS in_secondary
FROM pending p"""

UNMATCHED_PAYMENTS_SQL = UNMATCHED_PAYMENTS_CTES + "\nSELECT * FROM unmatched"

REPORTABLE_PAYMENTS_SQL = UNMATCHED_PAYMENTS_CTES + "\nSELECT * FROM reportable"

UNMATCHED_PROJECTION_SQL = UNMATCHED_PAYMENTS_CTES + """
SELECT batch_id, row_id, txn_id, nullif(regexp_extract(metadata, '"cuit_rp":\\s*"*(\\d+)', 1), '') AS tax_id,
       amount, created_at
FROM unmatched"""

DISTINCT_UNMATCHED_SQL = UNMATCHED_PAYMENTS_CTES + "\nSELECT * FROM report"

UNMATCHED_COUNT_SQL = UNMATCHED_PAYMENTS_CTES + "\nSELECT count(*) AS n, count(*) > 0 AS has_rows FROM report"

NEWEST_FIRST_SQL = UNMATCHED_PAYMENTS_CTES + """
SELECT *, row_number() OVER (ORDER BY created_at DESC, batch_id DESC, row_id DESC) AS pos FROM report"""
