"""Forced posting: which unmatched rows may be sent to the primary ledger?

A row is refused when its payer has no account, or when its payment id is already in the
primary ledger (postings of earlier runs included). Among the remaining rows of one id,
only the newest posts. That choice is an aggregation, not a window: the newest row of
each id is found with a partial (map-side) ``max`` and joined back by its unique row key,
so an id repeated on very many rows is pre-aggregated instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.functions.money import posting_amount
from cuadra.operators.reconcile import STAGING_KEY, _flag
from cuadra.sources.tables import account_ids

OUTCOMES = ("post", "already_posted", "no_account")


def posting_account_check(unmatched: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_ok``: the payer id equals an account id exactly (NULL is false)."""
    ids = account_ids(accounts).select(F.col("id").alias("_acc")).withColumn("account_ok", F.lit(True))
    return (unmatched.join(ids, unmatched.payer_id == F.col("_acc"), "left")
            .withColumn("account_ok", F.coalesce(F.col("account_ok"), F.lit(False))).drop("_acc"))


def posting_duplicate_check(pending: DataFrame, primary: DataFrame) -> DataFrame:
    """Add ``already_posted``: the txn_id is in the primary ledger or an earlier posting."""
    return _flag(pending, primary, "already_posted")


def first_posting_wins(checked: DataFrame) -> DataFrame:
    """Add ``outcome`` to rows that carry ``account_ok``.

    'no_account' for rows without an account; among the others of each txn_id the newest
    (created_at, batch_id, row_id) gets 'post' and the rest 'already_posted', so a newer
    row without an account never blocks an older valid one.
    """
    newest = (checked.where("account_ok")
              .groupBy("txn_id")
              .agg(F.max(F.struct("created_at", "batch_id", "row_id")).alias("_w"))
              .select(F.col("_w.batch_id").alias("batch_id"), F.col("_w.row_id").alias("row_id"),
                      F.lit(True).alias("_wins")))
    return (checked.join(newest, STAGING_KEY, "left")
            .withColumn("outcome", F.when(~F.col("account_ok"), F.lit("no_account"))
                        .when(F.col("_wins"), F.lit("post"))
                        .otherwise(F.lit("already_posted")))
            .drop("_wins"))


def posting_requests(outcomes: DataFrame, run_id: int) -> DataFrame:
    """The requests handed to the primary ledger: one per 'post' row."""
    return (outcomes.where(F.col("outcome") == "post")
            .select("txn_id", "payer_id", posting_amount(F.col("amount")).alias("amount"), "created_at",
                    F.lit(run_id).cast("long").alias("run_id")))


# Reference SQL (DuckDB, input tables as views of the same names) -------------------------

def _outcomes_sql() -> str:
    from cuadra.operators.reconcile import UNMATCHED_PAYMENTS_CTES

    return UNMATCHED_PAYMENTS_CTES + """,
checked AS (
    SELECT u.*, EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = u.payer_id) AS account_ok FROM unmatched u),
outcomes AS (
    SELECT *, CASE WHEN NOT account_ok THEN 'no_account'
                   WHEN row_number() OVER (PARTITION BY txn_id, account_ok
                                           ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1 THEN 'post'
                   ELSE 'already_posted' END AS outcome
    FROM checked)"""


POSTING_OUTCOMES_CTES = _outcomes_sql()

POSTING_ACCOUNT_CHECK_SQL = POSTING_OUTCOMES_CTES + "\nSELECT batch_id, row_id, txn_id, payer_id, account_ok FROM checked"

POSTING_DUPLICATE_CHECK_SQL = POSTING_OUTCOMES_CTES + """
SELECT p.batch_id, p.row_id, p.txn_id, EXISTS (SELECT 1 FROM primary_ids i WHERE i.id = p.txn_id) AS already_posted
FROM pending p"""

FIRST_POSTING_WINS_SQL = POSTING_OUTCOMES_CTES + "\nSELECT batch_id, row_id, txn_id, outcome FROM outcomes"

FORCE_POST_UNMATCHED_SQL = POSTING_OUTCOMES_CTES + """
SELECT batch_id, row_id, txn_id, payer_id AS tax_id, amount, created_at, outcome FROM outcomes"""

NEXT_RUN_ID_SQL = "(SELECT coalesce(max(run_id), 0) + 1 FROM (SELECT run_id FROM marks UNION ALL SELECT run_id FROM postings))"

POSTING_REQUESTS_SQL = POSTING_OUTCOMES_CTES + f"""
SELECT txn_id, payer_id, CAST(amount AS DECIMAL(19,4)) AS amount, created_at, {NEXT_RUN_ID_SQL} AS run_id
FROM outcomes WHERE outcome = 'post'"""
