"""Checks after the fact: payments that were revoked, booked wrongly, or can be ingested again."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The tax id after '"cuit_rp":' as written, dashes included.
WRITTEN_TAX_ID_PATTERN = r'(?U)"cuit_rp":\s*"*([0-9-]+)'


def _newest_staged(staging: DataFrame) -> DataFrame:
    """``txn_id``, ``newest`` (its latest created staging row) and ``last_loaded`` of each staged payment."""
    return (staging.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
            .agg(F.max(F.struct("created_at", "batch_id", "row_id", "amount")).alias("newest"),
                 F.max("loaded_at").alias("last_loaded")))


def revoked_payments(parsed: DataFrame, staging: DataFrame, booked_ids: DataFrame) -> DataFrame:
    """Staged payments whose latest feed line is newer than their staging and not approved.

    ``parsed`` holds the flattened feed lines, ``booked_ids`` the column ``id`` of both
    ledgers. Lines without a status say nothing about a payment and are passed over.
    """
    latest = (parsed.where(F.col("txn_id").isNotNull() & F.col("status").isNotNull()).groupBy("txn_id")
              .agg(F.max(F.struct("fetched_at", "row_id", "status", "status_detail")).alias("line")))
    revoked = (latest.where(F.lower("line.status") != "approved").join(_newest_staged(staging), "txn_id")
               .where(F.col("line.fetched_at") > F.col("last_loaded")))
    booked = booked_ids.select(F.col("id").alias("_booked")).distinct()
    return revoked.join(booked, F.col("txn_id") == F.col("_booked"), "left").select(
        "txn_id", "line.status", "line.status_detail", "line.fetched_at", "newest.amount",
        F.col("_booked").isNotNull().alias("booked"))


def unbacked_entries(parsed: DataFrame, staging: DataFrame, primary_ledger: DataFrame, secondary_ledger: DataFrame) -> DataFrame:
    """Ledger entries for payments that nobody knows, or that the provider doesn't show as approved.

    ``parsed`` holds the flattened feed lines; a payment's latest line with a status counts,
    unless the payment was staged after it was fetched. Entries whose id is no plain number
    belong to other origins and are passed over.
    """
    line = F.struct("fetched_at", "row_id", "status")
    fetched = parsed.where(F.col("txn_id").isNotNull() & F.col("status").isNotNull()).select(
        "txn_id", line.alias("line"), F.lit(None).cast("timestamp").alias("loaded_at"))
    known = (fetched.unionByName(staging.select("txn_id", "loaded_at"), allowMissingColumns=True)
             .groupBy("txn_id").agg(F.max("line").alias("line"), F.max("loaded_at").alias("last_loaded")))
    refused = (F.lower("line.status") != "approved") & (F.col("last_loaded").isNull() | (F.col("line.fetched_at") > F.col("last_loaded")))
    known = known.select("txn_id", F.col("line.status").alias("status"), F.coalesce(refused, F.lit(False)).alias("_refused"))
    amount = F.col("amount").cast("decimal(19,4)").alias("amount")
    entries = (primary_ledger.select(F.lit("primary").alias("ledger"), "entry_id", "txn_id", amount)
               .unionByName(secondary_ledger.select(F.lit("secondary").alias("ledger"), F.col("clinic_payment_id").alias("entry_id"),
                                                    F.col("payment_ref").cast("string").alias("txn_id"), amount)))
    numbered = entries.where((F.col("txn_id") != "") & ~F.col("txn_id").rlike("[^0-9]"))
    reason = F.when(F.col("_refused").isNull(), F.lit("unknown")).when(F.col("_refused"), F.lit("not_approved"))
    return (numbered.join(known, "txn_id", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("ledger", "entry_id", "txn_id", "amount", "reason", "status"))


def propose_accounts(gated: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that held transfers (``gate`` is 'held') may belong to.

    An account is proposed if its id has the digits of the payer id, however that is
    written, or of the tax id in ``provider_metadata``, the metadata as the provider sent it.
    """
    def digits(c):
        return F.nullif(F.regexp_replace(c, "[^0-9]", ""), F.lit(""))

    payer, holder = digits(F.col("payer_id")), digits(F.regexp_extract("provider_metadata", WRITTEN_TAX_ID_PATTERN, 1))
    # An account has one number, so two different ones never lead to the same account.
    clues = F.array(F.struct(payer.alias("_digits"), F.lit("payer_id").alias("evidence")),
                    F.struct(F.when(~holder.eqNullSafe(payer), holder).alias("_digits"), F.lit("metadata").alias("evidence")))
    held = gated.where(F.col("gate") == "held").select("row_id", "txn_id", "payer_id", F.inline(clues)).where("_digits is not null")
    ids = accounts.select("account_no", "account_id", digits(F.col("account_id")).alias("_digits")).where("_digits is not null")
    return held.join(ids, "_digits").select("row_id", "txn_id", "payer_id", "account_no", "account_id", "evidence")


def booked_amount_check(staging: DataFrame, primary_ledger: DataFrame, postings: DataFrame,
                        secondary_ledger: DataFrame) -> DataFrame:
    """Staged payments whose total over both ledgers is not the amount paid.

    The ledgers are summed per payment before they meet, so repeated entries count without
    multiplying each other.
    """
    none = F.lit(None).cast("decimal(19,4)")
    amount = F.col("amount").cast("decimal(19,4)")
    entries = (primary_ledger.select("txn_id", amount.alias("first"), none.alias("second"))
               .unionByName(postings.select("txn_id", amount.alias("first"), none.alias("second")))
               .unionByName(secondary_ledger.select(F.col("payment_ref").cast("string").alias("txn_id"),
                                                    none.alias("first"), amount.alias("second"))))
    booked = entries.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0).cast("decimal(29,4)")).alias(c) for c in ("first", "second")))
    difference = F.col("first") + F.col("second") - F.col("newest.amount")
    return (_newest_staged(staging).join(booked, "txn_id").where(difference != 0)
            .select("txn_id", F.col("newest.amount").alias("staged_amount"),
                    F.col("first").cast("decimal(38,4)").alias("primary_amount"),
                    F.col("second").cast("decimal(38,4)").alias("secondary_amount"),
                    difference.cast("decimal(38,4)").alias("difference")))


def posting_reconciliation(postings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Forced postings whose payment the ledger also holds from another origin."""
    others = (ledger.where(F.col("txn_id").isNotNull() & (F.col("origin") != "forced")).groupBy("txn_id")
              .agg(F.count(F.lit(1)).alias("other_entries"), F.sum("amount").cast("decimal(38,4)").alias("other_amount"),
                   F.min("posted_at").alias("first_posted_at")))
    return postings.join(others, "txn_id").select("txn_id", "run_id", "payer_id", "amount", "other_entries",
                                                  "other_amount", "first_posted_at")


def alert_follow_up(gated: DataFrame, later_accounts: DataFrame, staging: DataFrame) -> DataFrame:
    """Held transfers (``gate`` is 'held') not staged since, whose payer has an account by now."""
    opened = (later_accounts.where(F.col("account_id").isNotNull()).groupBy(F.col("account_id").alias("payer_id"))
              .agg(F.min("opened_on").alias("opened_on")))
    return (gated.where(F.col("gate") == "held").join(opened, "payer_id")
            .join(staging.select("txn_id"), "txn_id", "left_anti")
            .select("row_id", "txn_id", "payer_id", "opened_on"))


# Reference SQL (DuckDB, input tables as views of the same names) -------------------------

_NEWEST_STAGED_SQL = """
newest AS (
    SELECT txn_id, amount FROM staging WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1)"""

BOOKED_AMOUNT_CHECK_SQL = f"""
WITH {_NEWEST_STAGED_SQL},
first AS (SELECT txn_id, sum(amount) AS amount FROM (
    SELECT txn_id, amount FROM primary_ledger UNION ALL SELECT txn_id, amount FROM postings) GROUP BY txn_id),
second AS (SELECT CAST(payment_ref AS VARCHAR) AS txn_id, sum(amount) AS amount FROM secondary_ledger GROUP BY 1)
SELECT n.txn_id, n.amount AS staged_amount, coalesce(f.amount, 0) AS primary_amount,
       coalesce(s.amount, 0) AS secondary_amount, coalesce(f.amount, 0) + coalesce(s.amount, 0) - n.amount AS difference
FROM newest n LEFT JOIN first f USING (txn_id) LEFT JOIN second s USING (txn_id)
WHERE (f.txn_id IS NOT NULL OR s.txn_id IS NOT NULL) AND coalesce(f.amount, 0) + coalesce(s.amount, 0) <> n.amount"""

POSTING_RECONCILIATION_SQL = """
SELECT p.txn_id, p.run_id, p.payer_id, p.amount, count(*) AS other_entries, sum(l.amount) AS other_amount,
       min(l.posted_at) AS first_posted_at
FROM postings p JOIN (SELECT * FROM primary_ledger UNION ALL SELECT * FROM later_ledger) l
  ON l.txn_id = p.txn_id AND l.origin <> 'forced'
GROUP BY ALL"""
