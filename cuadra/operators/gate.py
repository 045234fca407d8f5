"""Account gate and staging checks of ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.functions.money import money_cast
from cuadra.functions.times import local_timestamp
from cuadra.sources.tables import account_ids

# Staging column widths, in characters.
WIDTHS = {"txn_id": 11, "payer_id": 20, "description": 100, "operation_type": 20,
          "status": 30, "status_detail": 30}


def transfer_account_gate(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``gate``: 'held' for a transfer whose payer has no account, else 'pass'.

    One left join against the distinct account ids, matching only rows that need the
    check. Accounts are far fewer than payments: when the distinct ids are small, the
    join is planned (or switched at run time by adaptive execution, on the measured
    size) as a broadcast, and the payments are not moved at all; otherwise it is a
    sort-merge join whose skewed partitions (one payer can hold many transfers) adaptive
    execution splits.
    """
    ids = account_ids(accounts).select(F.col("id").alias("_acc"))
    # No account has such an id; rows that need none, often those of a single payer, are dealt out evenly.
    spread = F.concat(F.lit("\0"), F.monotonically_increasing_id().cast("string"))
    keyed = df.withColumn("_payer", F.coalesce(F.when(F.col("needs_account"), F.col("payer_id")), spread))
    joined = keyed.join(ids, F.col("_payer") == F.col("_acc"), "left").drop("_payer")
    return (joined.withColumn("gate", F.when(F.col("needs_account") & F.col("_acc").isNull(), F.lit("held"))
                              .otherwise(F.lit("pass")))
            .drop("_acc"))


def staging_checks(df: DataFrame) -> DataFrame:
    """Add typed ``amount`` and ``created_at``, and ``reject_reason``: the first failing check."""
    df = df.withColumns({"amount": money_cast(F.col("amount_text")),
                         "created_at": local_timestamp(F.col("created_text"))})

    def too_long(col):
        return F.coalesce(F.length(F.col(col)) > WIDTHS[col], F.lit(False))

    reason = (F.when(F.col("txn_id").isNull() | (F.col("txn_id") == ""), F.lit("missing_id"))
              .when(too_long("txn_id"), F.lit("id_too_long"))
              .when(too_long("payer_id"), F.lit("payer_id_too_long"))
              .when(F.col("amount").isNull(), F.lit("bad_amount"))
              .when(F.col("created_at").isNull(), F.lit("bad_created_at"))
              .when(too_long("description"), F.lit("description_too_long"))
              .when(too_long("operation_type"), F.lit("operation_type_too_long"))
              .when(too_long("status"), F.lit("status_too_long"))
              .when(too_long("status_detail"), F.lit("status_detail_too_long")))
    return df.withColumn("reject_reason", reason)
