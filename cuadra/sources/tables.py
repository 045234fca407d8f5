"""Input tables, read with explicit schemas and only the columns each job needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra import schemas


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """The input tables of one environment, read lazily from ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @property
    def payment_feed(self) -> DataFrame:
        return self.table("payment_feed")

    @property
    def search_pages(self) -> DataFrame:
        return self.table("search_pages")

    @property
    def staging(self) -> DataFrame:
        return self.table("staging")

    @property
    def marks(self) -> DataFrame:
        return self.table("marks")

    @property
    def primary_ledger(self) -> DataFrame:
        return self.table("primary_ledger")

    @property
    def secondary_ledger(self) -> DataFrame:
        return self.table("secondary_ledger")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def postings(self) -> DataFrame:
        return self.table("postings")

    @property
    def recipients(self) -> DataFrame:
        return self.table("recipients")

    @property
    def later_ledger(self) -> DataFrame:
        """Primary ledger entries that arrived after the last run."""
        return self.table("later_ledger")

    @property
    def later_accounts(self) -> DataFrame:
        """Customer accounts opened since the feed was ingested."""
        return self.table("later_accounts")

    @property
    def landing(self) -> str:
        """Where the files of the payment feed land, as a glob."""
        return f"{self.root.rstrip('/')}/payment_feed*.parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"


def primary_ids(primary_ledger: DataFrame, postings: DataFrame) -> DataFrame:
    """Payment ids the primary ledger holds: its own non-null ids plus earlier postings."""
    return (primary_ledger.select(F.col("txn_id").alias("id"))
            .unionByName(postings.select(F.col("txn_id").alias("id")))
            .where(F.col("id").isNotNull()))


def secondary_ids(secondary_ledger: DataFrame) -> DataFrame:
    """Payment ids of the clinic ledger, written as plain decimal digits."""
    return (secondary_ledger.where(F.col("payment_ref").isNotNull())
            .select(F.col("payment_ref").cast("string").alias("id")))


def account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct non-null account ids, kept exactly as stored (no trimming)."""
    return accounts.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("id")).distinct()


def ledger_scan(primary_ledger: DataFrame, postings: DataFrame, secondary_ledger: DataFrame,
                accounts: DataFrame) -> DataFrame:
    """One row per distinct (source, id) over the keys matching needs."""
    return (primary_ids(primary_ledger, postings).select(F.lit("primary").alias("source"), "id")
            .unionByName(secondary_ids(secondary_ledger).select(F.lit("secondary").alias("source"), "id"))
            .unionByName(accounts.where(F.col("account_id").isNotNull())
                         .select(F.lit("account").alias("source"), F.col("account_id").alias("id")))
            .distinct())


# Reference SQL (DuckDB, input tables as views of the same names).
LEDGER_SCAN_SQL = """
SELECT DISTINCT source, id FROM (
    SELECT 'primary' AS source, txn_id AS id FROM primary_ledger
    UNION ALL SELECT 'primary', txn_id FROM postings
    UNION ALL SELECT 'secondary', CAST(payment_ref AS VARCHAR) FROM secondary_ledger
    UNION ALL SELECT 'account', account_id FROM accounts)
WHERE id IS NOT NULL"""
