"""Classification rules of ingest, applied in order to flat payment rows.

Each rule sees the values the earlier ones rewrote: a payment-link row loses its metadata,
so it can never be telesales; a telesales row is relabelled, so it escapes the
point-of-sale, description and transfer rules. The order is therefore part of the result:
links, telesales, eligibility, payer-id recovery, then the transfer check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from cuadra.functions.text import EXCLUDED_PHRASES, contains_any, is_all_digits, tax_id_by_pattern

PAYMENT_LINK_SUB_UNIT = "payment_link"
PAYMENT_LINK_LABEL = "link de pago"
TELESALES_LABEL = "Pago Televentas"
APPROVED = "approved"
EMPTY_METADATA = "{}"
POINT_OF_SALE = "pos_payment"
MONEY_TRANSFER = "money_transfer"
# A tax refund sent as a transfer; it needs no customer account.
TAX_REFUND_DESCRIPTION = "Devolución de Percepciones Generales"

ELIGIBLE_COLUMNS = ["row_id", "txn_id", "payer_id", "payer_id_is_json_null", "amount_text", "created_text",
                    "description", "metadata", "operation_type", "status", "status_detail"]


def tag_payment_links(df: DataFrame) -> DataFrame:
    """Mark payment-link rows and replace their metadata with the link label."""
    is_link = F.coalesce(F.col("sub_unit") == PAYMENT_LINK_SUB_UNIT, F.lit(False))
    return (df.withColumn("is_payment_link", is_link)
            .withColumn("metadata", F.when(F.col("is_payment_link"), F.lit(PAYMENT_LINK_LABEL))
                        .otherwise(F.col("metadata"))))


def tag_telesales(df: DataFrame) -> DataFrame:
    """Recognise telesales rows: empty metadata and an all-digit external reference.

    The external reference becomes the payer id, and type, description and metadata take the
    telesales label.
    """
    is_tele = F.coalesce((F.col("metadata") == EMPTY_METADATA) & is_all_digits(F.col("external_reference")),
                         F.lit(False))
    label = F.lit(TELESALES_LABEL)
    df = df.withColumn("is_telesales", is_tele)
    tele = F.col("is_telesales")
    return df.withColumns({
        "payer_id": F.when(tele, F.col("external_reference")).otherwise(F.col("payer_id")),
        "payer_id_is_json_null": F.when(tele, F.lit(False)).otherwise(F.col("payer_id_is_json_null")),
        "operation_type": F.when(tele, label).otherwise(F.col("operation_type")),
        "description": F.when(tele, label).otherwise(F.col("description")),
        "metadata": F.when(tele, label).otherwise(F.col("metadata")),
    })


def is_eligible(phrases: Sequence[str] = EXCLUDED_PHRASES) -> F.Column:
    """Approved, not point of sale, with the fields staging needs.

    NULL (an absent or JSON-null field) passes the text tests, as the text 'None' did in
    the original rules; the empty string does not.
    """
    c = F.col
    return (F.coalesce(c("payer_id") != "", F.lit(True))
            & ~c("amount_is_absent") & F.coalesce(c("amount_text") != "", F.lit(True))
            & c("created_text").isNotNull() & (c("created_text") != "")
            & F.coalesce(c("status") == APPROVED, F.lit(False))
            & F.coalesce(c("metadata") != EMPTY_METADATA, F.lit(True))
            & F.coalesce(c("operation_type") != POINT_OF_SALE, F.lit(True))
            & ~contains_any(c("description"), phrases))


def tagged(df: DataFrame) -> DataFrame:
    return df.transform(tag_payment_links).transform(tag_telesales)


def eligible_payments(df: DataFrame, phrases: Sequence[str] = EXCLUDED_PHRASES) -> DataFrame:
    """Tagged rows that pass the eligibility rules."""
    return tagged(df).where(is_eligible(phrases))


def recover_payer_id(df: DataFrame) -> DataFrame:
    """A payer id that arrived as JSON null is taken from cuit_rp in the metadata."""
    found = tax_id_by_pattern(F.col("metadata"))
    recovered = F.col("payer_id_is_json_null") & found.isNotNull()
    return (df.withColumn("recovered", recovered)
            .withColumn("payer_id", F.when(F.col("payer_id_is_json_null"), found).otherwise(F.col("payer_id"))))


def transfers_to_verify(df: DataFrame) -> DataFrame:
    """Flag money transfers, other than tax refunds, that need a customer account."""
    is_transfer = F.coalesce(F.col("operation_type") == MONEY_TRANSFER, F.lit(False))
    is_refund = F.coalesce(F.col("description") == TAX_REFUND_DESCRIPTION, F.lit(False))
    return df.withColumn("needs_account", is_transfer & ~is_refund)
