"""Alerts and digests, written to an outbox table rather than sent.

Recipients are resolved into exactly two rows (alert, digest) by construction, so joining
them onto the messages is a broadcast of a proven two-row side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.functions.html import DIGEST_HEADER_ROW, html_row
from cuadra.operators.reconcile import newest_first

ALERT_RECIPIENT_ID = 1
DIGEST_RECIPIENT_NAME = "digest"
# How many rows, or joined pieces of rows, one task joins into a longer piece of a digest.
PIECE = 1000


def attach_recipients(recipients: DataFrame, alert_id: int = ALERT_RECIPIENT_ID,
                      digest_name: str = DIGEST_RECIPIENT_NAME) -> DataFrame:
    """Two rows, 'alert' and 'digest', each with its sorted distinct non-null emails."""
    lists = recipients.agg(
        F.sort_array(F.collect_set(F.when(F.col("id") == alert_id, F.col("email")))).alias("alert"),
        F.sort_array(F.collect_set(F.when(F.col("name") == digest_name, F.col("email")))).alias("digest"))
    return lists.select(F.explode(F.array(
        F.struct(F.lit("alert").alias("kind"), F.col("alert").alias("recipients")),
        F.struct(F.lit("digest").alias("kind"), F.col("digest").alias("recipients")))).alias("r")
    ).select("r.kind", "r.recipients")


def _with_recipients(messages: DataFrame, recipients: DataFrame, **kw) -> DataFrame:
    return messages.join(F.broadcast(attach_recipients(recipients, **kw)), "kind")


def unknown_account_alerts(held: DataFrame, recipients: DataFrame, run_id: int, **kw) -> DataFrame:
    """One alert per transfer held because its payer has no account."""
    def txt(c):
        return F.coalesce(F.col(c), F.lit("(none)"))
    body = F.concat(F.lit("Money transfer "), txt("txn_id"), F.lit(" from payer "), txt("payer_id"),
                    F.lit(" for "), txt("amount_text"), F.lit(" (type "), txt("operation_type"),
                    F.lit(", status "), txt("status"),
                    F.lit(") was held: no customer account has this payer id."))
    messages = held.select(
        "row_id", F.lit("alert").alias("kind"), "txn_id", "payer_id", "amount_text", "operation_type", "status",
        F.concat(F.lit("Payment held, unknown account: "), txt("txn_id")).alias("subject"),
        body.alias("body"), F.lit(run_id).cast("long").alias("run_id"))
    return _with_recipients(messages, recipients, **kw).select(
        "row_id", "kind", "recipients", "txn_id", "payer_id", "amount_text", "operation_type", "status",
        "subject", "body", "run_id")


def _ordered_concat(pieces: DataFrame) -> DataFrame:
    """Join up to ``PIECE`` neighbouring pieces of a day, in the order of ``place``."""
    return (pieces.groupBy("day", F.floor(F.col("place") / PIECE).alias("place"))
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(pieces.place, "html"))),
                                          lambda x: x["html"]), "").alias("html")))


def digest_rows(report: DataFrame) -> DataFrame:
    """One HTML part per creation day: the day's rows, newest first.

    Rows are numbered by a distributed sort and joined by a thousand, then a thousand of
    those pieces, and so on. No array grows with the number of rows stamped with one time.
    """
    ordered = newest_first(report)
    place = F.col("pos") - 1
    pieces = ordered.select(
        F.to_date("created_at").alias("day"), place.alias("place"), F.lit(1).cast("long").alias("n_rows"),
        html_row(F.col("txn_id"), F.col("tax_id"), F.col("amount"), F.col("created_at")).alias("html"))
    last = ordered.agg(F.max(place)).first()[0] or 0
    pieces = _ordered_concat(pieces)
    while last >= PIECE:
        last //= PIECE
        pieces = _ordered_concat(pieces)
    return pieces.select("day", "n_rows", "html")


def unmatched_digest(digest: DataFrame, recipients: DataFrame, run_id: int, **kw) -> DataFrame:
    """One digest message per day; no rows when nothing is unmatched."""
    day_text = F.date_format("day", "dd/MM/yyyy")
    messages = digest.select(
        F.lit("digest").alias("kind"), "day", "n_rows",
        F.concat(F.lit("Unmatched payments of "), day_text, F.lit(" ("), F.col("n_rows").cast("string"),
                 F.lit(")")).alias("subject"),
        F.concat(F.lit("<h2>Payments found in neither ledger, created on "), day_text, F.lit("</h2><table>"),
                 F.lit(DIGEST_HEADER_ROW), F.col("html"), F.lit("</table>")).alias("body"),
        F.lit(run_id).cast("long").alias("run_id"))
    return _with_recipients(messages, recipients, **kw).select(
        "kind", "recipients", "day", "n_rows", "subject", "body", "run_id")


# Reference SQL (DuckDB, input tables as views of the same names) -------------------------

ATTACH_RECIPIENTS_SQL = """
SELECT 'alert' AS kind, coalesce(list_sort(list_distinct(list(email) FILTER (WHERE id = 1))), []) AS recipients
FROM recipients
UNION ALL
SELECT 'digest', coalesce(list_sort(list_distinct(list(email) FILTER (WHERE name = 'digest'))), [])
FROM recipients"""


def _digest_sql() -> str:
    from cuadra.functions.html import HTML_ROW_EXPR_SQL
    from cuadra.operators.reconcile import UNMATCHED_PAYMENTS_CTES

    return UNMATCHED_PAYMENTS_CTES + f"""
SELECT CAST(created_at AS DATE) AS day, count(*) AS n_rows,
       string_agg({HTML_ROW_EXPR_SQL}, '' ORDER BY created_at DESC, batch_id DESC, row_id DESC) AS html
FROM report GROUP BY CAST(created_at AS DATE)"""


DIGEST_ROWS_SQL = _digest_sql()
