"""HTML fragments of the unmatched-payments digest."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cuadra.functions.text import tax_id_by_pattern
from cuadra.functions.times import report_date_text


def escape(c: Column) -> Column:
    """Escape '&', '<' and '>' for element content; quotes are kept."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def cell(c: Column) -> Column:
    """One table cell; NULL gives an empty cell so later columns never shift."""
    return F.concat(F.lit("<td>"), F.coalesce(escape(c), F.lit("")), F.lit("</td>"))


def amount_text(amount: Column) -> Column:
    """A decimal(10,2) as plain text: two decimals, leading '-', no grouping."""
    return amount.cast("decimal(10,2)").cast("string")


def html_row(txn_id: Column, tax_id: Column, amount: Column, created_at: Column) -> Column:
    """The four-cell row of one payment: transaction, tax id, amount and date."""
    return F.concat(F.lit("<tr>"), cell(txn_id), cell(tax_id), cell(amount_text(amount)),
                    cell(report_date_text(created_at)), F.lit("</tr>"))


def staged_html_row(metadata: Column, txn_id: Column, amount: Column, created_at: Column) -> Column:
    """Row of a staged payment, with the tax id taken from its metadata."""
    return html_row(txn_id, tax_id_by_pattern(metadata), amount, created_at)


DIGEST_HEADER_ROW = "<tr><th>Transaction</th><th>Tax id</th><th>Amount</th><th>Date</th></tr>"


def _cell_sql(expr: str) -> str:
    escaped = f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    return f"'<td>' || coalesce({escaped}, '') || '</td>'"


# Reference SQL of one row (DuckDB), over columns txn_id, tax_id, amount and created_at.
HTML_ROW_EXPR_SQL = ("'<tr>' || " + " || ".join([
    _cell_sql("txn_id"), _cell_sql("tax_id"), _cell_sql("CAST(amount AS VARCHAR)"),
    _cell_sql("strftime(created_at, '%d/%m/%Y')")]) + " || '</tr>'")

HTML_ROW_SQL = f"""
SELECT batch_id, row_id, {HTML_ROW_EXPR_SQL} AS html
FROM (SELECT *, nullif(regexp_extract(metadata, '"cuit_rp":\\s*"*(\\d+)', 1), '') AS tax_id FROM staging)"""
