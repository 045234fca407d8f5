"""Text rules: digit tests, phrase exclusion and tax-id extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Descriptions that mark a payment as not to be staged: in-person sales, product sales
# and QR bank transfers.
EXCLUDED_PHRASES = ("Venta presencial", "Producto", "Pago Bank Transfer QR V3 3.0")

# Unicode decimal digits of any script; '$' (with UNIX_LINES) also allows one final
# line feed, as a line-oriented digit test does.
ALL_DIGITS_PATTERN = r"(?Ud)^\d+$"

# First digit run after '"cuit_rp":', past white space and any double quotes.
CUIT_RP_PATTERN = r'(?U)"cuit_rp":\s*"*(\d+)'


def is_all_digits(c: Column) -> Column:
    """True when ``c`` is one or more decimal digits; NULL stays NULL."""
    return c.rlike(ALL_DIGITS_PATTERN)


def contains_any(c: Column, phrases: Sequence[str] = EXCLUDED_PHRASES, ignore_case: bool = False) -> Column:
    """True when ``c`` contains one of ``phrases`` as a substring; NULL gives false."""
    target = F.lower(c) if ignore_case else c
    hits = [target.contains(p.lower() if ignore_case else p) for p in phrases]
    expr = hits[0]
    for h in hits[1:]:
        expr = expr | h
    return F.coalesce(expr, F.lit(False))


def tax_id_by_pattern(c: Column) -> Column:
    """The cuit_rp digits found anywhere in metadata text; NULL when there are none."""
    return F.nullif(F.regexp_extract(c, CUIT_RP_PATTERN, 1), F.lit(""))


def tax_id_by_position(c: Column) -> Column:
    """Characters 14 to 24 of metadata, the tax id's place in legacy metadata text."""
    return F.substring(c, 14, 11)


# Reference SQL (DuckDB) over staging.
TAX_ID_BY_PATTERN_SQL = """
SELECT batch_id, row_id, nullif(regexp_extract(metadata, '"cuit_rp":\\s*"*(\\d+)', 1), '') AS tax_id FROM staging"""

TAX_ID_BY_POSITION_SQL = "SELECT batch_id, row_id, substring(metadata, 14, 11) AS tax_id FROM staging"

CONTAINS_ANY_SQL = """
SELECT batch_id, row_id,
       coalesce(contains(description, 'Venta presencial') OR contains(description, 'Producto')
                OR contains(description, 'Pago Bank Transfer QR V3 3.0'), false) AS hit,
       coalesce(contains(lower(description), 'venta presencial') OR contains(lower(description), 'producto')
                OR contains(lower(description), 'pago bank transfer qr v3 3.0'), false) AS hit_ignore_case
FROM staging"""
