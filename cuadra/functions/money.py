"""Money values."""

from __future__ import annotations

from pyspark.sql import Column

MONEY = "decimal(10,2)"
POSTING_MONEY = "decimal(19,4)"


def money_cast(text: Column) -> Column:
    """Amount text to ``decimal(10,2)``.

    Surrounding white space and exponent notation are accepted; the value is rounded half
    away from zero, and anything that is not a number or needs more than eight integer
    digits gives NULL instead of failing the job.
    """
    return text.try_cast(MONEY)


def posting_amount(amount: Column) -> Column:
    """The same value widened to the ledger's money type."""
    return amount.cast(POSTING_MONEY)
