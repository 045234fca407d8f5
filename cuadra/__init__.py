"""Payment reconciliation on Spark.

Payments fetched from a payment provider are parsed, classified and staged; the staged
payments that neither ledger holds are reported, and the ones whose payer has an account
are posted to the primary ledger. Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
