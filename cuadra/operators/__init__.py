"""DataFrame-to-DataFrame steps of ingest, reconciliation, posting and reporting."""
