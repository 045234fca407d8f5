"""End-to-end jobs: ingest, report, forced posting, and their combinations."""
