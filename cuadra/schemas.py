"""Explicit schemas of every table the engine reads or writes.

Tables are always read with these schemas, never inferred, so a missing partition or a
legacy file cannot change a column's type.
"""

from pyspark.sql import types as T

PAYMENT_FEED = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("raw", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("slice_from", T.StringType()),
    T.StructField("slice_to", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STAGING = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("payer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_detail", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MARKS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("reported", T.BooleanType()),
    T.StructField("run_id", T.LongType()),
])

PRIMARY_LEDGER = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DecimalType(19, 4)),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("origin", T.StringType()),
])

SECONDARY_LEDGER = T.StructType([
    T.StructField("clinic_payment_id", T.LongType()),
    T.StructField("payment_ref", T.LongType()),
    T.StructField("clinic", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("paid_at", T.TimestampNTZType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_no", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("holder", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("status", T.StringType()),
])

POSTINGS = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("payer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(19, 4)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("run_id", T.LongType()),
])

RECIPIENTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("recipients", T.ArrayType(T.StringType())),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("run_id", T.LongType()),
])

SNAPSHOT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("payer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_id", T.LongType()),
])

# The unmatched rows a report run found, and the outcome of each row of a posting run.
REPORT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("run_id", T.LongType()),
])

OUTCOMES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("payer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("run_id", T.LongType()),
])

# Progress of reconciliation runs: every staged row of a batch up to covered_batch_id was
# pending in, and is marked by, the run. Written with the snapshot (as planned) and again
# after the run's marks (as completed).
BATCH_OWNER = T.StructType([T.StructField("owner", T.StringType()), T.StructField("batch_id", T.LongType())])
RUN_COVERAGE = T.StructType([
    T.StructField("covered_batch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
])

# The runs of a table that were taken over, finished, from another system.
IMPORTED_RUNS = T.StructType([T.StructField("run", T.LongType()), T.StructField("table", T.StringType())])

# Which runs of a table are also stored together in a pack, and which of those were written
# again later, so that their own folder counts.
PACKED_RUNS = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("pack", T.LongType()),
])
REPLACED_RUNS = T.StructType([
    T.StructField("replaced_at", T.TimestampType()),
    T.StructField("table", T.StringType()),
    T.StructField("run", T.LongType()),
])

# Newest creation time of the rows one ingest batch staged (NULL when it staged none); the
# same figures, with the largest batch id, summarise read-only imported history once.
BATCH_STATS = T.StructType([
    T.StructField("max_created_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

HISTORY_STATS = T.StructType([
    T.StructField("max_created_at", T.TimestampNTZType()),
    T.StructField("max_batch_id", T.LongType()),
    T.StructField("scope", T.StringType()),
])

# Feed lines as parsed when their file landed, by landing and day of creation.
LANDED_PAYMENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
    T.StructField("parse_status", T.StringType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("payer_id", T.StringType()),
    T.StructField("payer_id_is_json_null", T.BooleanType()),
    T.StructField("amount_text", T.StringType()),
    T.StructField("amount_is_absent", T.BooleanType()),
    T.StructField("created_text", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_detail", T.StringType()),
    T.StructField("external_reference", T.StringType()),
    T.StructField("external_reference_is_string", T.BooleanType()),
    T.StructField("sub_unit", T.StringType()),
    T.StructField("has_id", T.BooleanType()),
    T.StructField("landing", T.LongType()),
    T.StructField("created_day", T.DateType()),
])

# One row per feed row an ingest batch judged, with its disposition and the typed values
# staging and the alerts need; the raw line is kept only when the row is quarantined.
LANDED_PAGES = T.StructType([*SEARCH_PAGES.fields, T.StructField("batch_id", T.LongType())])

# The parameters that an ingest run started with, for the run that completes it.
INGEST_RUNS = T.StructType([
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("now", T.TimestampNTZType()),
    T.StructField("step_micros", T.LongType()),
    T.StructField("initial_start", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

SEARCHES = T.StructType([
    T.StructField("created_from", T.TimestampNTZType()),
    T.StructField("created_to", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

INGEST_LOG = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("amount_text", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_detail", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

SOURCE_TABLES = {
    "payment_feed": PAYMENT_FEED,
    "search_pages": SEARCH_PAGES,
    "staging": STAGING,
    "marks": MARKS,
    "primary_ledger": PRIMARY_LEDGER,
    "secondary_ledger": SECONDARY_LEDGER,
    "accounts": ACCOUNTS,
    "postings": POSTINGS,
    "recipients": RECIPIENTS,
    "later_ledger": PRIMARY_LEDGER,
    "later_accounts": ACCOUNTS,
}

# What the provider showed of a payment, from when to when; one version for each landing.
PAYMENT_HISTORY = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_detail", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("landing", T.LongType()),
])
