"""Ingest: newly fetched feed lines become staged rows, quarantined rows and alerts.

Rules run in this order, each on what the previous one wrote: parse, flatten, tag links
and telesales, eligibility, payer-id recovery, the transfer account gate, then the
staging type and width checks. Every feed row of the slice ends in exactly one
disposition: rejected, held, quarantined or staged.

The judged rows are written once, to the batch's partition of ``ingest_log``; staging,
quarantine and the alerts are then read from that partition. The feed is therefore read
and parsed once per batch, the lineage is cut at a table in the shared folder, and a
retry of the batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from cuadra.functions.times import local_timestamp, wall_clock
from cuadra.operators import classify, gate, parse
from cuadra.operators.messages import unknown_account_alerts
from cuadra.plans.landing import land_feed, payments_created
from cuadra.plans.store import Warehouse

STAGING_COLUMNS = ["batch_id", "row_id", "txn_id", "payer_id", "amount", "created_at", "description", "metadata",
                   "operation_type", "status", "status_detail", "loaded_at"]
DEFAULT_STEP = dt.timedelta(seconds=1)
DEFAULT_INITIAL_START = dt.datetime(2000, 1, 1)
LOG_COLUMNS = ["row_id", "txn_id", "disposition", "reason", "payer_id", "amount", "amount_text", "created_at",
               "description", "metadata", "operation_type", "status", "status_detail", "raw"]


def judge(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply the ingest rules to flattened feed rows and add ``disposition`` and ``reason``.

    The staging checks do not depend on the account gate, so they run first; the raw
    line is then kept only for rows that can end in quarantine, and copies of a line
    (identical rows by now) are removed with one ``distinct``. The shuffle of that
    ``distinct`` and the account gate both move narrow rows.
    """
    ok = F.col("parse_status") == "ok"
    df = (classify.tagged(payments)
          .withColumn("eligible", ok & classify.is_eligible())
          .transform(classify.recover_payer_id)
          .transform(classify.transfers_to_verify)
          .withColumn("needs_account", F.col("needs_account") & F.col("eligible")))
    df = gate.staging_checks(df)
    df = df.withColumn("raw", F.when(~ok | (F.col("eligible") & F.col("reject_reason").isNotNull()), F.col("raw")))
    df = gate.transfer_account_gate(df.distinct(), accounts)
    disposition = (F.when(~ok, F.lit("quarantined"))
                   .when(~F.col("eligible"), F.lit("rejected"))
                   .when(F.col("gate") == "held", F.lit("held"))
                   .when(F.col("reject_reason").isNotNull(), F.lit("quarantined"))
                   .otherwise(F.lit("staged")))
    reason = (F.when(~ok, F.col("parse_status"))
              .when(~F.col("eligible"), F.lit(None).cast("string"))
              .when(F.col("gate") == "held", F.lit("no_account"))
              .otherwise(F.col("reject_reason")))
    return df.withColumns({"disposition": disposition, "reason": reason})


def latest_staged_time(staging: DataFrame) -> DataFrame:
    """One row: the newest creation time in staging, processed or not."""
    return staging.agg(F.max("created_at").alias("latest"))


def lower_bound(staging: DataFrame, step: dt.timedelta = DEFAULT_STEP,
                initial_start: dt.datetime = DEFAULT_INITIAL_START,
                exclude_batch: int | None = None) -> dt.datetime:
    """Start of the next slice: newest staged creation time plus ``step``.

    The rows of ``exclude_batch`` (the batch being retried) do not count, so a retry sees
    the same slice as the first attempt. Collects one value.
    """
    if exclude_batch is not None:
        staging = staging.where(F.col("batch_id") != exclude_batch)
    latest = latest_staged_time(staging).first()["latest"]
    return initial_start if latest is None else latest + step


def incremental_slice(payments: DataFrame, staging: DataFrame, lower: dt.datetime, now: dt.datetime,
                      step: dt.timedelta = DEFAULT_STEP) -> DataFrame:
    """Feed rows created in ``[lower, now]``; rows without a creation time are kept too.

    With a zero ``step`` the newest second is fetched again, so rows whose txn_id is
    already staged are dropped.
    """
    created = local_timestamp(F.col("created_text"))
    kept = payments.where(created.isNull() | created.between(wall_clock(lower), wall_clock(now)))
    if step == dt.timedelta(0):
        staged_ids = staging.select(F.col("txn_id").alias("_t")).where(F.col("_t").isNotNull())
        kept = kept.join(staged_ids, kept.txn_id == F.col("_t"), "left_anti")
    return kept


def slice_rows(payments: DataFrame) -> DataFrame:
    return payments.select("row_id", "txn_id", local_timestamp(F.col("created_text")).alias("created_at")).distinct()


def staged_rows(judged: DataFrame, batch_id: int, loaded_at: dt.datetime) -> DataFrame:
    """The staging rows of a batch: accepted rows, typed, as not yet processed."""
    return (judged.where(F.col("disposition") == "staged")
            .withColumns({"batch_id": F.lit(batch_id).cast("long"),
                          "loaded_at": F.lit(loaded_at).cast("timestamp")})
            .select(*STAGING_COLUMNS))


def quarantined_rows(judged: DataFrame, batch_id: int) -> DataFrame:
    return (judged.where(F.col("disposition") == "quarantined")
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "row_id", "raw",
                    F.col("reason").alias("reject_reason")))


def disposition_rows(judged: DataFrame) -> DataFrame:
    return judged.select("row_id", "txn_id", "disposition", "reason")


@dataclass
class IngestParams:
    batch_id: int
    loaded_at: dt.datetime
    now: dt.datetime
    step: dt.timedelta = DEFAULT_STEP
    initial_start: dt.datetime = DEFAULT_INITIAL_START


def judged_slice(payments: DataFrame, staging: DataFrame, accounts: DataFrame, params: IngestParams,
                 lower: dt.datetime) -> DataFrame:
    """The flattened feed rows that this batch considers, from ``lower`` on, judged."""
    prior = staging.where(F.col("batch_id") != params.batch_id)
    return judge(incremental_slice(payments, prior, lower, params.now, params.step), accounts)


def warehouse_lower_bound(wh: Warehouse, params: IngestParams, cache: bool = True) -> dt.datetime:
    """The slice start from per-batch statistics, without scanning staging.

    Uses the newest creation time of every other batch the warehouse staged and of the
    imported history. A batch whose statistics are missing (its run stopped between the
    two writes) is read from its own staging partition only.
    """
    history_latest, _ = wh.history_staging_stats(cache)
    # One row per batch: the statistics are as small as the number of ingest runs.
    stats = wh.own("batch_stats").where(F.col("batch_id") != params.batch_id).collect()
    latest = [history_latest] + [r["max_created_at"] for r in stats]
    summarised = {r["batch_id"] for r in stats}
    staged_batches = {r["batch_id"] for r in wh.own("staging").select("batch_id").distinct().collect()}
    missing = sorted(staged_batches - summarised - {params.batch_id})
    if missing:
        latest.append(wh.own("staging").where(F.col("batch_id").isin(missing)).agg(F.max("created_at")).first()[0])
    latest = [t for t in latest if t is not None]
    return max(latest) + params.step if latest else params.initial_start


def warehouse_next_batch_id(wh: Warehouse) -> int:
    """One more than the largest batch id staged, judged or reserved, history included."""
    _, history_top = wh.history_staging_stats()
    own = [wh.own(t).select("batch_id").agg(F.max("batch_id")).first()[0] for t in ("ingest_log", "ingest_runs", "reserved_batches", "searches")]
    tops = [t for t in (history_top, *own) if t is not None]
    return int(max(tops)) + 1 if tops else 1


def write_batch(wh: Warehouse, judged: DataFrame, recipients: DataFrame, batch_id: int,
                loaded_at: dt.datetime, stage: bool = True) -> DataFrame:
    """Persist one judged batch and return its staged rows.

    Writes the batch's ``ingest_log`` partition first, then, read back from it, the
    ``staging`` and ``quarantine`` partitions and the alerts of held transfers in the
    outbox. Each write replaces only this batch's partition.
    """
    wh.write_partition("ingest_log", judged.select(
        *LOG_COLUMNS[:-1], F.when(F.col("disposition") == "quarantined", F.col("raw")).alias("raw")),
        batch_id=batch_id)
    return write_judged(wh, recipients, batch_id, loaded_at, stage)


def check_lines(feed: DataFrame, wh: Warehouse, batch_id: int) -> DataFrame:
    """Every feed line's parse status; unusable lines go to the batch's quarantine."""
    checked = parse.checked_lines(feed).checkpoint()
    unusable = checked.where(F.col("parse_status") != "ok").withColumnRenamed("parse_status", "reject_reason")
    wh.write_partition("quarantine", unusable, batch_id=batch_id)
    return checked.drop("raw")


def write_alerts(wh: Warehouse, alerts: DataFrame, run_id: int) -> None:
    wh.write_partition("outbox", alerts.select("kind", "recipients", "subject", "body",
                                               F.col("row_id").cast("string").alias("ref")),
                       kind="alert", run_id=run_id)


def write_judged(wh: Warehouse, recipients: DataFrame, batch_id: int, loaded_at: dt.datetime, stage: bool = True) -> DataFrame:
    """Write what follows from a batch's ``ingest_log`` and return its staged rows."""
    log = wh.read_partition("ingest_log", batch_id=batch_id)
    alerts = unknown_account_alerts(log.where(F.col("disposition") == "held"), recipients, batch_id)
    write_alerts(wh, alerts, batch_id)
    if not stage:
        return staged_rows(log, batch_id, loaded_at).limit(0)
    wh.write_partition("quarantine", quarantined_rows(log, batch_id), batch_id=batch_id)
    wh.write_partition("staging", staged_rows(log, batch_id, loaded_at), batch_id=batch_id)
    staged = wh.read_partition("staging", batch_id=batch_id)
    wh.write_partition("batch_stats", staged.agg(F.max("created_at").alias("max_created_at")), batch_id=batch_id)
    return staged


def without_known_outcomes(judged: DataFrame, log: DataFrame) -> DataFrame:
    """``judged`` without the lines that an earlier batch has dealt with in the same way.

    A held or quarantined line stays in the slice until a later payment is staged. It
    raises one alert, or enters quarantine once, but is staged if its payer has gained an
    account. Lines without a readable creation time belong to every slice and are judged once.
    """
    undated = judged.created_at.isNull()
    known = log.select(F.col("row_id").alias("_r"), F.col("disposition").alias("_d"))
    same = (judged.disposition == F.col("_d")) & judged.disposition.isin("held", "quarantined")
    return judged.join(known, (judged.row_id == F.col("_r")) & (undated | same), "left_anti")


def next_params(wh: Warehouse, loaded_at: dt.datetime, now: dt.datetime, step: dt.timedelta = DEFAULT_STEP,
                initial_start: dt.datetime = DEFAULT_INITIAL_START) -> IngestParams:
    """What the next run works with: a new batch, or the one that a failed run has left unfinished.

    An unfinished batch keeps its number, slice and load time, so that completing it
    replaces what was written and repeats nothing.
    """
    finished = wh.own("batch_stats").select("batch_id")
    row = (wh.own("ingest_runs").join(finished, "batch_id", "left_anti").withColumn("loaded_micros", F.unix_micros("loaded_at"))
           .orderBy("batch_id").first())
    if row is None:
        return IngestParams(warehouse_next_batch_id(wh), loaded_at, now, step, initial_start)
    started = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=row["loaded_micros"])
    return IngestParams(row["batch_id"], started, row["now"], dt.timedelta(microseconds=row["step_micros"]), row["initial_start"])


def note_start(wh: Warehouse, params: IngestParams) -> None:
    """Keep the parameters of a batch before its first write."""
    if not wh.has_partition("ingest_runs", batch_id=params.batch_id):
        run = (params.loaded_at, params.now, params.step // dt.timedelta(microseconds=1), params.initial_start)
        wh.write_partition("ingest_runs", wh.spark.createDataFrame(
            [run], "loaded_at timestamp, now timestamp_ntz, step_micros long, initial_start timestamp_ntz"), batch_id=params.batch_id)


def run_ingest(wh: Warehouse, feed: DataFrame, accounts: DataFrame, recipients: DataFrame,
               params: IngestParams, dry_run: bool = False) -> DataFrame:
    """Ingest one batch of the feed's new rows and return its staged rows.

    Parses all of ``feed``; see :func:`run_landed_ingest` for a feed that keeps growing. A
    dry run writes nothing and returns the rows it would stage.
    """
    return _run_batch(wh, lambda lower: parse.feed_payments(feed), accounts, recipients, params, dry_run)


def run_landed_ingest(wh: Warehouse, landing: str, accounts: DataFrame, recipients: DataFrame,
                      params: IngestParams) -> DataFrame:
    """Like :func:`run_ingest`, for a folder or glob of feed files, each of which is parsed once.

    Reads the files that have landed since the last batch, and of what landed before only
    the creation days of the slice.
    """
    def payments(lower: dt.datetime) -> DataFrame:
        land_feed(wh, landing)
        return payments_created(wh, lower, params.now)

    return _run_batch(wh, payments, accounts, recipients, params)


def _run_batch(wh: Warehouse, payments: Callable[[dt.datetime], DataFrame], accounts: DataFrame, recipients: DataFrame,
               params: IngestParams, dry_run: bool = False) -> DataFrame:
    """Judge and write one batch; ``payments`` gives the flattened lines for a slice start.

    A batch is judged once: a retry of a finished batch returns it as stored, and one of a
    batch that stopped after judging only completes its writes, whatever other batches have
    staged since.
    """
    if not dry_run and wh.has_partition("batch_stats", batch_id=params.batch_id):
        return wh.read_partition("staging", batch_id=params.batch_id)
    if not dry_run and wh.has_partition("ingest_log", batch_id=params.batch_id):
        return write_judged(wh, recipients, params.batch_id, params.loaded_at)
    if not dry_run:
        note_start(wh, params)
    lower = warehouse_lower_bound(wh, params, cache=not dry_run)
    judged = judged_slice(payments(lower), wh.read("staging"), accounts, params, lower)
    log = wh.own("ingest_log").where(F.col("batch_id") != params.batch_id)
    judged = without_known_outcomes(judged, log.where(F.col("created_at").isNull() | (F.col("created_at") >= wall_clock(lower))))
    if dry_run:
        return staged_rows(judged, params.batch_id, params.loaded_at)
    return write_batch(wh, judged, recipients, params.batch_id, params.loaded_at)


def missed_payments(feed: DataFrame, staging: DataFrame, step: dt.timedelta = DEFAULT_STEP) -> DataFrame:
    """The newest feed line of each payment that is not staged and that no later slice covers.

    Staged payments go before the newest line is chosen, so only what is missing is compared.
    """
    latest = staging.agg((F.max("created_at") + F.lit(step)).alias("_start"))
    parsed = parse.feed_payments(feed).where((F.col("parse_status") == "ok") & F.col("txn_id").isNotNull())
    missing = parsed.join(staging.select("txn_id"), "txn_id", "left_anti").select(*parsed.columns)
    newest = missing.groupBy("txn_id").agg(
        F.max_by(F.struct(*parsed.columns), F.struct("fetched_at", "row_id")).alias("line")).select("line.*")
    # One row, and one without a value where nothing is staged.
    return newest.join(F.broadcast(latest), local_timestamp(F.col("created_text")) < F.col("_start")).drop("_start")


def recover_missed_payments(wh: Warehouse, feed: DataFrame, accounts: DataFrame, recipients: DataFrame,
                            params: IngestParams) -> DataFrame:
    """Stage, as one batch, the eligible payments that every incremental ingest has missed.

    They were approved, landed or gained an account too late. Transfers that are still held
    had their alert before and raise no other. A batch is judged once, as in ``run_ingest``.
    """
    if wh.has_partition("batch_stats", batch_id=params.batch_id):
        return wh.read_partition("staging", batch_id=params.batch_id)
    if wh.has_partition("ingest_log", batch_id=params.batch_id):
        return write_judged(wh, recipients, params.batch_id, params.loaded_at)
    judged = judge(missed_payments(feed, wh.read("staging"), params.step), accounts)
    return write_batch(wh, judged.where(F.col("disposition").isin("staged", "quarantined")), recipients,
                       params.batch_id, params.loaded_at)


def next_batch_id(staging: DataFrame) -> int:
    """One more than the largest batch id staged so far (1 for an empty table)."""
    top = staging.agg(F.max("batch_id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def late_approved_payments(parsed: DataFrame, staging: DataFrame,
                           step: dt.timedelta = DEFAULT_STEP) -> DataFrame:
    """Approved feed payments created before the next slice starts and never staged.

    The incremental fetch only asks for payments newer than the newest staged one, so
    these are lost to it. One row per payment id; empty while staging is empty.
    """
    latest = latest_staged_time(staging).first()["latest"]
    if latest is None:
        return parsed.sparkSession.createDataFrame(
            [], "txn_id string, created_at timestamp_ntz, last_fetched_at timestamp, n_rows bigint")
    lower = latest + step
    created = local_timestamp(F.col("created_text"))
    staged_ids = staging.select(F.col("txn_id").alias("_t")).where(F.col("_t").isNotNull())
    candidates = (parsed.where((F.col("status") == "approved") & F.col("txn_id").isNotNull() & (created < wall_clock(lower)))
                  .withColumn("created_at", created))
    return (candidates.join(staged_ids, candidates.txn_id == F.col("_t"), "left_anti")
            .groupBy("txn_id")
            .agg(F.min("created_at").alias("created_at"), F.max("fetched_at").alias("last_fetched_at"),
                 F.count_distinct("row_id").alias("n_rows")))


# Reference SQL (DuckDB) over staging.
LATEST_STAGED_TIME_SQL = "SELECT max(created_at) AS latest FROM staging"


def run_pages_ingest(wh: Warehouse, search_pages: DataFrame, accounts: DataFrame, recipients: DataFrame,
                     batch_id: int, loaded_at: dt.datetime,
                     bounds: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Ingest the items that the page walks of ``search_pages`` return, as one batch.

    ``search_pages`` are landed pages. Only items created within ``bounds``, if given, and
    those without a readable time are taken. A payment returned by two slices is staged
    once per returned item. Like any batch, this one is judged once. Returns the staged
    items with their row id and page position.
    """
    from cuadra.sources import pages

    walked, stride = pages.numbered_walk(search_pages)
    if wh.has_partition("batch_stats", batch_id=batch_id):
        staged = wh.read_partition("staging", batch_id=batch_id)
    elif wh.has_partition("ingest_log", batch_id=batch_id):
        staged = write_judged(wh, recipients, batch_id, loaded_at)
    else:
        payments = parse.flatten_documents(parse.with_documents(pages.items_as_feed(search_pages, walked)))
        if bounds:
            created = local_timestamp(F.col("created_text"))
            payments = payments.where(created.isNull() | created.between(*map(wall_clock, bounds)))
        staged = write_batch(wh, judge(payments, accounts), recipients, batch_id, loaded_at)
    size = F.lit(stride).cast("long")
    position = (F.col("row_id") - pages.FIRST_ITEM_ID) % size
    placed = staged.withColumns({"position": position.cast("int"), "first_row_id": F.col("row_id") - position})
    return placed.join(walked, "first_row_id").select(
        *pages.SLICE, "page_offset", "position", "batch_id", "row_id", "txn_id", "payer_id", "amount", "created_at",
        "description", "metadata", "operation_type", "status", "status_detail")


def search_bounds(wh: Warehouse, params: IngestParams) -> tuple[dt.datetime, dt.datetime]:
    """Creation times that a batch searches for, fixed when it is first tried."""
    if not wh.has_partition("searches", batch_id=params.batch_id):
        bounds = wh.spark.createDataFrame([(warehouse_lower_bound(wh, params), params.now)],
                                          "created_from timestamp_ntz, created_to timestamp_ntz")
        wh.write_partition("searches", bounds, batch_id=params.batch_id)
    row = wh.read_partition("searches", batch_id=params.batch_id).first()
    return row["created_from"], row["created_to"]


def run_search_ingest(wh: Warehouse, search: Callable[[dt.datetime, dt.datetime], DataFrame], accounts: DataFrame,
                      recipients: DataFrame, params: IngestParams) -> DataFrame:
    """Search for payments created since the newest staged one and ingest them as one batch.

    ``search`` returns the pages for a range of creation times. They are landed in the
    warehouse first and everything else reads them there, so each page is fetched once and
    a retry works on the same answers.
    """
    note_start(wh, params)
    bounds = search_bounds(wh, params)
    if not wh.has_partition("landed_pages", batch_id=params.batch_id):
        wh.write_partition("landed_pages", search(*bounds), batch_id=params.batch_id)
    landed = wh.read_partition("landed_pages", batch_id=params.batch_id)
    return run_pages_ingest(wh, landed, accounts, recipients, params.batch_id, params.loaded_at, bounds)
