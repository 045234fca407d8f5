"""Streaming ingest: judge feed lines as their files land.

The landing folder is read as a file stream. Each micro-batch is handed to
``foreachBatch``, which drops lines whose ``row_id`` an earlier micro-batch already
judged (a line delivered twice may land in two files), judges the rest with the ingest
rules and no time slice, and writes the results under a batch id derived from the epoch.
A replayed epoch after a restart gets the same batch id and rewrites the same partitions,
so the checkpoint plus partition overwrite gives exactly-once output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra import schemas
from cuadra.operators import parse
from cuadra.operators.messages import attach_recipients
from cuadra.plans import ingest, reconcile_jobs
from cuadra.plans.store import Warehouse
from cuadra.session import fresh_work_dir

STREAM_COLUMNS = ["row_id", "txn_id", "payer_id", "amount", "created_at", "description", "metadata",
                  "operation_type", "status", "status_detail"]


def _new_lines(wh: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Lines of this micro-batch not judged by an earlier one.

    The earlier row ids are read within the micro-batch's own row-id range, a filter that
    Parquet row-group statistics turn into skipped reads when ids grow with landing order.
    """
    bounds = batch.agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    seen = (wh.read("ingest_log").where(F.col("batch_id") != batch_id)
            .where(F.col("row_id").between(bounds["lo"], bounds["hi"])).select("row_id"))
    return batch.join(seen, "row_id", "left_anti")


def epoch_ids(spark: SparkSession, wh: Warehouse, checkpoint: str, epoch: int) -> tuple[int, int]:
    """The batch id and run id of one micro-batch, fixed when it is first processed.

    They are the warehouse's next free ids at that moment, so other jobs can ingest between
    two micro-batches. The batch id is reserved, and both are kept beside the stream's
    checkpoint, so a replayed micro-batch gets the same ones.
    """
    from cuadra.plans.store import path_exists

    path = f"{checkpoint.rstrip('/')}/epoch_ids/{epoch}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        batch_id, run_id = ingest.warehouse_next_batch_id(wh), reconcile_jobs.next_run_id(wh)
        wh.write_partition("reserved_batches", spark.createDataFrame([(checkpoint,)], "owner string"), batch_id=batch_id)
        spark.createDataFrame([(batch_id, run_id)], "batch_id long, run_id long").coalesce(1).write.mode("overwrite").json(path)
    row = spark.read.schema("batch_id long, run_id long").json(path).first()
    return int(row["batch_id"]), int(row["run_id"])


def start_feed_stream(spark: SparkSession, landing: str, wh: Warehouse,
                      open_ledgers: Callable[[], reconcile_jobs.Ledgers],
                      checkpoint: str, force_post: bool = False,
                      stage: bool = True, available_now: bool = True, interval: str = "10 minutes",
                      max_files_per_trigger: int | None = None):
    """Start the streaming ingest of ``landing`` (a folder or glob of Parquet feed files).

    ``available_now`` processes what has landed and stops; otherwise the query runs with
    a processing-time trigger every ``interval``. Each micro-batch becomes an ingest batch
    and, with ``force_post``, is followed by a posting run (see :func:`epoch_ids`). With ``stage`` false only the ingest
    log and the alerts are written.

    ``open_ledgers`` reads the ledgers, accounts and recipients. It is called for each
    micro-batch, since a table that is opened once never shows files that land later.
    """
    reader = spark.readStream.format("parquet").schema(schemas.PAYMENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing)

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch_id, run_id = epoch_ids(spark, wh, checkpoint, epoch_id)
        ledgers = open_ledgers()
        lines = _new_lines(wh, batch, batch_id)
        judged = ingest.judge(parse.feed_payments(lines), ledgers.accounts)
        ingest.write_batch(wh, judged, ledgers.recipients, batch_id, dt.datetime.now(dt.timezone.utc), stage=stage)
        if force_post and stage:
            reconcile_jobs.force_post_unmatched(wh, ledgers, run_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def streamed_staging(wh: Warehouse) -> DataFrame:
    return wh.read("staging").select(*STREAM_COLUMNS)


def held_alerts(wh: Warehouse, recipients: DataFrame) -> DataFrame:
    """The alerts the stream raised: one per held feed row."""
    held = wh.read("ingest_log").where(F.col("disposition") == "held")
    alert = attach_recipients(recipients).where(F.col("kind") == "alert")
    # attach_recipients has exactly one 'alert' row.
    return (held.withColumn("kind", F.lit("alert")).join(F.broadcast(alert), "kind")
            .select("row_id", "kind", "recipients", "txn_id", "payer_id", "operation_type", "status"))


def _run_stream(spark: SparkSession, root: str, stage: bool) -> Warehouse:
    from cuadra.sources.tables import Sources

    src = Sources(spark, root)
    work = fresh_work_dir(spark, "stream")
    wh = Warehouse(spark, f"{work}/warehouse")

    def open_ledgers() -> reconcile_jobs.Ledgers:
        return reconcile_jobs.Ledgers(src.primary_ledger, src.secondary_ledger, src.accounts, src.recipients)

    query = start_feed_stream(spark, f"{root.rstrip('/')}/payment_feed*.parquet", wh, open_ledgers,
                              f"{work}/checkpoint", stage=stage)
    query.awaitTermination()
    return wh


def streaming_reconcile_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole landed feed into an empty staging and return the staged rows."""
    return streamed_staging(_run_stream(spark, root, stage=True))


def streaming_held_alerts_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole landed feed and return the alerts raised for held transfers."""
    from cuadra.sources.tables import Sources

    wh = _run_stream(spark, root, stage=False)
    return held_alerts(wh, Sources(spark, root).recipients)
