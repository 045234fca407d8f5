"""Feed files, parsed once when they land.

A file stream that stops when nothing is left keeps track of the files already taken. Their
lines are flattened into the warehouse's ``landed_payments``, stored by day of creation, so
that an ingest batch parses only new files and reads only the days of its slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from cuadra import schemas
from cuadra.functions.times import local_timestamp
from cuadra.operators import parse
from cuadra.plans.store import Warehouse

# Files may land with old modification times, for instance when they are copied.
MAX_FILE_AGE = "36500d"


def land_feed(wh: Warehouse, landing: str) -> None:
    """Flatten the feed files under ``landing`` (a folder or glob) that are not in the warehouse yet.

    Each call writes its own partition. One that stops midway is repeated by the next call,
    with the same files and in the same place.
    """
    def write(batch: DataFrame, number: int) -> None:
        rows = parse.feed_payments(batch).withColumn("created_day", F.to_date(local_timestamp(F.col("created_text"))))
        # Days stay together in few files, and a day with very many payments is split.
        (rows.hint("rebalance", F.col("created_day")).write.mode("overwrite").partitionBy("created_day")
         .parquet(f"{wh.path('landed_payments')}/landing={number}"))

    lines = wh.spark.readStream.schema(schemas.PAYMENT_FEED).option("maxFileAge", MAX_FILE_AGE).parquet(landing)
    (lines.writeStream.foreachBatch(write).option("checkpointLocation", wh.path("landing_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def landed_payments(wh: Warehouse) -> DataFrame:
    """Every landed feed line, flattened as by :func:`cuadra.operators.parse.feed_payments`."""
    return wh.own("landed_payments").drop("landing", "created_day")


def payments_created(wh: Warehouse, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Landed lines from the days of ``[start, end]``, and those without a creation time."""
    day = F.col("created_day")
    return (wh.own("landed_payments").where(day.isNull() | day.between(start.date(), end.date()))
            .drop("landing", "created_day"))
