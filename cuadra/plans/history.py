"""What the provider showed of each payment at any time.

A payment is fetched again and again, mostly unchanged. Its history has one row for each
period in which status, detail and amount stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cuadra.functions.money import money_cast
from cuadra.plans import landing
from cuadra.plans.store import Warehouse

STATE = ["status", "status_detail", "amount"]


def _merged(periods: DataFrame, *group: str) -> DataFrame:
    """Neighbouring periods of a group with the same state as one."""
    order = Window.partitionBy(*group).orderBy("valid_from")
    state = F.struct(*STATE)
    numbered = (periods.withColumn("_changed", (~state.eqNullSafe(F.lag(state).over(order))).cast("int"))
                .withColumn("_period", F.sum("_changed").over(order)))
    return numbered.groupBy(*group, "_period").agg(
        *(F.first(c).alias(c) for c in STATE), F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen")).drop("_period")


def payment_periods(payments: DataFrame) -> DataFrame:
    """The periods of each payment id in ``payments`` (flattened feed lines).

    Of lines fetched at the same moment the one with the greatest ``row_id`` counts. A state
    that comes back after another one starts a new period; the latest period has no
    ``valid_to``. Fetches are first merged day by day, so that a payment id on very many
    lines is spread over the cluster and only its changes come together.
    """
    lines = payments.where((F.col("parse_status") == "ok") & (F.col("txn_id") != "")).withColumn("amount", money_cast(F.col("amount_text")))
    fetches = (lines.groupBy("txn_id", "fetched_at").agg(F.max(F.struct("row_id", *STATE)).alias("line"))
               .select("txn_id", *(f"line.{c}" for c in STATE), F.col("fetched_at").alias("valid_from"), F.col("fetched_at").alias("last_seen"),
                       F.to_date("fetched_at").alias("day")))
    periods = _merged(_merged(fetches, "txn_id", "day").drop("day"), "txn_id")
    following = F.lead("valid_from").over(Window.partitionBy("txn_id").orderBy("valid_from"))
    return periods.select("txn_id", *STATE, "valid_from", "last_seen", following.alias("valid_to"))


def update_payment_history(wh: Warehouse, files: str) -> DataFrame:
    """Bring the history up to date with the feed files under ``files`` and return it.

    Only files that have landed since the last run are parsed; their lines take their place
    by fetch time, however late they land. Each state of the landed feed has a version of its
    own, so a run that finds no new file writes nothing, and one that failed is made up for.
    """
    landing.land_feed(wh, files)
    version = wh.own("landed_payments").agg(F.max("landing")).first()[0]
    version = -1 if version is None else version
    if not wh.has_partition("payment_history", landing=version):
        wh.write_partition("payment_history", payment_periods(landing.landed_payments(wh)), landing=version)
    return wh.read_partition("payment_history", landing=version).drop("landing")
