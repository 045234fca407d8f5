"""Packs: many finished runs of a table stored together in few files.

An ingest every ten minutes leaves some 52,000 small partitions a year in each table. A
compaction copies the finished runs that no pack holds yet into a new pack, ordered by run,
and then lists them; that list is written last, so a compaction that stops midway changes
nothing and the next one repeats it. Runs in progress are left alone.

Whole-table reads use the packs. The runs' own folders are neither read there nor deleted:
whoever looks after the storage may expire those of packed runs. A run that is written again
later replaces its own rows only, and is read from its folder from then on. A compaction
must not overlap a repetition of a finished run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cuadra.plans.store import PACKABLE, TABLES, Warehouse, among

# What the rows of a pack are ordered by within a run, so that a large run is split.
ROW_ORDER = {"staging": ["row_id"], "ingest_log": ["row_id"], "landed_payments": ["created_day", "row_id"],
             "marks": ["batch_id", "row_id"], "postings": ["txn_id"]}


def finished_runs(wh: Warehouse, table: str) -> DataFrame:
    """The runs whose writes to ``table`` are complete, as ``run``."""
    if table == "landed_payments":
        # Only the newest landing can still be repeated.
        landings = wh.run_folders(table).select(F.col("landing").alias("run")).distinct()
        return landings.join(F.broadcast(landings.agg(F.max("run").alias("_newest"))), F.col("run") < F.col("_newest")).select("run")
    done = (wh.own("batch_stats").select("batch_id") if table in ("staging", "ingest_log")
            else wh.own("completed_runs").select("run_id"))
    return done.toDF("run").union(wh.own("imported_runs").where(F.col("table") == table).select("run")).distinct()


def compact_table(wh: Warehouse, table: str) -> int:
    """Pack the finished runs of ``table`` that no pack holds; returns how many there were.

    Collects one number per such run. Runs that were packed and then written again stay loose.
    """
    key, *folders = TABLES[table][1]
    known = wh.own("packed_runs").where(F.col("table") == table)
    stored = wh.run_folders(table).select(F.col(key).alias("run")).distinct()
    runs = {r["run"] for r in stored.join(finished_runs(wh, table), "run", "left_semi").join(known, "run", "left_anti").collect()}
    if len(runs) < 2:
        return 0
    pack = (known.agg(F.max("pack")).first()[0] or 0) + 1
    order = [key, *ROW_ORDER[table]]
    rows = wh.run_folders(table).where(among(key, runs)).repartitionByRange(*order).sortWithinPartitions(*folders, *order)
    writer = rows.write.mode("overwrite")
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(wh.path(f"packs/{table}/pack={pack}"))
    wh.write_partition("packed_runs", wh.spark.createDataFrame([(r,) for r in sorted(runs)], "run long").coalesce(1),
                       table=table, pack=pack)
    return len(runs)


def compact(wh: Warehouse) -> dict[str, int]:
    """Pack every table that frequent runs write; returns the number of runs packed per table."""
    return {table: compact_table(wh, table) for table in PACKABLE}


def import_runs(wh: Warehouse, staging: DataFrame, marks: DataFrame, postings: DataFrame) -> None:
    """Take over the finished runs of another system into an empty warehouse, each run's rows apart.

    Needed once, where history is to be kept by this warehouse rather than read beside it.
    """
    for table, rows in (("staging", staging), ("marks", marks), ("postings", postings)):
        key = TABLES[table][1][0]
        rows.repartition(key).write.mode("overwrite").partitionBy(key).parquet(wh.path(table))
        wh.write_partition("imported_runs", rows.select(F.col(key).alias("run")).distinct(), table=table)
