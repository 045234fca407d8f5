"""Where the jobs keep their tables.

A :class:`Warehouse` is a folder of Parquet tables, each partitioned by the run that
wrote it (``batch_id`` for ingest outputs, ``run_id`` for reconciliation outputs). A run
only ever replaces its own partition, so a retry of the same run leaves one copy and
never touches other runs' rows.

History that already exists elsewhere (for instance staging rows imported from an older
system) is attached as a read-only *base* table: reads return the base rows plus the rows
the warehouse has written itself.

Frequent runs leave many small partitions. :mod:`cuadra.plans.compaction` stores finished
runs together in packs, which whole-table reads then use instead of the runs' own folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cuadra import schemas

# Table name -> (schema, partition columns) of the tables a warehouse writes.
TABLES = {
    "staging": (schemas.STAGING, ["batch_id"]),
    "quarantine": (schemas.QUARANTINE, ["batch_id"]),
    "ingest_log": (schemas.INGEST_LOG, ["batch_id"]),
    "ingest_runs": (schemas.INGEST_RUNS, ["batch_id"]),
    "searches": (schemas.SEARCHES, ["batch_id"]),
    "landed_pages": (schemas.LANDED_PAGES, ["batch_id"]),
    "batch_stats": (schemas.BATCH_STATS, ["batch_id"]),
    "reserved_batches": (schemas.BATCH_OWNER, ["batch_id"]),
    "history_stats": (schemas.HISTORY_STATS, ["scope"]),
    "marks": (schemas.MARKS, ["run_id"]),
    "postings": (schemas.POSTINGS, ["run_id"]),
    "snapshots": (schemas.SNAPSHOT, ["run_id"]),
    "reports": (schemas.REPORT, ["run_id"]),
    "snapshot_coverage": (schemas.RUN_COVERAGE, ["run_id"]),
    "completed_runs": (schemas.RUN_COVERAGE, ["run_id"]),
    "outcomes": (schemas.OUTCOMES, ["run_id"]),
    "outbox": (schemas.OUTBOX, ["kind", "run_id"]),
    "landed_payments": (schemas.LANDED_PAYMENTS, ["landing", "created_day"]),
    "payment_history": (schemas.PAYMENT_HISTORY, ["landing"]),
    "imported_runs": (schemas.IMPORTED_RUNS, ["table"]),
    "packed_runs": (schemas.PACKED_RUNS, ["table", "pack"]),
    "replaced_runs": (schemas.REPLACED_RUNS, ["table", "run"]),
}
PACK = T.StructField("pack", T.LongType())
# Tables whose finished runs may be packed.
PACKABLE = ("staging", "ingest_log", "landed_payments", "marks", "postings")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store).

    Asks the session's Hadoop file system; a session without a JVM gateway (Spark
    Connect) lists the path with a binary-file read instead.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except NotImplementedError:
        from pyspark.errors import AnalysisException

        try:
            spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
            return True
        except AnalysisException:
            return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(conf).exists(hadoop_path))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema; a missing table reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def among(column: str, ids: set[int]) -> F.Column:
    """True where ``column`` is one of ``ids``, as few ranges of neighbouring numbers."""
    ranges: list[list[int]] = []
    for i in sorted(ids):
        if ranges and ranges[-1][1] == i - 1:
            ranges[-1][1] = i
        else:
            ranges.append([i, i])
    return reduce(lambda a, b: a | b, [F.col(column).between(lo, hi) for lo, hi in ranges], F.lit(False))


class Warehouse:
    """A folder of run-partitioned tables, optionally layered over read-only history."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def own(self, name: str) -> DataFrame:
        """Only the rows this warehouse wrote itself (no base history)."""
        schema, parts = TABLES[name]
        packed = self.packed_runs(name)
        if not packed:
            return self.run_folders(name)
        packs = (read_table(self.spark, self.path(f"packs/{name}"), T.StructType([*schema.fields, PACK]))
                 .where(F.col("pack").isin(sorted(set(packed.values())))).where(among(parts[0], set(packed))))
        loose = self.run_folders(name).where(~among(parts[0], set(packed)))
        return loose.unionByName(packs.select(*schema.fieldNames()))

    def run_folders(self, name: str) -> DataFrame:
        """The rows in the runs' own folders, packed or not."""
        schema, _ = TABLES[name]
        return read_table(self.spark, self.path(name), schema).select(*schema.fieldNames())

    def packed_runs(self, name: str) -> dict[int, int]:
        """The runs of ``name`` that are read from a pack, with its number: one entry per run."""
        if name not in PACKABLE or not path_exists(self.spark, self.path("packed_runs")):
            return {}
        replaced = self.own("replaced_runs").where(F.col("table") == name).select("run")
        rows = self.own("packed_runs").where(F.col("table") == name).join(replaced, "run", "left_anti").collect()
        return {r["run"]: r["pack"] for r in rows}

    def history_staging_stats(self, cache: bool = True) -> tuple:
        """(newest creation time, largest batch id) of the base staging history.

        Base tables are read-only, so the figures are computed once and kept in the
        warehouse (unless ``cache`` is false); later runs read one row instead of
        scanning the history.
        """
        if "staging" not in self.base:
            return None, None
        if not self.has_partition("history_stats", scope="staging"):
            base = self.spark.read.schema(schemas.STAGING).parquet(self.base["staging"])
            stats = base.agg(F.max("created_at").alias("max_created_at"), F.max("batch_id").alias("max_batch_id"))
            if not cache:
                row = stats.first()
                return row["max_created_at"], row["max_batch_id"]
            self.write_partition("history_stats", stats, scope="staging")
        row = self.read_partition("history_stats", scope="staging").first()
        return (row["max_created_at"], row["max_batch_id"]) if row else (None, None)

    def read(self, name: str) -> DataFrame:
        """The rows this warehouse wrote and, where there is one, the base history."""
        schema, _ = TABLES[name]
        own = self.own(name)
        if name not in self.base:
            return own
        base = self.spark.read.schema(schema).parquet(self.base[name]).select(*schema.fieldNames())
        return base.unionByName(own)

    def partition_path(self, name: str, **keys) -> str:
        _, parts = TABLES[name]
        return self.path(name) + "".join(f"/{p}={keys[p]}" for p in parts)

    def has_partition(self, name: str, **keys) -> bool:
        """True when the partition was written completely (its success marker exists, or a pack holds it)."""
        return (path_exists(self.spark, self.partition_path(name, **keys) + "/_SUCCESS")
                or keys[TABLES[name][1][0]] in self.packed_runs(name))

    def write_partition(self, name: str, df: DataFrame, **keys) -> None:
        """Replace one partition of ``name`` with ``df``.

        The partition folder is written whole, with a success marker, even when ``df`` is
        empty, so a reader can tell an empty run from a run that has not happened.
        """
        schema, parts = TABLES[name]
        data_cols = [c for c in schema.fieldNames() if c not in parts]
        out = df.select(*[F.col(c).cast(schema[c].dataType) for c in data_cols])
        out.write.mode("overwrite").parquet(self.partition_path(name, **keys))
        if keys[parts[0]] in self.packed_runs(name):
            self.write_partition("replaced_runs", self.spark.range(1).select(F.current_timestamp().alias("replaced_at")),
                                 table=name, run=keys[parts[0]])

    def read_partition(self, name: str, **keys) -> DataFrame:
        schema, parts = TABLES[name]
        if not path_exists(self.spark, self.partition_path(name, **keys)) and keys[parts[0]] in self.packed_runs(name):
            return self.own(name).where(F.col(parts[0]) == keys[parts[0]])
        data_schema = T.StructType([f for f in schema.fields if f.name not in parts])
        df = self.spark.read.schema(data_schema).parquet(self.partition_path(name, **keys))
        return df.select(*[F.lit(keys[c]).cast(schema[c].dataType).alias(c) if c in parts
                           else F.col(c) for c in schema.fieldNames()])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
