"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadra.session import fresh_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that losing an executor later doesn't repeat the work before, and
    fixes rows that several later steps must see alike. The table stays until the owner of
    the shared folder clears it.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
