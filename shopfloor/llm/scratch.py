"""Intermediate tables that cut long lineages and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shopfloor import storage


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and return it reread from there.

    The folder is this call's own. It is needed for as long as results that
    read it, so it goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = storage.location(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
