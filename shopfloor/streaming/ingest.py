"""Incremental, exactly-once loading of the CSV landing zone.

A run loads the landing files not yet loaded: it parses them, appends typed
rows (partitioned by month of planned start) and quarantined lines, each
tagged with the run's batch id, and records the files it loaded. Only then
does it write the run's commit marker. Readers see only committed batches,
so a run stopped half-way leaves nothing visible, and its files are simply
loaded again by the next run.

Layout under the table folder::

    rows/month=YYYY-MM/...      typed rows with batch_id
    quarantine/...              bad lines with batch_id
    loaded/batch_id=<id>/...    names of the files each batch loaded
    commits/<id>                commit markers
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import storage
from shopfloor.operators.exports import check_headers, parse_exports
from shopfloor.schema import JOB_COLUMNS
from shopfloor.sources.csv_lines import file_headers


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    fs_dir = f"{table_dir}/commits"
    if not storage.exists(spark, fs_dir):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(fs_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith("."))


def _committed(spark: SparkSession, table_dir: str, sub: str, batches: list[str]) -> DataFrame | None:
    if not batches or not storage.exists(spark, f"{table_dir}/{sub}"):
        return None
    df = spark.read.option("basePath", f"{table_dir}/{sub}").parquet(f"{table_dir}/{sub}")
    return df.where(F.col("batch_id").isin(batches))


def load_new_exports(spark: SparkSession, lines: DataFrame, table_dir: str) -> str | None:
    """Load the landing files not loaded yet; return the committed batch id, or None if none was new."""
    batches = committed_batches(spark, table_dir)
    loaded = _committed(spark, table_dir, "loaded", batches)
    new_lines = lines if loaded is None else lines.join(loaded.select("file_name"), "file_name", "left_anti")
    # Each file's name and first line, which all steps need, are looked up once.
    first = F.when(F.col("line_no") == 1, F.col("line")).alias("line")
    found = storage.stored(new_lines.select("file_name", first).distinct(), "first-lines")
    headers = file_headers(found.where(F.col("line").isNotNull()).withColumn("line_no", F.lit(1)))
    check_headers(headers.withColumn("line_no", F.lit(1)))
    files = found.select("file_name").distinct()
    if files.isEmpty():
        return None
    batch_id = f"{storage.new_version_name()}_{uuid.uuid4().hex[:6]}"
    rows, bad = parse_exports(new_lines, headers)
    tag = F.lit(batch_id)
    (
        rows.withColumn("month", F.date_format("scheduled_start", "yyyy-MM"))
        .withColumn("batch_id", tag)
        .write.mode("append")
        .partitionBy("month")
        .parquet(f"{table_dir}/rows")
    )
    bad.withColumn("batch_id", tag).write.mode("append").parquet(f"{table_dir}/quarantine")
    files.write.mode("errorifexists").parquet(f"{table_dir}/loaded/batch_id={batch_id}")
    storage.write_marker(spark, f"{table_dir}/commits/{batch_id}", batch_id)
    return batch_id


def loaded_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """All typed rows of committed batches: file_name, line_no and the 16 job columns."""
    df = _committed(spark, table_dir, "rows", committed_batches(spark, table_dir))
    if df is None:
        raise FileNotFoundError(f"no committed rows in {table_dir}")
    return df.select("file_name", "line_no", *JOB_COLUMNS)


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    df = _committed(spark, table_dir, "quarantine", committed_batches(spark, table_dir))
    if df is None:
        raise FileNotFoundError(f"no committed quarantine in {table_dir}")
    return df.select("file_name", "line_no", "line", "reason")
