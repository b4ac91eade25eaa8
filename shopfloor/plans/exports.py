"""Landing-zone queries: load CSV exports, audit files, merge into current jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import storage
from shopfloor.operators import exports
from shopfloor.operators import records as rec
from shopfloor.operators import restatements
from shopfloor.schema import JOB_COLUMNS
from shopfloor.sources import read_job_export_lines, read_job_records
from shopfloor.sources.tables import table_path
from shopfloor.streaming import ingest


def _ingest_dir(spark: SparkSession, data_dir: str) -> str:
    return storage.location(spark, "ingested_exports", storage.input_tag(table_path(data_dir, "job_export_lines")))


def ingest_job_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files not loaded yet and return all typed rows loaded so far.

    Bad lines go to the quarantine table; each file is loaded once, also
    across restarts (see ``shopfloor.streaming.ingest``).
    """
    table = _ingest_dir(spark, data_dir)
    ingest.load_new_exports(spark, read_job_export_lines(spark, data_dir), table)
    return ingest.loaded_rows(spark, table)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: header shape, line counts, parsed and quarantined lines."""
    return exports.export_file_audit(read_job_export_lines(spark, data_dir))


def upsert_job_exports(spark: SparkSession, data_dir: str, keep_replaced: bool = False) -> DataFrame:
    """Merge the loaded CSV jobs into the stored current-job table and return the new version.

    Each merge takes the latest export of every job in job_records as it is
    now, keeps stored jobs that are no longer there, and lets CSV rows replace
    both. Merging the same batch again gives the same table. With
    ``keep_replaced``, what the CSV rows replaced is returned beside them (see
    ``merge_current``).
    """
    tag = storage.input_tag(table_path(data_dir, "job_records"), table_path(data_dir, "job_export_lines"))
    table = storage.location(spark, "current_with_exports", tag)
    base_path = storage.latest_version(spark, table)
    current = rec.current_jobs(read_job_records(spark, data_dir)).withColumnRenamed("source_file", "source").drop("exported_at")
    current = current.withColumn("in_records", F.lit(True))
    if base_path is not None:
        stored = spark.read.parquet(base_path).select(*JOB_COLUMNS, "source", F.lit(False).alias("in_records"))
        current = exports.overlay(stored, current).drop("replaced")
    csv_rows = ingest_job_exports(spark, data_dir)
    merged = exports.merge_current(current, csv_rows, keep_replaced=True)
    rows = spark.read.parquet(storage.publish(merged, table))
    return rows if keep_replaced else rows.drop("in_records", "replaced")


def nightly_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new CSV exports, merge them into the job table, publish it cleaned, and show how every KPI changed.

    The merge quarantines malformed lines and loads each file once, so a
    second run with the same files gives the same tables and the same report.
    """
    tag = storage.input_tag(table_path(data_dir, "job_records"), table_path(data_dir, "job_export_lines"))
    merged = upsert_job_exports(spark, data_dir, keep_replaced=True)
    after = spark.read.parquet(storage.publish(rec.analysis_ready_jobs(merged), storage.location(spark, "nightly_jobs", tag)))
    # The merge has chosen each job's latest export, so job_records isn't read again.
    before = rec.analysis_ready_jobs(exports.before_merge(merged))
    return restatements.kpi_changes(before, after)
