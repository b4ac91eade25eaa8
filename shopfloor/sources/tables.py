"""Readers for the stored job tables.

Each table is a Parquet dataset named after it inside a data folder. Reading is
lazy: Catalyst prunes the columns a query never touches and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed job rows, one per export of a job (job ids may repeat)."""
    return spark.read.parquet(table_path(data_dir, "job_records"))


def read_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job lifecycle change feed (planned, replanned, started, finished)."""
    return spark.read.parquet(table_path(data_dir, "job_events"))


def read_job_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export files of the landing zone, one row per text line."""
    return spark.read.parquet(table_path(data_dir, "job_export_lines"))


def read_job_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which a machine stood still during a job."""
    return spark.read.parquet(table_path(data_dir, "job_stops"))


def read_job_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and scrapped units per inspected lot; a lot may be sent twice."""
    return spark.read.parquet(table_path(data_dir, "job_inspections"))


def read_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``data_dir`` as a streaming source of its Parquet files.

    A table stored as a folder is watched for new files; a table stored as a
    single file is read through its parent folder, filtered to that file.
    """
    from shopfloor import storage

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
