"""Streaming queries over job_records, and the efficiency mixture queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import storage
from shopfloor.operators import mixture
from shopfloor.schema import RECORD_SCHEMA
from shopfloor.sources import read_job_records
from shopfloor.sources.tables import read_stream, table_path
from shopfloor.streaming import adherence


def streaming_adherence_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-department on-time counts of current jobs, maintained from job_records as a stream."""
    tag = storage.input_tag(table_path(data_dir, "job_records"))
    table = storage.location(spark, "streaming_adherence", tag)
    ckpt = storage.location(spark, "_checkpoints", "streaming_adherence", tag)
    q = adherence.start_adherence_stream(read_stream(spark, data_dir, "job_records", RECORD_SCHEMA), table, ckpt)
    q.awaitTermination()
    counts = adherence.latest_counts(spark, table)
    if counts is None:
        counts = spark.createDataFrame([], "department string, job_count long, on_time_jobs long")
    return adherence.department_adherence(counts)


STREAMING_ADHERENCE_BY_DEPARTMENT_SQL = (
    "WITH c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY exported_at DESC, "
    "source_file DESC NULLS LAST, department DESC NULLS LAST, coalesce(actual_end <= scheduled_end, false) DESC) AS rn FROM job_records WHERE job_id IS NOT NULL AND exported_at IS NOT NULL) WHERE rn = 1) "
    "SELECT department, count(*) AS job_count, count_if(coalesce(actual_end <= scheduled_end, false)) AS on_time_jobs, "
    "count_if(coalesce(actual_end <= scheduled_end, false)) * 1e2 / count(*) AS on_time_pct FROM c "
    "WHERE department IS NOT NULL GROUP BY department"
)


def efficiency_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component Gaussian mixture of all efficiency scores (maximum likelihood)."""
    fit = mixture.fit_two_gaussians(read_job_records(spark, data_dir), "efficiency_score")
    if fit is None:
        return spark.createDataFrame([], "component int, weight double, mean double, sd double, log_likelihood double")
    return fit


def efficiency_gap_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether low efficiency looks like a skills gap (bimodal) or a systems constraint (one curve)."""
    return mixture.gap_verdict(read_job_records(spark, data_dir), "efficiency_score")
