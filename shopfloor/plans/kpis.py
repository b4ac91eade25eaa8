"""Per-job measures and multi-measure KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import derive, kpis, restatements
from shopfloor.plans.sqltext import JOBS, measures_from
from shopfloor.schema import JOB_COLUMNS
from shopfloor.sources import read_job_records


def derive_job_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-job durations, lead time, on-time flag, utilizations, month, ISO week and band."""
    return derive.derive_job_measures(read_job_records(spark, data_dir))


DERIVE_JOB_MEASURES_SQL = JOBS + (
    "SELECT job_id, sched_duration_hrs, actual_duration_hrs, lead_time_hrs, on_time, capacity_util_pct, "
    "resource_util_pct, month, iso_week, eff_segment, segment_order FROM jobs"
)

_DASHBOARD_MEASURES_SQL = (
    "count(*) AS job_count, count_if(on_time) * 1e2 / count(*) AS on_time_pct, "
    "avg(delay) FILTER (WHERE NOT on_time) AS avg_delay_late_hrs, "
    "sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS avg_capacity_pct, "
    "avg(lead_time_hrs) AS avg_lead_hrs, quantile_cont(lead_time_hrs, 0.5) AS p50_lead_hrs, "
    "quantile_cont(lead_time_hrs, 0.95) AS p95_lead_hrs, "
    "sum(resource_util_cents) / count(resource_util_cents) / 1e2 AS avg_resource_pct, "
    "avg(score) AS avg_efficiency, stddev_samp(score) AS std_efficiency, median(score) AS median_efficiency"
)


def department_shift_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI dashboard measures per department and shift pair."""
    return kpis.department_shift_kpis(read_job_records(spark, data_dir))


DEPARTMENT_SHIFT_KPIS_SQL = JOBS + (
    f"SELECT department, shift, {_DASHBOARD_MEASURES_SQL} FROM jobs "
    "WHERE department IS NOT NULL AND shift IS NOT NULL GROUP BY 1, 2"
)

KPI_DASHBOARD_SQL = JOBS + (
    f"SELECT 'overall' AS level, NULL::VARCHAR AS group_key, {_DASHBOARD_MEASURES_SQL} FROM jobs "
    f"UNION ALL SELECT 'department', department, {_DASHBOARD_MEASURES_SQL} FROM jobs WHERE department IS NOT NULL GROUP BY 2 "
    f"UNION ALL SELECT 'shift', shift, {_DASHBOARD_MEASURES_SQL} FROM jobs WHERE shift IS NOT NULL GROUP BY 2"
)


def machine_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: job count and the five KPI measures, to find bottleneck machines."""
    return kpis.machine_kpi_scorecard(read_job_records(spark, data_dir))


MACHINE_KPI_SCORECARD_SQL = JOBS + (
    "SELECT machine_id, count(*) AS job_count, count_if(on_time) * 1e2 / count(*) AS on_time_pct, "
    "sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS avg_capacity_pct, "
    "sum(resource_util_cents) / count(resource_util_cents) / 1e2 AS avg_resource_pct, "
    "avg(lead_time_hrs) AS avg_lead_hrs, avg(score) AS avg_efficiency, "
    "coalesce(sum(delay) FILTER (WHERE delay > 0), 0e0) AS total_delay_hrs FROM jobs "
    "WHERE machine_id IS NOT NULL GROUP BY machine_id"
)


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct department values present, compared exactly."""
    return kpis.distinct_departments(read_job_records(spark, data_dir))


DISTINCT_DEPARTMENTS_SQL = "SELECT DISTINCT department FROM job_records WHERE department IS NOT NULL"


def approx_distinct_jobs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate distinct job count per month of planned start."""
    return kpis.approx_distinct_jobs_by_month(read_job_records(spark, data_dir))


def kpis_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs as they stood at the start of each later month, to see how far corrections changed them."""
    return restatements.kpis_as_reported(read_job_records(spark, data_dir))


# States each report by itself: the latest row of every job among those exported before the report date.
KPIS_AS_REPORTED_SQL = (
    "WITH d AS (SELECT unnest(range(date_trunc('month', min(exported_at))::TIMESTAMP, "
    "date_trunc('month', max(exported_at))::TIMESTAMP + INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS report_date FROM job_records), "
    "s AS (SELECT * FROM job_records JOIN d ON exported_at < report_date WHERE job_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY job_id, report_date ORDER BY exported_at DESC, source_file DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in JOB_COLUMNS[1:]) + ") = 1), jobs AS (" + measures_from("s") + ") "
    "SELECT month, CAST(report_date AS DATE) AS report_date, count(*) AS job_count, count_if(on_time) * 1e2 / count(*) AS on_time_pct, "
    "sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS avg_capacity_pct, avg(lead_time_hrs) AS avg_lead_hrs, "
    "sum(resource_util_cents) / count(resource_util_cents) / 1e2 AS avg_resource_pct, avg(score) AS avg_efficiency "
    "FROM jobs WHERE month IS NOT NULL GROUP BY 1, 2"
)
