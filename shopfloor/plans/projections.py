"""Single per-job measures, each as its own query, plus the one-pass KPI dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import storage
from shopfloor.operators import derive, kpis
from shopfloor.plans.kpis import KPI_DASHBOARD_SQL
from shopfloor.plans.sqltext import JOBS
from shopfloor.sources import read_job_records
from shopfloor.sources.sinks import write_report_tables
from shopfloor.sources.tables import table_path


def _measure(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return derive.with_measures(read_job_records(spark, data_dir)).select("job_id", *cols)


def _measure_sql(*cols: str) -> str:
    return JOBS + f"SELECT job_id, {', '.join(cols)} FROM jobs"


def scheduled_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned end minus planned start, in fractional hours."""
    return _measure(spark, data_dir, "sched_duration_hrs")


SCHEDULED_DURATION_SQL = _measure_sql("sched_duration_hrs")


def actual_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed end minus observed start, in fractional hours; negatives kept."""
    return _measure(spark, data_dir, "actual_duration_hrs")


ACTUAL_DURATION_SQL = _measure_sql("actual_duration_hrs")


def lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed end minus planned start, in fractional hours."""
    return _measure(spark, data_dir, "lead_time_hrs")


LEAD_TIME_SQL = _measure_sql("lead_time_hrs")


def scheduled_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned duration under its lead-time name."""
    return _measure(spark, data_dir, "sched_lead_time_hrs")


SCHEDULED_LEAD_TIME_SQL = _measure_sql("sched_duration_hrs AS sched_lead_time_hrs")


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended at or before the planned end; false when either end is missing."""
    return _measure(spark, data_dir, "on_time")


ON_TIME_FLAG_SQL = _measure_sql("on_time")


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units made as a percentage of capacity, rounded half-to-even to 2 places."""
    return _measure(spark, data_dir, "capacity_util_pct")


CAPACITY_UTILIZATION_SQL = _measure_sql("capacity_util_pct")


def resource_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew used as a percentage of crew available, rounded half-to-even to 2 places."""
    return _measure(spark, data_dir, "resource_util_pct")


RESOURCE_UTILIZATION_SQL = _measure_sql("resource_util_pct")


def schedule_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of the planned start, 'yyyy-MM'."""
    return _measure(spark, data_dir, "month")


SCHEDULE_MONTH_SQL = _measure_sql("month")


def schedule_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-8601 week number of the planned start, with its ISO year."""
    return _measure(spark, data_dir, "iso_year", "iso_week")


SCHEDULE_ISO_WEEK_SQL = _measure_sql("iso_year", "iso_week")


def efficiency_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency band label and order of each job; null outside (0, 100]."""
    return _measure(spark, data_dir, "eff_segment", "segment_order")


EFFICIENCY_SEGMENT_SQL = _measure_sql("eff_segment", "segment_order")


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All KPI measures overall, per department and per shift, from one aggregate."""
    return kpis.kpi_dashboard(read_job_records(spark, data_dir))





def write_report_tables_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headline KPI tables as datasets and list what was written (name, rows).

    Each table is read back from where it was written, so the row counts
    check the round trip.
    """
    jobs = read_job_records(spark, data_dir)
    tables = {
        "kpi_dashboard": kpis.kpi_dashboard(jobs),
        "adherence_by_department": kpis.adherence_by(jobs, "department"),
        "monthly_quantity": kpis.monthly_quantity(jobs),
    }
    out = storage.location(spark, "report_tables", storage.input_tag(table_path(data_dir, "job_records")))
    paths = write_report_tables(tables, out)
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n, p in paths.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
