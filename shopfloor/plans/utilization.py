"""Capacity, crew, lead-time and machine effectiveness queries, and the two utilization matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import kpis, machines, matrices
from shopfloor.operators import records as rec
from shopfloor.plans.records import CURRENT_JOBS_SQL
from shopfloor.plans.sqltext import JOBS, rounded_ratio
from shopfloor.sources import read_job_records
from shopfloor.sources.tables import read_job_inspections, read_job_stops


def capacity_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the per-job capacity utilization percentages."""
    return kpis.capacity_overall(read_job_records(spark, data_dir))


CAPACITY_OVERALL_SQL = JOBS + "SELECT sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS avg_capacity_pct FROM jobs"


def _mean_rounded_sql(key: str, cents: str, alias: str) -> str:
    return (
        JOBS
        + f"SELECT {key}, {rounded_ratio(f'sum({cents})', f'count({cents}) * 100', 1)} AS {alias} "
        + f"FROM jobs WHERE {key} IS NOT NULL GROUP BY {key}"
    )


def capacity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capacity utilization per department, one decimal place."""
    return kpis.capacity_by(read_job_records(spark, data_dir), "department")


CAPACITY_BY_DEPARTMENT_SQL = _mean_rounded_sql("department", "capacity_util_cents", "avg_capacity_pct")


def capacity_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capacity utilization per machine, one decimal place."""
    return kpis.capacity_by(read_job_records(spark, data_dir), "machine_id")


CAPACITY_BY_MACHINE_SQL = _mean_rounded_sql("machine_id", "capacity_util_cents", "avg_capacity_pct")


def capacity_by_machine_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capacity utilization and units made per machine and month."""
    return kpis.capacity_by_machine_month(read_job_records(spark, data_dir))


CAPACITY_BY_MACHINE_MONTH_SQL = JOBS + (
    "SELECT machine_id, month, count(*) AS job_count, "
    "sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS avg_capacity_pct, "
    "CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS actual_qty FROM jobs "
    "WHERE machine_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2"
)


def resource_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the per-job crew utilization percentages."""
    return kpis.resource_overall(read_job_records(spark, data_dir))


RESOURCE_OVERALL_SQL = JOBS + "SELECT sum(resource_util_cents) / count(resource_util_cents) / 1e2 AS avg_resource_pct FROM jobs"


def resource_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean crew utilization per shift, one decimal place."""
    return kpis.resource_by(read_job_records(spark, data_dir), "shift")


RESOURCE_BY_SHIFT_SQL = _mean_rounded_sql("shift", "resource_util_cents", "avg_resource_pct")


def resource_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean crew utilization per department, one decimal place."""
    return kpis.resource_by(read_job_records(spark, data_dir), "department")


RESOURCE_BY_DEPARTMENT_SQL = _mean_rounded_sql("department", "resource_util_cents", "avg_resource_pct")


def resource_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean crew utilization per department and shift, empty cells absent."""
    return matrices.resource_matrix(read_job_records(spark, data_dir))


RESOURCE_MATRIX_SQL = JOBS + (
    "SELECT department, shift, sum(resource_util_cents) / count(resource_util_cents) / 1e2 AS avg_resource_pct "
    "FROM jobs WHERE department IS NOT NULL AND shift IS NOT NULL AND resource_util_cents IS NOT NULL GROUP BY 1, 2"
)


def capacity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capacity utilization per machine and department, empty cells zero."""
    return matrices.capacity_matrix(read_job_records(spark, data_dir))


CAPACITY_MATRIX_SQL = JOBS + (
    ", cells AS (SELECT machine_id, department, sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS v "
    "FROM jobs WHERE machine_id IS NOT NULL AND department IS NOT NULL AND capacity_util_cents IS NOT NULL GROUP BY 1, 2), "
    "m AS (SELECT DISTINCT machine_id FROM cells), d AS (SELECT DISTINCT department FROM cells) "
    "SELECT m.machine_id, d.department, coalesce(c.v, 0e0) AS avg_capacity_pct FROM m CROSS JOIN d "
    "LEFT JOIN cells c ON c.machine_id = m.machine_id AND c.department = d.department"
)


def lead_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and 95th percentile of lead time over all jobs."""
    return kpis.lead_time_summary(read_job_records(spark, data_dir))


LEAD_TIME_SUMMARY_SQL = JOBS + (
    "SELECT avg(lead_time_hrs) AS avg_lead_hrs, quantile_cont(lead_time_hrs, 0.5) AS p50_lead_hrs, "
    "quantile_cont(lead_time_hrs, 0.95) AS p95_lead_hrs FROM jobs"
)


def lead_time_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lead time per department, two decimal places."""
    return kpis.lead_time_by(read_job_records(spark, data_dir), "department")


LEAD_TIME_BY_DEPARTMENT_SQL = JOBS + (
    f"SELECT department, {rounded_ratio('sum(lead_time_us)', 'count(lead_time_us) * 3600000000', 2)} AS avg_lead_hrs "
    "FROM jobs WHERE department IS NOT NULL GROUP BY department"
)


def lead_time_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean, median and 95th-percentile lead time per department."""
    return kpis.lead_time_percentiles_by(read_job_records(spark, data_dir), "department")


LEAD_TIME_PERCENTILES_BY_DEPARTMENT_SQL = JOBS + (
    "SELECT department, count(*) AS job_count, avg(lead_time_hrs) AS avg_lead_hrs, "
    "quantile_cont(lead_time_hrs, 0.5) AS p50_lead_hrs, quantile_cont(lead_time_hrs, 0.95) AS p95_lead_hrs "
    "FROM jobs WHERE department IS NOT NULL AND lead_time_hrs IS NOT NULL GROUP BY department"
)


def approx_lead_time_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and P95 lead time per department, for very large tables."""
    return kpis.approx_lead_time_percentiles_by(read_job_records(spark, data_dir), "department")


def machine_oee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall equipment effectiveness per machine and month, to see which kind of loss holds a machine back."""
    current = rec.current_jobs(read_job_records(spark, data_dir))
    return machines.machine_oee(current, read_job_stops(spark, data_dir), read_job_inspections(spark, data_dir))


# Stopped time is counted at every start or end of a stop: the time up to the next such point, if any stop was open.
MACHINE_OEE_REPORT_SQL = (
    "WITH j AS (SELECT *, CASE WHEN actual_end > actual_start THEN epoch_us(actual_end) - epoch_us(actual_start) END AS run "
    "FROM (" + CURRENT_JOBS_SQL + ") WHERE machine_id IS NOT NULL AND scheduled_start IS NOT NULL), "
    "s AS (SELECT job_id, coalesce(planned, false) AS planned, greatest(stop_start, actual_start) AS a, least(stop_end, actual_end) AS b "
    "FROM job_stops JOIN j USING (job_id) WHERE run IS NOT NULL AND stop_end > stop_start), "
    "p AS (SELECT job_id, a AS ts, 1 AS step, planned::INT AS planned_step FROM s WHERE b > a "
    "UNION ALL SELECT job_id, b, -1, -planned::INT FROM s WHERE b > a), "
    "q AS (SELECT job_id, ts, sum(step) AS step, sum(planned_step) AS planned_step FROM p GROUP BY ALL), "
    "o AS (SELECT job_id, sum(step) OVER w AS open, sum(planned_step) OVER w AS planned_open, "
    "epoch_us(lead(ts) OVER w) - epoch_us(ts) AS us FROM q WINDOW w AS (PARTITION BY job_id ORDER BY ts)), "
    "t AS (SELECT job_id, coalesce(sum(us) FILTER (WHERE open > 0), 0) AS stopped, "
    "coalesce(sum(us) FILTER (WHERE planned_open > 0), 0) AS planned_stopped FROM o GROUP BY 1), "
    "i AS (SELECT job_id, sum(good_qty) AS good, sum(scrap_qty) AS scrap FROM (SELECT DISTINCT * FROM job_inspections "
    "WHERE good_qty IS NOT NULL AND scrap_qty IS NOT NULL) GROUP BY 1), "
    "m AS (SELECT machine_id, strftime(scheduled_start, '%Y-%m') AS month, count(*) AS job_count, "
    "coalesce(sum(run - coalesce(planned_stopped, 0)), 0) / 3.6e9 AS planned_hrs, "
    "coalesce(sum(run - coalesce(stopped, 0)), 0) / 3.6e9 AS run_hrs, "
    "CAST(coalesce(sum(good), 0) AS BIGINT) AS good_qty, CAST(coalesce(sum(scrap), 0) AS BIGINT) AS scrap_qty, "
    "avg(round_even(actual_qty * 1e2 / nullif(machine_capacity, 0), 2)) / 1e2 AS used "
    "FROM j LEFT JOIN t USING (job_id) LEFT JOIN i USING (job_id) GROUP BY 1, 2), "
    "f AS (SELECT *, run_hrs / nullif(planned_hrs, 0) AS availability, good_qty / nullif(good_qty + scrap_qty, 0) AS quality FROM m) "
    "SELECT * EXCLUDE (used, availability, quality), availability, used / nullif(availability, 0) AS performance, quality, "
    "availability * (used / nullif(availability, 0)) * quality AS oee FROM f"
)


def lateness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, the late hours of its jobs split into late starts, planned stops, faults and slow running."""
    return machines.lateness_breakdown(rec.current_jobs(read_job_records(spark, data_dir)), read_job_stops(spark, data_dir))


LATENESS_BREAKDOWN_SQL = (
    "WITH j AS (SELECT * FROM (" + CURRENT_JOBS_SQL + ") WHERE machine_id IS NOT NULL AND scheduled_start IS NOT NULL "
    "AND actual_start IS NOT NULL AND actual_end > scheduled_end), "
    "s AS (SELECT job_id, coalesce(planned, false)::INT AS planned, greatest(stop_start, actual_start) AS a, least(stop_end, actual_end) AS b "
    "FROM job_stops JOIN j USING (job_id) WHERE stop_end > stop_start), "
    "p AS (SELECT job_id, a AS ts, 1 AS step, planned FROM s WHERE b > a UNION ALL SELECT job_id, b, -1, -planned FROM s WHERE b > a), "
    "o AS (SELECT job_id, sum(sum(step)) OVER w AS open, sum(sum(planned)) OVER w AS planned_open, "
    "epoch_us(lead(ts) OVER w) - epoch_us(ts) AS us FROM p GROUP BY job_id, ts WINDOW w AS (PARTITION BY job_id ORDER BY ts)), "
    "t AS (SELECT job_id, coalesce(sum(us) FILTER (WHERE planned_open > 0), 0) AS planned_us, "
    "coalesce(sum(us) FILTER (WHERE open > 0 AND planned_open = 0), 0) AS fault_us FROM o GROUP BY 1) "
    "SELECT machine_id, count(*) AS late_jobs, sum(epoch_us(actual_end) - epoch_us(scheduled_end)) / 3.6e9 AS late_hrs, "
    "sum(epoch_us(actual_start) - epoch_us(scheduled_start)) / 3.6e9 AS start_delay_hrs, "
    "coalesce(sum(planned_us), 0) / 3.6e9 AS planned_stop_hrs, coalesce(sum(fault_us), 0) / 3.6e9 AS fault_hrs, "
    "sum(epoch_us(actual_end) - epoch_us(actual_start) - epoch_us(scheduled_end) + epoch_us(scheduled_start) "
    "- coalesce(planned_us, 0) - coalesce(fault_us, 0)) / 3.6e9 AS pace_hrs FROM j LEFT JOIN t USING (job_id) GROUP BY 1"
)
