"""Schedule adherence queries: on-time rates, late jobs, durations, monthly units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import derive, delays, kpis, lateness, machines
from shopfloor.operators import records as rec
from shopfloor.plans.records import CURRENT_JOBS_SQL
from shopfloor.plans.sqltext import JOBS, rounded_ratio
from shopfloor.sources import read_job_records


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all jobs that ended by their planned end, as a percentage."""
    return kpis.on_time_rate(read_job_records(spark, data_dir))


ON_TIME_RATE_SQL = JOBS + "SELECT count_if(on_time) * 1e2 / nullif(count(*), 0) AS on_time_pct FROM jobs"


def avg_delay_late_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean start delay of the jobs that ended late."""
    return kpis.avg_delay_late_jobs(read_job_records(spark, data_dir))


AVG_DELAY_LATE_JOBS_SQL = JOBS + "SELECT avg(delay) FILTER (WHERE NOT on_time) AS avg_delay_hrs FROM jobs"


def adherence_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time percentage per department, one decimal place."""
    return kpis.adherence_by(read_job_records(spark, data_dir), "department")


def _adherence_sql(key: str) -> str:
    return (
        JOBS
        + f"SELECT {key}, {rounded_ratio('count_if(on_time) * 100', 'count(*)', 1)} AS on_time_pct "
        + f"FROM jobs WHERE {key} IS NOT NULL GROUP BY {key}"
    )


ADHERENCE_BY_DEPARTMENT_SQL = _adherence_sql("department")


def adherence_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time percentage per shift, one decimal place."""
    return kpis.adherence_by(read_job_records(spark, data_dir), "shift")


ADHERENCE_BY_SHIFT_SQL = _adherence_sql("shift")


def adherence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's rounded on-time rate graded on_target, watch or critical."""
    return kpis.adherence_status(kpis.adherence_by(read_job_records(spark, data_dir), "department"))


ADHERENCE_STATUS_SQL = (
    "WITH a AS (" + ADHERENCE_BY_DEPARTMENT_SQL + ") SELECT department, on_time_pct, "
    "CASE WHEN on_time_pct >= 70 THEN 'on_target' WHEN on_time_pct >= 55 THEN 'watch' ELSE 'critical' END AS status FROM a"
)


def departments_by_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by rounded on-time rate, lowest first."""
    return delays.departments_by_adherence(kpis.adherence_by(read_job_records(spark, data_dir), "department"))


DEPARTMENTS_BY_ADHERENCE_SQL = (
    "WITH a AS (" + ADHERENCE_BY_DEPARTMENT_SQL + ") SELECT CAST(row_number() OVER "
    "(ORDER BY on_time_pct, department) AS INTEGER) AS position, department, on_time_pct FROM a"
)


def monthly_adherence_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate and job count per department and month of planned start."""
    return kpis.monthly_adherence_by_department(read_job_records(spark, data_dir))


MONTHLY_ADHERENCE_BY_DEPARTMENT_SQL = JOBS + (
    "SELECT department, month, count(*) AS job_count, count_if(on_time) AS on_time_jobs, "
    "count_if(on_time) * 1e2 / count(*) AS on_time_pct FROM jobs "
    "WHERE department IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2"
)


def weekly_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate per ISO year and ISO week of planned start."""
    return kpis.weekly_adherence(read_job_records(spark, data_dir))


WEEKLY_ADHERENCE_SQL = JOBS + (
    "SELECT iso_year, iso_week, count(*) AS job_count, count_if(on_time) * 1e2 / count(*) AS on_time_pct "
    "FROM jobs WHERE scheduled_start IS NOT NULL GROUP BY 1, 2"
)


def late_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that did not end by their planned end, unfinished ones included."""
    return derive.late_jobs(read_job_records(spark, data_dir))


LATE_JOBS_SQL = (
    "SELECT job_id, machine_id, department, shift, scheduled_end, actual_end, delay_hours, delay_reason, "
    "exported_at FROM job_records WHERE NOT coalesce(actual_end <= scheduled_end, false)"
)


def duration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned versus observed duration per job, tagged On-Time or Late."""
    return derive.duration_comparison(read_job_records(spark, data_dir))


DURATION_COMPARISON_SQL = JOBS + (
    "SELECT job_id, sched_duration_hrs, actual_duration_hrs, "
    "CASE WHEN on_time THEN 'On-Time' ELSE 'Late' END AS status FROM jobs"
)


def duration_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest planned and observed durations, and the larger plus one hour."""
    return kpis.duration_extent(read_job_records(spark, data_dir))


DURATION_EXTENT_SQL = JOBS + (
    "SELECT max(sched_duration_hrs) AS max_sched_hrs, max(actual_duration_hrs) AS max_actual_hrs, "
    "greatest(max(sched_duration_hrs), max(actual_duration_hrs)) + 1 AS extent_hrs FROM jobs"
)


def monthly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned and made units per month of planned start."""
    return kpis.monthly_quantity(read_job_records(spark, data_dir))


MONTHLY_QUANTITY_SQL = JOBS + (
    "SELECT month, CAST(coalesce(sum(scheduled_qty), 0) AS BIGINT) AS scheduled_qty, "
    "CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS actual_qty FROM jobs WHERE month IS NOT NULL GROUP BY month"
)


def machine_overlap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current jobs whose observed run overlaps an earlier run on the same machine."""
    return machines.machine_overlaps(rec.current_jobs(read_job_records(spark, data_dir)))


MACHINE_OVERLAP_INTERVALS_SQL = (
    "WITH c AS (" + CURRENT_JOBS_SQL + "), r AS (SELECT machine_id, job_id, actual_start, actual_end FROM c "
    "WHERE machine_id IS NOT NULL AND actual_start IS NOT NULL AND actual_end IS NOT NULL AND actual_end > actual_start), "
    "w AS (SELECT *, max(actual_end) OVER (PARTITION BY machine_id ORDER BY actual_start, actual_end, job_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overlapped_until FROM r) "
    "SELECT machine_id, job_id, actual_start, actual_end, overlapped_until, "
    "(epoch_us(least(overlapped_until, actual_end)) - epoch_us(actual_start)) / 3.6e9 AS overlap_hrs "
    "FROM w WHERE overlapped_until > actual_start"
)


def machine_busy_hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and planned busy hours per machine and day, time under several runs counted once."""
    return machines.machine_busy_hours_by_day(rec.current_jobs(read_job_records(spark, data_dir)))


# Covered time is counted at every start or end of a run: the time since the point before it, if any run was open.
MACHINE_BUSY_HOURS_BY_DAY_SQL = (
    "WITH c AS (" + CURRENT_JOBS_SQL + "), r AS (SELECT machine_id, true AS observed, actual_start AS s, actual_end AS e FROM c "
    "UNION ALL SELECT machine_id, false, scheduled_start, scheduled_end FROM c), "
    "d AS (SELECT machine_id, observed, unnest(range(date_trunc('day', s)::TIMESTAMP, e, INTERVAL 1 DAY)) AS day, s, e FROM r "
    "WHERE machine_id IS NOT NULL AND e > s), "
    "p AS (SELECT machine_id, observed, day, greatest(s, day) AS ts, 1 AS step FROM d "
    "UNION ALL SELECT machine_id, observed, day, least(e, day + INTERVAL 1 DAY), -1 FROM d), "
    "q AS (SELECT machine_id, observed, day, ts, sum(step) AS step FROM p GROUP BY ALL), "
    "o AS (SELECT *, sum(step) OVER w AS open, lead(ts) OVER w AS next FROM q "
    "WINDOW w AS (PARTITION BY machine_id, observed, day ORDER BY ts)) "
    "SELECT machine_id, CAST(day AS DATE) AS day, "
    "coalesce(sum(epoch_us(next) - epoch_us(ts)) FILTER (WHERE observed AND open > 0), 0) / 3.6e9 AS busy_hrs, "
    "coalesce(sum(epoch_us(next) - epoch_us(ts)) FILTER (WHERE NOT observed AND open > 0), 0) / 3.6e9 AS planned_busy_hrs "
    "FROM o GROUP BY 1, 2"
)


def late_job_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each upcoming job ends late, from what is known when it is planned."""
    return lateness.late_job_risk(rec.current_jobs(read_job_records(spark, data_dir)))


def promised_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each upcoming job, a finish time that can be promised: 95 of 100 jobs end by theirs."""
    return lateness.promised_finish_times(rec.current_jobs(read_job_records(spark, data_dir)))


def rolling_on_time_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing four-week on-time rate per department, week by week of planned start."""
    return kpis.rolling_on_time_by_department(read_job_records(spark, data_dir))


ROLLING_ON_TIME_BY_DEPARTMENT_SQL = JOBS + (
    ", w AS (SELECT department, CAST(date_trunc('week', scheduled_start) AS DATE) AS week_start, count(*) AS job_count, "
    "count(*) FILTER (WHERE on_time) AS on_time_jobs FROM jobs "
    "WHERE department IS NOT NULL AND scheduled_start IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, sum(job_count) OVER t AS trailing_jobs, sum(on_time_jobs) OVER t AS trailing_on_time_jobs FROM w "
    "WINDOW t AS (PARTITION BY department ORDER BY week_start - DATE '1970-01-01' RANGE BETWEEN 21 PRECEDING AND CURRENT ROW)) "
    "SELECT department, week_start, job_count, on_time_jobs, trailing_jobs, trailing_on_time_jobs, "
    "trailing_on_time_jobs * 1e2 / trailing_jobs AS trailing_on_time_pct FROM r"
)
