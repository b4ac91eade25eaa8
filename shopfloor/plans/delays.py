"""Delay root-cause queries: filters, cause statistics, Pareto, matrices, regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import delays, derive, distributions, matrices
from shopfloor.operators import records as rec
from shopfloor.plans.records import ANALYSIS_READY_JOBS_SQL
from shopfloor.plans.sqltext import JOBS
from shopfloor.sources import read_job_records


def positive_delay_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose start delay is above zero hours."""
    return derive.positive_delay_jobs(read_job_records(spark, data_dir))


POSITIVE_DELAY_JOBS_SQL = (
    "SELECT job_id, department, delay_hours, delay_reason, efficiency_score FROM job_records "
    "WHERE delay_hours > 0 AND NOT isnan(delay_hours)"
)


def attributed_delay_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose delay reason is anything other than exactly No Delay, nulls included."""
    return derive.attributed_delay_jobs(read_job_records(spark, data_dir))


ATTRIBUTED_DELAY_JOBS_SQL = (
    "SELECT job_id, department, delay_hours, delay_reason, efficiency_score FROM job_records "
    "WHERE delay_reason IS DISTINCT FROM 'No Delay'"
)


def delay_efficiency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay hours and efficiency per job for the five named delay causes."""
    return derive.delay_efficiency_points(read_job_records(spark, data_dir))


DELAY_EFFICIENCY_POINTS_SQL = (
    "SELECT job_id, delay_reason, delay_hours, efficiency_score FROM job_records WHERE delay_reason IN "
    "('Material Shortage', 'Machine Breakdown', 'Labour Absence', 'Power Outage', 'Quality Rework')"
)


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of the positive start delays."""
    return delays.delay_summary(read_job_records(spark, data_dir))


DELAY_SUMMARY_SQL = (
    "SELECT avg(delay_hours) AS avg_delay_hrs, median(delay_hours) AS median_delay_hrs FROM job_records "
    "WHERE delay_hours > 0 AND NOT isnan(delay_hours)"
)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of positive start delays, 25 bins, empty bins kept."""
    return distributions.delay_histogram(read_job_records(spark, data_dir))


DELAY_HISTOGRAM_SQL = (
    "WITH v AS (SELECT delay_hours AS x FROM job_records WHERE delay_hours > 0 AND NOT isnan(delay_hours)), "
    "st0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v HAVING count(*) > 0), "
    "st AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
    "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st0), "
    "a AS (SELECT x, lo, hi, (hi - lo) / 25 AS w, "
    "least(CAST(floor((x - lo) / (hi - lo) * 25) AS INTEGER), 24) AS i0 FROM v, st), "
    "b AS (SELECT *, CASE WHEN x < lo + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM a), "
    "c AS (SELECT CASE WHEN i1 < 24 AND x >= lo + (i1 + 1) * w THEN i1 + 1 ELSE i1 END AS bin FROM b), "
    "n AS (SELECT bin, count(*) AS k FROM c GROUP BY bin) "
    "SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 25) AS lower_hrs, "
    "CASE WHEN g.bin = 24 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 25) END AS upper_hrs, "
    "CAST(coalesce(n.k, 0) AS BIGINT) AS job_count FROM st, range(25) g(bin) LEFT JOIN n ON n.bin = g.bin"
)


def delay_cause_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delay cause: job count, mean delay and total delay hours."""
    return delays.delay_cause_stats(read_job_records(spark, data_dir))


DELAY_CAUSE_STATS_SQL = JOBS + (
    "SELECT delay_reason, count(job_id) AS job_count, avg(delay) AS avg_delay_hrs, "
    "coalesce(sum(delay), 0e0) AS total_delay_hrs FROM jobs "
    "WHERE delay_reason IS NOT NULL AND delay_reason <> 'No Delay' GROUP BY delay_reason"
)


def causes_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay causes ranked by job count, most frequent first."""
    return delays.causes_by_count(delays.delay_cause_stats(read_job_records(spark, data_dir)))


CAUSES_BY_COUNT_SQL = (
    "WITH s AS (" + DELAY_CAUSE_STATS_SQL + ") SELECT CAST(row_number() OVER (ORDER BY job_count DESC, "
    "delay_reason) AS INTEGER) AS position, delay_reason, job_count, avg_delay_hrs, total_delay_hrs FROM s"
)


def delay_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of delay causes by job count, flagging the vital few (80%)."""
    return delays.delay_pareto(delays.delay_cause_stats(read_job_records(spark, data_dir)))


DELAY_PARETO_SQL = (
    "WITH s AS (" + DELAY_CAUSE_STATS_SQL + "), r AS (SELECT delay_reason, job_count, "
    "row_number() OVER (ORDER BY job_count DESC, delay_reason) AS position, "
    "sum(job_count) OVER (ORDER BY job_count DESC, delay_reason ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through, "
    "sum(job_count) OVER () AS total FROM s) "
    "SELECT CAST(position AS INTEGER) AS position, delay_reason, job_count, through * 1e2 / nullif(total, 0) AS cumulative_pct, "
    "coalesce((through - job_count) * 1e2 / nullif(total, 0), 0) < 80 AS vital_few FROM r"
)


def department_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of delay causes per department, empty cells zero."""
    return matrices.department_cause_counts(read_job_records(spark, data_dir))


DEPARTMENT_CAUSE_COUNTS_SQL = (
    "WITH r AS (SELECT department, delay_reason FROM job_records WHERE department IS NOT NULL "
    "AND delay_reason IS NOT NULL AND delay_reason <> 'No Delay'), "
    "c AS (SELECT department, delay_reason, count(*) AS n FROM r GROUP BY 1, 2), "
    "d AS (SELECT DISTINCT department FROM r), e AS (SELECT DISTINCT delay_reason FROM r) "
    "SELECT d.department, e.delay_reason, CAST(coalesce(c.n, 0) AS BIGINT) AS job_count FROM d CROSS JOIN e "
    "LEFT JOIN c ON c.department = d.department AND c.delay_reason = e.delay_reason"
)


def department_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delay cause's percentage of its department's delayed rows."""
    return matrices.department_cause_share(matrices.department_cause_counts(read_job_records(spark, data_dir)))


DEPARTMENT_CAUSE_SHARE_SQL = (
    "WITH c AS (" + DEPARTMENT_CAUSE_COUNTS_SQL + ") SELECT department, delay_reason, "
    "coalesce(job_count * 1e2 / nullif(sum(job_count) OVER (PARTITION BY department), 0), 0) AS share_pct FROM c"
)


def department_cause_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share bounds of delay causes within each department, causes in name order."""
    return matrices.department_cause_stack(matrices.department_cause_counts(read_job_records(spark, data_dir)))


DEPARTMENT_CAUSE_STACK_SQL = (
    "WITH c AS (" + DEPARTMENT_CAUSE_COUNTS_SQL + "), r AS (SELECT department, delay_reason, job_count, "
    "sum(job_count) OVER (PARTITION BY department ORDER BY delay_reason ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS through, sum(job_count) OVER (PARTITION BY department) AS total FROM c) "
    "SELECT department, delay_reason, coalesce((through - job_count) * 1e2 / nullif(total, 0), 0) AS lower_pct, "
    "coalesce(through * 1e2 / nullif(total, 0), 0) AS upper_pct FROM r"
)


def delay_efficiency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of efficiency on delay over attributed-delay jobs."""
    return distributions.delay_efficiency_regression(read_job_records(spark, data_dir))


def delay_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted efficiency at 100 evenly spaced delays from zero to the largest attributed delay."""
    return distributions.delay_efficiency_trend(read_job_records(spark, data_dir))


def delay_efficiency_regression_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay-to-efficiency fit per department."""
    return distributions.delay_efficiency_regression_by_department(read_job_records(spark, data_dir))


def delay_cause_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay cause statistics per machine."""
    return delays.delay_cause_by_machine(read_job_records(spark, data_dir))


DELAY_CAUSE_BY_MACHINE_SQL = JOBS + (
    "SELECT machine_id, delay_reason, count(*) AS job_count, coalesce(sum(delay), 0e0) AS total_delay_hrs, "
    "avg(delay) AS avg_delay_hrs FROM jobs WHERE machine_id IS NOT NULL AND delay_reason IS NOT NULL "
    "AND delay_reason <> 'No Delay' GROUP BY 1, 2"
)


def top_machines_by_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five machines with the most total positive start-delay hours."""
    return delays.top_machines_by_delay_hours(read_job_records(spark, data_dir))


TOP_MACHINES_BY_DELAY_HOURS_SQL = (
    "WITH m AS (SELECT machine_id, coalesce(sum(delay_hours) FILTER (WHERE delay_hours > 0 AND NOT isnan(delay_hours)), 0e0) "
    "AS total_delay_hrs, count_if(delay_hours > 0 AND NOT isnan(delay_hours)) AS delayed_jobs FROM job_records "
    "WHERE machine_id IS NOT NULL GROUP BY 1), r AS (SELECT CAST(row_number() OVER (ORDER BY total_delay_hrs DESC, "
    "machine_id) AS INTEGER) AS rank, machine_id, total_delay_hrs, delayed_jobs FROM m) SELECT * FROM r WHERE rank <= 5"
)


def delay_reason_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay reason texts that differ only in case or whitespace, with their row counts."""
    return delays.delay_reason_variants(read_job_records(spark, data_dir))


DELAY_REASON_VARIANTS_SQL = (
    "WITH t AS (SELECT delay_reason, count(*) AS job_count, "
    "trim(regexp_replace(lower(delay_reason), '[ \\t\\r\\n]+', ' ', 'g')) AS cause_key "
    "FROM job_records WHERE delay_reason IS NOT NULL GROUP BY delay_reason), "
    "k AS (SELECT cause_key, count(*) AS variant_count FROM t GROUP BY cause_key HAVING count(*) >= 2) "
    "SELECT cause_key, delay_reason, job_count, variant_count FROM t JOIN k USING (cause_key)"
)


def delay_cause_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many late jobs each delay cause would give back if they had started as planned."""
    return delays.delay_cause_payoff(rec.analysis_ready_jobs(rec.current_jobs(read_job_records(spark, data_dir))))


DELAY_CAUSE_PAYOFF_SQL = (
    "WITH j AS (SELECT *, coalesce(actual_end <= scheduled_end, false) AS on_time FROM (" + ANALYSIS_READY_JOBS_SQL + ")), "
    "c AS (SELECT delay_reason, count_if(NOT on_time) AS late_jobs, count_if(NOT on_time AND actual_start > scheduled_start "
    "AND actual_end - actual_start <= scheduled_end - scheduled_start) AS recovered_jobs "
    "FROM j WHERE delay_reason <> 'No Delay' GROUP BY 1) "
    "SELECT CAST(row_number() OVER w AS INTEGER) AS position, delay_reason, late_jobs, recovered_jobs, "
    "((SELECT count_if(on_time) FROM j) + sum(recovered_jobs) OVER w) * 1e2 / (SELECT count(*) FROM j) AS on_time_pct_if_fixed "
    "FROM c WINDOW w AS (ORDER BY recovered_jobs DESC, delay_reason)"
)
