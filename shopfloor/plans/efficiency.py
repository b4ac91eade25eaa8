"""Efficiency queries: summary, bands, shift comparison, density, box statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import derive, distributions, drivers, efficiency, kpis
from shopfloor.operators import records as rec
from shopfloor.plans.sqltext import BAND_LABELS, JOBS
from shopfloor.sources import read_job_records


def efficiency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and median of efficiency scores."""
    return kpis.efficiency_summary(read_job_records(spark, data_dir))


EFFICIENCY_SUMMARY_SQL = JOBS + (
    "SELECT avg(score) AS avg_efficiency, stddev_samp(score) AS std_efficiency, "
    "median(score) AS median_efficiency FROM jobs"
)


def efficiency_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean efficiency score per shift, unrounded."""
    return kpis.efficiency_by(read_job_records(spark, data_dir), "shift")


EFFICIENCY_BY_SHIFT_SQL = JOBS + "SELECT shift, avg(score) AS avg_efficiency FROM jobs WHERE shift IS NOT NULL GROUP BY shift"


def shifts_by_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts ranked by mean efficiency, lowest first."""
    return efficiency.shifts_by_efficiency(kpis.efficiency_by(read_job_records(spark, data_dir), "shift"))


SHIFTS_BY_EFFICIENCY_SQL = (
    "WITH s AS (" + EFFICIENCY_BY_SHIFT_SQL + ") SELECT CAST(row_number() OVER "
    "(ORDER BY avg_efficiency NULLS LAST, shift) AS INTEGER) AS position, shift, avg_efficiency FROM s"
)


def shift_efficiency_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shifts whose mean efficiency is at or above the mean over all jobs."""
    return efficiency.shift_efficiency_vs_overall(read_job_records(spark, data_dir))


SHIFT_EFFICIENCY_VS_OVERALL_SQL = (
    "WITH s AS (" + EFFICIENCY_BY_SHIFT_SQL + "), o AS (" + JOBS + "SELECT avg(score) AS overall_efficiency FROM jobs) "
    "SELECT shift, avg_efficiency, overall_efficiency, avg_efficiency >= overall_efficiency AS at_or_above "
    "FROM s CROSS JOIN o"
)

_BANDS_SQL = "(SELECT * FROM (VALUES (1), (2), (3), (4)) t(segment_order))"


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job count per efficiency band, always four rows."""
    return efficiency.segment_counts(read_job_records(spark, data_dir))


SEGMENT_COUNTS_SQL = JOBS + (
    f", c AS (SELECT segment_order, count(*) AS n FROM jobs WHERE segment_order IS NOT NULL GROUP BY 1) "
    f"SELECT CAST(b.segment_order AS INTEGER) AS segment_order, {BAND_LABELS.replace('segment_order', 'b.segment_order')} "
    f"AS eff_segment, CAST(coalesce(c.n, 0) AS BIGINT) AS job_count FROM {_BANDS_SQL} b "
    "LEFT JOIN c ON c.segment_order = b.segment_order"
)


def segments_in_band_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency band counts in band order."""
    return efficiency.segments_in_band_order(efficiency.segment_counts(read_job_records(spark, data_dir)))


SEGMENTS_IN_BAND_ORDER_SQL = (
    "WITH s AS (" + SEGMENT_COUNTS_SQL + ") SELECT segment_order AS position, eff_segment, job_count FROM s"
)


def segment_share_of_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's job count as a share of all jobs."""
    return efficiency.segment_share_of_all(read_job_records(spark, data_dir))


SEGMENT_SHARE_OF_ALL_SQL = (
    "WITH s AS (" + SEGMENT_COUNTS_SQL + ") SELECT eff_segment, job_count, "
    "job_count * 1e2 / nullif((SELECT count(*) FROM job_records), 0) AS pct_of_all FROM s"
)


def segment_share_of_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's job count as a share of banded jobs; sums to 100."""
    return efficiency.segment_share_of_banded(read_job_records(spark, data_dir))


SEGMENT_SHARE_OF_BANDED_SQL = (
    "WITH s AS (" + SEGMENT_COUNTS_SQL + ") SELECT eff_segment, job_count, "
    "job_count * 1e2 / nullif(sum(job_count) OVER (), 0) AS pct_of_banded FROM s"
)


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency scores of each band that holds more than one job."""
    return efficiency.segment_scores(read_job_records(spark, data_dir))


SEGMENT_SCORES_SQL = JOBS + (
    "SELECT job_id, eff_segment, efficiency_score FROM jobs WHERE segment_order IN "
    "(SELECT segment_order FROM jobs WHERE segment_order IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)"
)


def department_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency scores sliced by department (all departments)."""
    return derive.department_scores(read_job_records(spark, data_dir))


DEPARTMENT_SCORES_SQL = (
    "SELECT job_id, department, efficiency_score FROM job_records "
    "WHERE department IS NOT NULL AND efficiency_score IS NOT NULL AND NOT isnan(efficiency_score)"
)


def efficiency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of efficiency scores per band, 200 points per band."""
    return distributions.efficiency_density(read_job_records(spark, data_dir))


_DENSITY_BODY = (
    ", st AS (SELECT {g} count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi "
    "FROM v GROUP BY ALL HAVING count(*) >= 2 AND max(x) > min(x)), "
    "grid AS (SELECT st.*, p.point, CASE WHEN p.point = 199 THEN hi ELSE lo + p.point * ((hi - lo) / 199) END AS gx "
    "FROM st, range(200) p(point)) "
    "SELECT {gsel} CAST(grid.point AS INTEGER) AS point, gx AS x, "
    "sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h))) / (n * h * sqrt(2 * pi())) AS density "
    "FROM grid JOIN v ON {on} GROUP BY {gsel} grid.point, gx, n, h"
)

EFFICIENCY_DENSITY_SQL = JOBS + (
    ", v AS (SELECT eff_segment, score AS x FROM jobs WHERE eff_segment IS NOT NULL AND score IS NOT NULL)"
    + _DENSITY_BODY.format(g="eff_segment,", gsel="grid.eff_segment,", on="grid.eff_segment = v.eff_segment")
)


def efficiency_density_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of all efficiency scores together, 200 points."""
    return distributions.efficiency_density_pooled(read_job_records(spark, data_dir))


EFFICIENCY_DENSITY_POOLED_SQL = JOBS + (
    ", v AS (SELECT score AS x FROM jobs WHERE score IS NOT NULL)"
    + _DENSITY_BODY.format(g="", gsel="", on="true")
)


def efficiency_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts of efficiency per department."""
    return distributions.efficiency_box_stats(derive.department_scores(read_job_records(spark, data_dir)))


_FENCES_SQL = (
    "WITH s AS (" + DEPARTMENT_SCORES_SQL + "), q AS (SELECT department, quantile_cont(efficiency_score, 0.25) AS q1, "
    "quantile_cont(efficiency_score, 0.5) AS median, quantile_cont(efficiency_score, 0.75) AS q3 FROM s GROUP BY 1), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q) "
)

EFFICIENCY_BOX_STATS_SQL = _FENCES_SQL + (
    "SELECT f.department, q1, median, q3, least(q1, min(x) FILTER (WHERE x >= lf)) AS whisker_low, "
    "greatest(q3, max(x) FILTER (WHERE x <= hf)) AS whisker_high, count_if(x < lf OR x > hf) AS outlier_count "
    "FROM f JOIN (SELECT department, efficiency_score AS x FROM s) s2 ON s2.department = f.department "
    "GROUP BY f.department, q1, median, q3"
)


def efficiency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose efficiency lies strictly outside their department's Tukey fences."""
    return distributions.efficiency_outliers(derive.department_scores(read_job_records(spark, data_dir)))


EFFICIENCY_OUTLIERS_SQL = _FENCES_SQL + (
    "SELECT s.job_id, s.department, s.efficiency_score FROM s JOIN f ON s.department = f.department "
    "WHERE s.efficiency_score < lf OR s.efficiency_score > hf"
)


def approx_efficiency_quantiles_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based efficiency quartiles and P90 per machine, with exact counts."""
    return kpis.approx_efficiency_quantiles_by(read_job_records(spark, data_dir), "machine_id")


def efficiency_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the spread in efficiency comes from delay, machine, department, shift or crew, adjusted for the others."""
    return drivers.efficiency_drivers(rec.analysis_ready_jobs(rec.current_jobs(read_job_records(spark, data_dir))))
