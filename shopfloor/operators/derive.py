"""Per-job derived measures, and the row filters built on them.

``with_measures`` adds every derived column in one projection, so all later
operators share one scan and one ``Project``; columns a query never reads are
pruned by Catalyst. Besides the published measures it adds exact integer
companions (``lead_time_us``, ``capacity_util_cents``, ``resource_util_cents``)
so that means over any number of jobs can be summed without floating-point
drift, and NaN-free copies of the two score-like inputs (``score``,
``delay``) for aggregates that must skip NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.measures import (
    MICROS_PER_HOUR,
    clean,
    micros_between,
    on_time,
    pct_hundredths,
    segment_label,
    segment_order,
)
from shopfloor.schema import DELAY_CAUSES, NO_DELAY


MEASURE_COLUMNS = [
    "sched_duration_hrs", "actual_duration_hrs", "lead_time_us", "lead_time_hrs", "on_time",
    "capacity_util_cents", "capacity_util_pct", "resource_util_cents", "resource_util_pct",
    "month", "iso_week", "iso_year", "score", "delay", "segment_order", "sched_lead_time_hrs", "eff_segment",
]


def with_measures(jobs: DataFrame) -> DataFrame:
    """The job rows with all derived measures appended (one output row per input row).

    A table that already carries the measures (for example one written once
    for a whole report) is returned as it is, so they are derived only once.
    """
    if set(MEASURE_COLUMNS).issubset(jobs.columns):
        return jobs
    lead_us = micros_between("scheduled_start", "actual_end")
    cap_c = pct_hundredths("actual_qty", "machine_capacity")
    res_c = pct_hundredths("workers_assigned", "max_workers")
    return (
        jobs.withColumns(
            {
                "sched_duration_hrs": micros_between("scheduled_start", "scheduled_end") / float(MICROS_PER_HOUR),
                "actual_duration_hrs": micros_between("actual_start", "actual_end") / float(MICROS_PER_HOUR),
                "lead_time_us": lead_us,
                "lead_time_hrs": lead_us / float(MICROS_PER_HOUR),
                "on_time": on_time(),
                "capacity_util_cents": cap_c,
                "capacity_util_pct": cap_c / 100.0,
                "resource_util_cents": res_c,
                "resource_util_pct": res_c / 100.0,
                "month": F.date_format("scheduled_start", "yyyy-MM"),
                "iso_week": F.weekofyear("scheduled_start"),
                "iso_year": F.extract(F.lit("YEAROFWEEK"), F.col("scheduled_start")).cast("int"),
                "score": clean("efficiency_score"),
                "delay": clean("delay_hours"),
                "segment_order": segment_order("efficiency_score"),
            }
        )
        .withColumn("sched_lead_time_hrs", F.col("sched_duration_hrs"))
        .withColumn("eff_segment", segment_label("segment_order"))
    )


def derive_job_measures(jobs: DataFrame) -> DataFrame:
    """Per-job measures: durations, lead time, on-time flag, utilizations, month, ISO week, band."""
    return with_measures(jobs).select(
        "job_id",
        "sched_duration_hrs",
        "actual_duration_hrs",
        "lead_time_hrs",
        "on_time",
        "capacity_util_pct",
        "resource_util_pct",
        "month",
        "iso_week",
        "eff_segment",
        "segment_order",
    )


def is_attributed(reason: Column | str = "delay_reason") -> Column:
    """Reason other than exactly 'No Delay'; a null reason counts as attributed."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return ~r.eqNullSafe(F.lit(NO_DELAY))


def is_positive_delay(delay: Column | str = "delay_hours") -> Column:
    """Start delay above zero; null and NaN do not pass."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return (d > 0) & ~F.isnan(d)


def late_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs that did not end by their planned end, unfinished ones included."""
    return jobs.where(~on_time()).select(
        "job_id", "machine_id", "department", "shift", "scheduled_end", "actual_end",
        "delay_hours", "delay_reason", "exported_at",
    )


def positive_delay_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs whose start delay is above zero hours."""
    return jobs.where(is_positive_delay()).select(
        "job_id", "department", "delay_hours", "delay_reason", "efficiency_score"
    )


def attributed_delay_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs whose reason is anything but exactly 'No Delay', null reasons included."""
    return jobs.where(is_attributed()).select(
        "job_id", "department", "delay_hours", "delay_reason", "efficiency_score"
    )


def delay_efficiency_points(jobs: DataFrame, causes: list[str] | None = None) -> DataFrame:
    """Delay and efficiency per job, for the named causes only (exact text)."""
    causes = DELAY_CAUSES if causes is None else causes
    return jobs.where(F.col("delay_reason").isin(causes)).select(
        "job_id", "delay_reason", "delay_hours", "efficiency_score"
    )


def department_scores(jobs: DataFrame, departments: list[str] | None = None) -> DataFrame:
    """Efficiency scores with their department, optionally for listed departments only."""
    cond = F.col("department").isNotNull() & clean("efficiency_score").isNotNull()
    if departments is not None:
        cond = cond & F.col("department").isin(departments)
    return jobs.where(cond).select("job_id", "department", "efficiency_score")


def duration_comparison(jobs: DataFrame) -> DataFrame:
    """Planned and observed duration per job, tagged by the end-time test."""
    m = with_measures(jobs)
    return m.select(
        "job_id",
        "sched_duration_hrs",
        "actual_duration_hrs",
        F.when(F.col("on_time"), "On-Time").otherwise("Late").alias("status"),
    )
