"""The job event feed: folding events into job states, replans, delivery quality.

Delivery is at least once, so an event id may arrive more than once (as an
identical row). Every operator here first drops repeats by (job_id,
event_id): the feed is hash-partitioned by job id once, and the repeat
removal and the per-job fold both run inside that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.measures import MICROS_PER_HOUR, micros_between, on_time
from shopfloor.schema import JOB_ATTRIBUTES

STATE_COLUMNS = ["job_id", *JOB_ATTRIBUTES, "last_event_time", "last_event_type", "event_count"]


def _order() -> Column:
    return F.struct("event_time", "event_id")


def _has_value(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype == "double":
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def fold_aggregates(events: DataFrame) -> list[Column]:
    """Aggregates folding a job's events into its current state.

    Each attribute takes its value from the latest event (by event_time, then
    event_id) that sets it; NaN counts as unset. ``max`` skips nulls, which is
    how unset values are passed over. Value and order are one field, as these
    fields make up most of what is shuffled.
    """
    types = dict(events.dtypes)
    aggs = [
        F.max(F.when(_has_value(a, types[a]), F.struct("event_time", "event_id", F.col(a).alias("value"))))["value"].alias(a)
        for a in JOB_ATTRIBUTES
    ]
    aggs += [
        F.max("event_time").alias("last_event_time"),
        F.max_by("event_type", _order()).alias("last_event_type"),
        F.count(F.lit(1)).alias("event_count"),
    ]
    return aggs


def distinct_events(events: DataFrame) -> DataFrame:
    """The feed with repeated deliveries removed.

    The de-duplication is planned as an aggregate on (job_id, event_id): copies
    collapse inside each task, and the shuffle spreads even a job with a huge
    number of events over many tasks.
    """
    return events.dropDuplicates(["job_id", "event_id"])


def job_state_from_events(events: DataFrame) -> DataFrame:
    """One current-state row per job id, from the whole feed."""
    return distinct_events(events).groupBy("job_id").agg(*fold_aggregates(events)).select(*STATE_COLUMNS)


def replan_summary_by_department(events: DataFrame) -> DataFrame:
    """Per department: jobs planned, jobs replanned, mean move of the planned start."""
    ev = distinct_events(events)
    planned = F.when(F.col("event_type") == "planned", _order())
    replanned = F.when(F.col("event_type") == "replanned", _order())
    per_job = ev.groupBy("job_id").agg(
        F.max(F.when(F.col("event_type") == "planned", F.lit(True))).alias("_has_plan"),
        F.max(F.when(F.col("event_type") == "replanned", F.lit(True))).alias("_has_replan"),
        F.max_by("department", planned).alias("department"),
        F.max_by("scheduled_start", planned).alias("_plan_start"),
        F.max_by("scheduled_start", replanned).alias("_replan_start"),
    )
    jobs = per_job.where(F.col("_has_plan") & F.col("department").isNotNull())
    shift_hrs = micros_between("_plan_start", "_replan_start") / float(MICROS_PER_HOUR)
    return jobs.groupBy("department").agg(
        F.count(F.lit(1)).alias("planned_jobs"),
        F.count_if(F.coalesce(F.col("_has_replan"), F.lit(False))).alias("replanned_jobs"),
        F.avg(F.when(F.col("_has_replan"), shift_hrs)).alias("avg_start_shift_hrs"),
    )


def event_lateness_summary(events: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per day of event time: distinct events, rows, repeats, late arrivals, worst lateness.

    Repeats of an event id share its event time, so they share its day: a
    first aggregate per (day, event id) collapses them and a second one per
    day counts; both combine partially before their shuffle.
    """
    late_us = int(late_after_hours * MICROS_PER_HOUR)
    lateness_us = micros_between("event_time", "received_at")
    per_event = events.groupBy(F.to_date("event_time").alias("day"), "event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(lateness_us > late_us, F.lit(1)).otherwise(F.lit(0))).alias("_late"),
        F.max(F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_at"))).alias("_lat"),
    )
    return per_event.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("duplicate_deliveries"),
        F.sum("_late").cast("long").alias("late_events"),
        F.max("_lat").cast("long").alias("max_lateness_secs"),
    )


def daily_on_time_by_department(states: DataFrame) -> DataFrame:
    """Per department and day of actual end: finished jobs and on-time finishes."""
    done = states.where(F.col("actual_end").isNotNull() & F.col("department").isNotNull())
    return (
        done.groupBy("department", F.to_date("actual_end").alias("day"))
        .agg(F.count(F.lit(1)).alias("finished_jobs"), F.count_if(on_time()).alias("on_time_jobs"))
        .withColumn("on_time_pct", F.col("on_time_jobs") * 100.0 / F.col("finished_jobs"))
    )


def event_record_reconciliation(current: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each job's event-feed state with its current exported row."""
    a = current.select(
        "job_id", F.lit(True).alias("_r"),
        F.col("actual_end").alias("r_end"), F.col("actual_qty").alias("r_qty"), F.col("efficiency_score").alias("r_score"),
    )
    b = states.select(
        "job_id", F.lit(True).alias("_e"),
        F.col("actual_end").alias("e_end"), F.col("actual_qty").alias("e_qty"), F.col("efficiency_score").alias("e_score"),
    )
    j = a.join(b, "job_id", "full_outer")
    both = F.col("_r").isNotNull() & F.col("_e").isNotNull()
    return j.select(
        "job_id",
        F.col("_r").isNotNull().alias("in_records"),
        F.col("_e").isNotNull().alias("in_events"),
        F.when(both, F.col("r_end").eqNullSafe(F.col("e_end"))).alias("end_matches"),
        F.when(both, F.col("r_qty").eqNullSafe(F.col("e_qty"))).alias("qty_matches"),
        F.when(both, F.col("r_score").eqNullSafe(F.col("e_score"))).alias("score_matches"),
    )
