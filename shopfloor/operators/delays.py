"""Delay root causes: cause statistics, Pareto ranking, per-machine views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.measures import clean, micros_between, on_time
from shopfloor.operators.derive import is_positive_delay
from shopfloor.operators.ordering import running_totals, with_position
from shopfloor.schema import NO_DELAY
from shopfloor.storage import stored


def delay_summary(jobs: DataFrame) -> DataFrame:
    """Mean and median of the positive start delays."""
    d = jobs.where(is_positive_delay()).select(F.col("delay_hours").alias("d"))
    return d.agg(F.avg("d").alias("avg_delay_hrs"), F.median("d").alias("median_delay_hrs"))


def _named_reason_rows(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("delay_reason").isNotNull() & (F.col("delay_reason") != NO_DELAY))


def delay_cause_stats(jobs: DataFrame) -> DataFrame:
    """Per cause: non-null job ids, mean and total delay (NaN and nulls skipped)."""
    d = clean("delay_hours")
    return (
        _named_reason_rows(jobs)
        .groupBy("delay_reason")
        .agg(
            F.count("job_id").alias("job_count"),
            F.avg(d).alias("avg_delay_hrs"),
            F.coalesce(F.sum(d), F.lit(0.0)).alias("total_delay_hrs"),
        )
    )


def causes_by_count(stats: DataFrame) -> DataFrame:
    """Causes ranked by job count, most frequent first, ties by name."""
    ranked = with_position(stats, [F.col("job_count").desc(), F.col("delay_reason").asc()])
    return ranked.select("position", "delay_reason", "job_count", "avg_delay_hrs", "total_delay_hrs")


def delay_pareto(stats: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Running share of job count, most frequent cause first, flagging the vital few.

    ``vital_few`` is true while the share before the cause is under
    ``threshold``, so the first cause is always vital.
    """
    order = [F.col("job_count").desc(), F.col("delay_reason").asc()]
    ranked = running_totals(stats, order, {"position": F.lit(1), "_through": F.col("job_count")})
    # The grand total is one number: a one-row aggregate, broadcast to every row.
    totals = stats.agg(F.sum("job_count").alias("_total")).withColumn("_k", F.lit(1))
    out = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    cum = F.try_divide(F.col("_through") * 100.0, F.col("_total"))
    before = F.try_divide((F.col("_through") - F.col("job_count")) * 100.0, F.col("_total"))
    return out.select(
        F.col("position").cast("int").alias("position"),
        "delay_reason",
        "job_count",
        cum.alias("cumulative_pct"),
        (F.coalesce(before, F.lit(0.0)) < threshold).alias("vital_few"),
    )


def delay_cause_payoff(jobs: DataFrame) -> DataFrame:
    """What mending each delay cause would gain, the most rewarding cause first.

    ``jobs`` holds one row per job with cleaned labels (``analysis_ready_jobs``).
    A late job is recovered if it started after its planned start but ran no
    longer than planned: had it started in time, it would have ended in time.
    ``on_time_pct_if_fixed`` is the on-time rate of all jobs once this cause
    and those before it are mended.
    """
    ran_as_planned = micros_between("actual_start", "actual_end") <= micros_between("scheduled_start", "scheduled_end")
    counts = jobs.groupBy("delay_reason").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(~on_time()).alias("late_jobs"),
        F.count_if(~on_time() & (F.col("actual_start") > F.col("scheduled_start")) & ran_as_planned).alias("recovered_jobs"),
    )
    counts = stored(counts, "cause-counts")
    order = [F.col("recovered_jobs").desc(), F.col("delay_reason").asc()]
    ranked = running_totals(_named_reason_rows(counts), order, {"position": F.lit(1), "_recovered": F.col("recovered_jobs")})
    all_jobs = counts.select(F.sum("jobs")).scalar()
    on_time_jobs = counts.select(F.sum(F.col("jobs") - F.col("late_jobs"))).scalar()
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "delay_reason",
        "late_jobs",
        "recovered_jobs",
        ((on_time_jobs + F.col("_recovered")) * 100.0 / all_jobs).alias("on_time_pct_if_fixed"),
    )


def departments_by_adherence(adherence: DataFrame) -> DataFrame:
    """Departments ranked by rounded on-time rate, lowest first, ties by name."""
    return with_position(adherence, [F.col("on_time_pct").asc_nulls_last(), F.col("department").asc()]).select(
        "position", "department", "on_time_pct"
    )


def delay_cause_by_machine(jobs: DataFrame) -> DataFrame:
    """Delay cause statistics per (machine, cause)."""
    d = clean("delay_hours")
    return (
        _named_reason_rows(jobs)
        .where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", "delay_reason")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.coalesce(F.sum(d), F.lit(0.0)).alias("total_delay_hrs"),
            F.avg(d).alias("avg_delay_hrs"),
        )
    )


def top_machines_by_delay_hours(jobs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` machines with the most total positive start-delay hours.

    The ranking runs on one row per machine; a top-k keeps only ``k`` rows
    per task before the final merge.
    """
    pos = is_positive_delay()
    per_machine = (
        jobs.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.coalesce(F.sum(F.when(pos, F.col("delay_hours"))), F.lit(0.0)).alias("total_delay_hrs"),
            F.count_if(pos).alias("delayed_jobs"),
        )
    )
    top = per_machine.orderBy(F.col("total_delay_hrs").desc(), F.col("machine_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_delay_hrs").desc(), F.col("machine_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "machine_id", "total_delay_hrs", "delayed_jobs")


def cause_key() -> Column:
    """A delay reason folded for comparison: lower case, whitespace runs as one space, no outer spaces."""
    return F.trim(F.regexp_replace(F.lower(F.col("delay_reason")), "[ \t\r\n]+", " "))


def delay_reason_variants(jobs: DataFrame) -> DataFrame:
    """Delay reason texts that fold to the same cause key, with the rows of each text.

    Only keys written in two or more ways are listed, so these are the labels
    to clean before counting causes. Both steps aggregate distinct texts, so
    the job rows are shuffled only as partial counts.
    """
    texts = (
        jobs.where(F.col("delay_reason").isNotNull())
        .groupBy("delay_reason")
        .agg(F.count(F.lit(1)).alias("job_count"))
        .withColumn("cause_key", cause_key())
    )
    keys = texts.groupBy("cause_key").agg(F.count(F.lit(1)).alias("variant_count")).where(F.col("variant_count") >= 2)
    return texts.join(keys, "cause_key").select("cause_key", "delay_reason", "job_count", "variant_count")
