"""Machine load: overlapping runs, busy hours by day, and overall equipment effectiveness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.measures import MICROS_PER_HOUR, hours_between, micros_between, pct_hundredths
from shopfloor.operators.ordering import running_max_before
from shopfloor.storage import stored


def machine_overlaps(current: DataFrame) -> DataFrame:
    """Jobs whose observed run starts before an earlier run on the same machine has ended.

    ``current`` holds one row per job (``current_jobs``). Runs need a machine,
    an observed start and an observed end after the start. Runs are ordered
    per machine by start, then end, then job id. ``overlapped_until`` is the
    latest end among the machine's earlier runs, and ``overlap_hrs`` the hours
    from this run's start to that end or to its own end, whichever is first.

    The latest earlier end is a running maximum over range partitions, so a
    machine with a large share of all jobs is still split over many tasks.
    """
    runs = current.where(
        F.col("machine_id").isNotNull()
        & F.col("actual_start").isNotNull()
        & F.col("actual_end").isNotNull()
        & (F.col("actual_end") > F.col("actual_start"))
    ).select("machine_id", "job_id", "actual_start", "actual_end")
    order = [F.col("actual_start").asc(), F.col("actual_end").asc(), F.col("job_id").asc()]
    with_prev = running_max_before(runs, order, F.col("actual_end"), "overlapped_until", ["machine_id"])
    return with_prev.where(F.col("overlapped_until") > F.col("actual_start")).select(
        "machine_id",
        "job_id",
        "actual_start",
        "actual_end",
        "overlapped_until",
        hours_between("actual_start", F.least("overlapped_until", "actual_end")).alias("overlap_hrs"),
    )


def covered_micros(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """``intervals`` with ``covered``: the microseconds from ``start`` to ``end`` that no earlier interval of its keys covers.

    Summed over the keys, time under several intervals counts once. Intervals
    must not end before they start.
    """
    earlier = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.max("end").over(earlier))
    return intervals.withColumn("covered", F.greatest(F.lit(0), micros_between(begin, F.col("end"))))


def machine_busy_hours_by_day(current: DataFrame) -> DataFrame:
    """Hours of each day that a machine's observed runs cover, next to those that its planned runs cover.

    Runs are cut at midnight before they are merged, so the rows of a busy
    machine spread over as many groups as it has days.
    """
    runs = F.explode(
        F.array(
            F.struct(F.lit(True).alias("observed"), F.col("actual_start").alias("start"), F.col("actual_end").alias("end")),
            F.struct(F.lit(False).alias("observed"), F.col("scheduled_start").alias("start"), F.col("scheduled_end").alias("end")),
        )
    )
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))
    parts = (
        current.where(F.col("machine_id").isNotNull())
        .select("machine_id", runs.alias("run"))
        .select("machine_id", "run.*")
        .where(F.col("end") > F.col("start"))
        .withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
        .withColumns(
            {
                "start": F.greatest(F.col("start"), F.col("day").cast("timestamp_ntz")),
                "end": F.least(F.col("end"), F.date_add("day", 1).cast("timestamp_ntz")),
            }
        )
    )

    def hours(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("covered"))), F.lit(0)) / float(MICROS_PER_HOUR)

    return (
        covered_micros(parts, ["machine_id", "day", "observed"])
        .groupBy("machine_id", "day")
        .agg(hours(F.col("observed")).alias("busy_hrs"), hours(~F.col("observed")).alias("planned_busy_hrs"))
    )


def stopped_micros(jobs: DataFrame, stops: DataFrame) -> DataFrame:
    """Per job with stops inside its run: time under any stop, and time under planned stops, in microseconds."""
    inside = (
        stops.where(F.col("stop_end") > F.col("stop_start"))
        .join(jobs.where(F.col("actual_end") > F.col("actual_start")).select("job_id", "actual_start", "actual_end"), "job_id")
        .select(
            "job_id",
            F.greatest("stop_start", "actual_start").alias("start"),
            F.least("stop_end", "actual_end").alias("end"),
            F.coalesce("planned", F.lit(False)).alias("planned"),
        )
        .where(F.col("end") > F.col("start"))
    )
    # A planned stop counts once among all stops and once among planned ones.
    both = inside.withColumn("only_planned", F.explode(F.when(F.col("planned"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    return (
        covered_micros(both, ["job_id", "only_planned"])
        .groupBy("job_id")
        .agg(
            F.sum(F.when(~F.col("only_planned"), F.col("covered"))).alias("stopped"),
            F.sum(F.when(F.col("only_planned"), F.col("covered"))).alias("planned_stopped"),
        )
    )


def lateness_breakdown(current: DataFrame, stops: DataFrame) -> DataFrame:
    """Per machine, the hours by which jobs ended late, split by what took them.

    The parts are the late start (negative if early), planned stops, other
    stops, and a pace slower than planned (negative if faster). They add up to
    ``late_hrs``. Where a planned stop and a fault overlap, the time counts as
    planned. Jobs need a machine and all four times.
    """
    late = current.where(
        F.col("machine_id").isNotNull()
        & F.col("scheduled_start").isNotNull()
        & F.col("actual_start").isNotNull()
        & (F.col("actual_end") > F.col("scheduled_end"))
    ).select("job_id", "machine_id", "scheduled_start", "scheduled_end", "actual_start", "actual_end")
    late = stored(late, "late-jobs")
    planned_stop, stopped = F.coalesce("planned_stopped", F.lit(0)), F.coalesce("stopped", F.lit(0))
    run, plan = micros_between("actual_start", "actual_end"), micros_between("scheduled_start", "scheduled_end")
    parts = {
        "late_hrs": micros_between("scheduled_end", "actual_end"),
        "start_delay_hrs": micros_between("scheduled_start", "actual_start"),
        "planned_stop_hrs": planned_stop,
        "fault_hrs": stopped - planned_stop,
        "pace_hrs": run - plan - stopped,
    }
    return (
        late.join(stopped_micros(late, stops), "job_id", "left")
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("late_jobs"),
            *[(F.sum(us.cast("decimal(20,0)")).cast("double") / float(MICROS_PER_HOUR)).alias(name) for name, us in parts.items()],
        )
    )


def inspected_units(inspections: DataFrame) -> DataFrame:
    """Good and scrapped units per job, over inspections with both counts; one sent twice counts once."""
    return (
        inspections.where(F.col("job_id").isNotNull() & F.col("good_qty").isNotNull() & F.col("scrap_qty").isNotNull())
        .groupBy("inspection_id")
        .agg(F.min(F.struct("job_id", "good_qty", "scrap_qty")).alias("i"))
        .groupBy("i.job_id")
        .agg(F.sum("i.good_qty").alias("good"), F.sum("i.scrap_qty").alias("scrap"))
    )


def machine_oee(current: DataFrame, stops: DataFrame, inspections: DataFrame) -> DataFrame:
    """Availability, performance and quality per machine and month of planned start, and their product.

    Availability is the share of run time outside planned stops in which the
    machine ran. Performance is the mean capacity utilization with the loss by
    downtime taken out, quality the share of good units. A factor without a
    value, or with a zero denominator, is null, and so is the product.
    """
    jobs = current.where(F.col("machine_id").isNotNull() & F.col("scheduled_start").isNotNull())
    run = F.when(F.col("actual_end") > F.col("actual_start"), micros_between("actual_start", "actual_end"))
    months = (
        jobs.join(stopped_micros(jobs, stops), "job_id", "left")
        .join(inspected_units(inspections), "job_id", "left")
        .groupBy("machine_id", F.date_format("scheduled_start", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            (F.coalesce(F.sum(run - F.coalesce("planned_stopped", F.lit(0))), F.lit(0)) / float(MICROS_PER_HOUR)).alias("planned_hrs"),
            (F.coalesce(F.sum(run - F.coalesce("stopped", F.lit(0))), F.lit(0)) / float(MICROS_PER_HOUR)).alias("run_hrs"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good_qty"),
            F.coalesce(F.sum("scrap"), F.lit(0)).alias("scrap_qty"),
            (F.avg(pct_hundredths("actual_qty", "machine_capacity")) / 10000).alias("_utilization"),
        )
    )
    made = F.col("good_qty") + F.col("scrap_qty")
    return (
        months.withColumn("availability", F.try_divide("run_hrs", "planned_hrs"))
        .withColumn("performance", F.try_divide("_utilization", "availability"))
        .withColumn("quality", F.try_divide(F.col("good_qty").cast("double"), made.cast("double")))
        .withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))
        .drop("_utilization")
    )
