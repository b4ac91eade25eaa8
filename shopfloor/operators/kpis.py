"""The five KPI families: schedule adherence, capacity, lead time, crew, efficiency.

Each measure is defined once as an aggregate ``Column`` and reused by every
grouping, so an overall figure, a per-department figure and a per-machine
figure are the same function called with different keys. All run as a
partial aggregate before the shuffle; the shuffled data is one row per group
per task.

Means of percentages are exact: the per-job values are whole hundredths
(``*_cents``) and lead times whole microseconds, summed as integers, so the
result does not depend on row order or partitioning, and published rounding
is half-to-even on the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.measures import MICROS_PER_HOUR, round_ratio_half_even
from shopfloor.operators.derive import with_measures
from shopfloor.operators.percentiles import exact_percentiles, rank_brackets
from shopfloor.storage import stored

# ---- measures ---------------------------------------------------------------


def _on_time_count() -> Column:
    return F.count_if(F.col("on_time"))


def on_time_pct() -> Column:
    """On-time rows as a percentage of all rows."""
    return F.try_divide(_on_time_count() * 100.0, F.count(F.lit(1)))


def on_time_pct_rounded(places: int = 1) -> Column:
    return round_ratio_half_even(_on_time_count() * 100, F.count(F.lit(1)), places)


def avg_delay_late() -> Column:
    """Mean start delay of rows that did not end on time."""
    return F.avg(F.when(~F.col("on_time"), F.col("delay")))


def _mean_cents(cents: str) -> Column:
    return F.sum(cents) / F.count(cents) / 100.0


def _mean_cents_rounded(cents: str, places: int) -> Column:
    return round_ratio_half_even(F.sum(cents), F.count(cents) * 100, places)


def avg_capacity_pct() -> Column:
    return _mean_cents("capacity_util_cents")


def avg_capacity_pct_rounded(places: int = 1) -> Column:
    return _mean_cents_rounded("capacity_util_cents", places)


def avg_resource_pct() -> Column:
    return _mean_cents("resource_util_cents")


def avg_resource_pct_rounded(places: int = 1) -> Column:
    return _mean_cents_rounded("resource_util_cents", places)


def _lead_sum() -> Column:
    return F.sum(F.col("lead_time_us").cast("decimal(38,0)"))


def avg_lead_hrs() -> Column:
    """Mean lead time in hours, from an exact sum of microseconds."""
    return (_lead_sum() / F.count("lead_time_us")).cast("double") / float(MICROS_PER_HOUR)


def avg_lead_hrs_rounded(places: int = 2) -> Column:
    return round_ratio_half_even(_lead_sum(), F.count("lead_time_us") * MICROS_PER_HOUR, places)


LEAD_QUANTILES = {"p50_lead_hrs": 0.5, "p95_lead_hrs": 0.95}


def lead_brackets() -> Column:
    """What ``with_lead_percentiles`` needs of each group, to be aggregated along with its other measures."""
    return rank_brackets(F.col("lead_time_us"), LEAD_QUANTILES).alias("_brackets")


def with_lead_percentiles(stats: DataFrame, measured: DataFrame, keys: list[str]) -> DataFrame:
    """Add the exact median and P95 lead time of each group of ``measured`` to its row in ``stats``.

    ``stats`` is small and needed twice, so it is computed once and stored.
    """
    stats = stored(stats, "group-measures")
    found = exact_percentiles(measured, keys, "lead_time_us", LEAD_QUANTILES, stats, float(MICROS_PER_HOUR))
    return stats.drop("_brackets").join(found, keys, "left")


def efficiency_stats() -> list[Column]:
    return [
        F.avg("score").alias("avg_efficiency"),
        F.stddev_samp("score").alias("std_efficiency"),
        F.median("score").alias("median_efficiency"),
    ]


def dashboard_measures() -> list[Column]:
    """The KPI-dashboard measures, unrounded, but for the lead-time percentiles."""
    return [
        F.count(F.lit(1)).alias("job_count"),
        on_time_pct().alias("on_time_pct"),
        avg_delay_late().alias("avg_delay_late_hrs"),
        avg_capacity_pct().alias("avg_capacity_pct"),
        avg_lead_hrs().alias("avg_lead_hrs"),
        avg_resource_pct().alias("avg_resource_pct"),
        *efficiency_stats(),
        lead_brackets(),
    ]


DASHBOARD_COLUMNS = [
    "job_count", "on_time_pct", "avg_delay_late_hrs", "avg_capacity_pct", "avg_lead_hrs",
    "p50_lead_hrs", "p95_lead_hrs", "avg_resource_pct", "avg_efficiency", "std_efficiency",
    "median_efficiency",
]

# ---- helpers ----------------------------------------------------------------


def _grouped(measured: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate per key combination, leaving out rows with a null key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    src = measured if cond is None else measured.where(cond)
    return src.groupBy(*keys).agg(*aggs) if keys else src.agg(*aggs)


# ---- schedule adherence -----------------------------------------------------


def on_time_rate(jobs: DataFrame) -> DataFrame:
    """On-time jobs as a percentage of all jobs; null on an empty table."""
    return with_measures(jobs).agg(on_time_pct().alias("on_time_pct"))


def avg_delay_late_jobs(jobs: DataFrame) -> DataFrame:
    """Mean start delay of the jobs that ended late (unfinished ones included)."""
    return with_measures(jobs).agg(avg_delay_late().alias("avg_delay_hrs"))


def adherence_by(jobs: DataFrame, key: str, places: int = 1) -> DataFrame:
    """On-time percentage per value of ``key``, rounded half-to-even."""
    return _grouped(with_measures(jobs), [key], [on_time_pct_rounded(places).alias("on_time_pct")])


def adherence_status(adherence: DataFrame, target: float = 70.0, warn: float = 55.0) -> DataFrame:
    """Grade rounded on-time rates: on_target, watch or critical."""
    v = F.col("on_time_pct")
    return adherence.withColumn(
        "status", F.when(v >= target, "on_target").when(v >= warn, "watch").otherwise("critical")
    )


def monthly_adherence_by_department(jobs: DataFrame) -> DataFrame:
    """On-time rate and job count per department and month of planned start."""
    return _grouped(
        with_measures(jobs),
        ["department", "month"],
        [F.count(F.lit(1)).alias("job_count"), _on_time_count().alias("on_time_jobs")],
    ).withColumn("on_time_pct", F.col("on_time_jobs") * 100.0 / F.col("job_count"))


def weekly_adherence(jobs: DataFrame) -> DataFrame:
    """On-time rate per ISO year and week of planned start."""
    return _grouped(
        with_measures(jobs),
        ["iso_year", "iso_week"],
        [F.count(F.lit(1)).alias("job_count"), on_time_pct().alias("on_time_pct")],
    )


def rolling_on_time_by_department(jobs: DataFrame, weeks: int = 4) -> DataFrame:
    """Per department and week of planned start: the week's jobs and the trailing ``weeks``-week on-time rate.

    Weeks start on Monday. The trailing window covers this week and the
    ``weeks - 1`` calendar weeks before it, whether or not they had jobs. The
    window runs over the weekly counts (one row per department and week), not
    over job rows, so its input stays small however many jobs there are.
    """
    m = with_measures(jobs).where(F.col("scheduled_start").isNotNull())
    m = m.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("scheduled_start"))))
    weekly = _grouped(
        m,
        ["department", "week_start"],
        [F.count(F.lit(1)).alias("job_count"), _on_time_count().alias("on_time_jobs")],
    )
    day = F.datediff(F.col("week_start"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("department").orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    return weekly.select(
        "department",
        "week_start",
        "job_count",
        "on_time_jobs",
        F.sum("job_count").over(w).alias("trailing_jobs"),
        F.sum("on_time_jobs").over(w).alias("trailing_on_time_jobs"),
    ).withColumn("trailing_on_time_pct", F.col("trailing_on_time_jobs") * 100.0 / F.col("trailing_jobs"))


# ---- capacity, crew, lead time ------------------------------------------------


def capacity_overall(jobs: DataFrame) -> DataFrame:
    return with_measures(jobs).agg(avg_capacity_pct().alias("avg_capacity_pct"))


def capacity_by(jobs: DataFrame, key: str, places: int = 1) -> DataFrame:
    return _grouped(with_measures(jobs), [key], [avg_capacity_pct_rounded(places).alias("avg_capacity_pct")])


def capacity_by_machine_month(jobs: DataFrame) -> DataFrame:
    return _grouped(
        with_measures(jobs),
        ["machine_id", "month"],
        [
            F.count(F.lit(1)).alias("job_count"),
            avg_capacity_pct().alias("avg_capacity_pct"),
            F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("actual_qty"),
        ],
    )


def resource_overall(jobs: DataFrame) -> DataFrame:
    return with_measures(jobs).agg(avg_resource_pct().alias("avg_resource_pct"))


def resource_by(jobs: DataFrame, key: str, places: int = 1) -> DataFrame:
    return _grouped(with_measures(jobs), [key], [avg_resource_pct_rounded(places).alias("avg_resource_pct")])


def lead_time_summary(jobs: DataFrame) -> DataFrame:
    m = with_measures(jobs).withColumn("_table", F.lit(1))
    mean = m.agg(avg_lead_hrs().alias("avg_lead_hrs"), lead_brackets()).withColumn("_table", F.lit(1))
    return with_lead_percentiles(mean, m, ["_table"]).drop("_table")


def lead_time_by(jobs: DataFrame, key: str, places: int = 2) -> DataFrame:
    return _grouped(with_measures(jobs), [key], [avg_lead_hrs_rounded(places).alias("avg_lead_hrs")])


def lead_time_percentiles_by(jobs: DataFrame, key: str) -> DataFrame:
    """Exact mean, median and P95 lead time per key, over jobs with a lead time."""
    m = with_measures(jobs).where(F.col("lead_time_us").isNotNull())
    means = _grouped(m, [key], [F.count(F.lit(1)).alias("job_count"), avg_lead_hrs().alias("avg_lead_hrs"), lead_brackets()])
    return with_lead_percentiles(means, m, [key])


def approx_lead_time_percentiles_by(jobs: DataFrame, key: str, accuracy: int = 10000) -> DataFrame:
    """As ``lead_time_percentiles_by`` with sketch-based percentiles.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``1 / accuracy`` of the group size, in memory bounded by ``accuracy``.
    """
    m = with_measures(jobs).where(F.col("lead_time_us").isNotNull())
    p = F.percentile_approx("lead_time_hrs", [0.5, 0.95], accuracy)
    return _grouped(
        m,
        [key],
        [
            F.count(F.lit(1)).alias("job_count"),
            avg_lead_hrs().alias("avg_lead_hrs"),
            p[0].alias("p50_lead_hrs"),
            p[1].alias("p95_lead_hrs"),
        ],
    )


# ---- efficiency ---------------------------------------------------------------


def efficiency_summary(jobs: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and median of all non-null scores."""
    return with_measures(jobs).agg(*efficiency_stats())


def efficiency_by(jobs: DataFrame, key: str) -> DataFrame:
    return _grouped(with_measures(jobs), [key], [F.avg("score").alias("avg_efficiency")])


def approx_efficiency_quantiles_by(jobs: DataFrame, key: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based efficiency quartiles and P90 per key, with an exact count."""
    m = with_measures(jobs).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return _grouped(
        m,
        [key],
        [F.count(F.lit(1)).alias("job_count"), q.alias("_q")],
    ).select(
        key, "job_count",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), F.col("_q")[3].alias("p90"),
    )


# ---- dashboards -----------------------------------------------------------------


def kpi_dashboard(jobs: DataFrame) -> DataFrame:
    """All KPI measures overall, per department and per shift.

    One ``Expand`` feeds a single aggregate over three grouping sets, to which
    the lead-time percentiles of the same groups are joined;
    ``grouping_id`` tells the overall row from a group whose key is null, and
    null department or shift groups are left out. An empty table has the
    overall row too, which grouping sets leave out there.
    """
    m = with_measures(jobs)
    g = m.groupingSets([[], ["department"], ["shift"]], "department", "shift").agg(
        F.grouping_id("department", "shift").alias("_gid"), *dashboard_measures()
    )
    level = F.when(F.col("_gid") == 3, "overall").when(F.col("_gid") == 1, "department").otherwise("shift")
    key = F.when(F.col("_gid") == 1, F.col("department")).when(F.col("_gid") == 2, F.col("shift"))
    found = g.select(level.alias("level"), key.alias("group_key"), "*", F.lit(0).alias("_spare")).drop("_gid", "department", "shift")
    none = m.limit(0).agg(*dashboard_measures()).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("group_key"), "*", F.lit(1).alias("_spare")
    )
    first = Window.partitionBy("level", "group_key").orderBy("_spare")
    stats = (
        found.where((F.col("level") == "overall") | F.col("group_key").isNotNull())
        .unionByName(none)
        .withColumn("_nth", F.row_number().over(first))
        .where("_nth = 1")
        .withColumn("_key", F.coalesce("group_key", F.lit("")))
    )
    groups = {"overall": F.lit(""), "department": F.col("department"), "shift": F.col("shift")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), k.alias("_key")) for name, k in groups.items()]))
    levels = m.select("lead_time_us", each.alias("_group")).select("lead_time_us", "_group.*")
    return with_lead_percentiles(stats, levels, ["level", "_key"]).select("level", "group_key", *DASHBOARD_COLUMNS)


def department_shift_kpis(jobs: DataFrame) -> DataFrame:
    """The dashboard measures per (department, shift) pair."""
    m, keys = with_measures(jobs), ["department", "shift"]
    return with_lead_percentiles(_grouped(m, keys, dashboard_measures()), m, keys).select(*keys, *DASHBOARD_COLUMNS)


def machine_kpi_scorecard(jobs: DataFrame) -> DataFrame:
    """Per machine: job count and the five KPI measures, unrounded."""
    return _grouped(
        with_measures(jobs),
        ["machine_id"],
        [
            F.count(F.lit(1)).alias("job_count"),
            on_time_pct().alias("on_time_pct"),
            avg_capacity_pct().alias("avg_capacity_pct"),
            avg_resource_pct().alias("avg_resource_pct"),
            avg_lead_hrs().alias("avg_lead_hrs"),
            F.avg("score").alias("avg_efficiency"),
            F.coalesce(F.sum(F.when(F.col("delay") > 0, F.col("delay"))), F.lit(0.0)).alias("total_delay_hrs"),
        ],
    )


# ---- schedule views ------------------------------------------------------------------


def monthly_quantity(jobs: DataFrame) -> DataFrame:
    """Planned and made units per month of planned start; empty months absent."""
    return _grouped(
        with_measures(jobs),
        ["month"],
        [
            F.coalesce(F.sum("scheduled_qty"), F.lit(0)).cast("long").alias("scheduled_qty"),
            F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("actual_qty"),
        ],
    )


def duration_extent(jobs: DataFrame) -> DataFrame:
    """Longest planned and observed durations, and the larger plus one hour."""
    m = with_measures(jobs)
    return m.agg(
        F.max("sched_duration_hrs").alias("max_sched_hrs"),
        F.max("actual_duration_hrs").alias("max_actual_hrs"),
    ).withColumn("extent_hrs", F.greatest("max_sched_hrs", "max_actual_hrs") + 1.0)


def distinct_departments(jobs: DataFrame) -> DataFrame:
    return jobs.select("department").where(F.col("department").isNotNull()).distinct()


def approx_distinct_jobs_by_month(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ distinct job count per month of planned start."""
    m = with_measures(jobs).where(F.col("job_id").isNotNull() & F.col("scheduled_start").isNotNull())
    return m.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("job_id", rsd).alias("distinct_jobs"),
    )
