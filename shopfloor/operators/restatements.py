"""How new data changes figures already reported: KPIs as known on past dates, and before and after a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.measures import MICROS_PER_HOUR
from shopfloor.operators.derive import with_measures
from shopfloor.operators.kpis import DASHBOARD_COLUMNS, kpi_dashboard
from shopfloor.operators.records import latest_export_order


def kpis_as_reported(records: DataFrame) -> DataFrame:
    """The KPIs of each month of planned start, as they stood on the first day of every later month.

    A report counts each job once, in its latest state exported before the
    report date. The last report is the first one after the latest export. A
    job moved to another month counts in its old month until the correction.

    Only the last export of a job in a calendar month can appear in a report.
    Such a state holds for a run of reports, so jobs are first summed by month
    and run. Only these sums, whose number depends on the calendar and not on
    the number of jobs, are repeated for each report of the run.
    """
    exported = F.trunc(F.to_date("exported_at"), "month")
    last_of_month = Window.partitionBy("job_id", "_exported").orderBy(*latest_export_order())
    states = (
        records.where(F.col("job_id").isNotNull() & F.col("exported_at").isNotNull())
        .withColumn("_exported", exported)
        .withColumn("_nth", F.row_number().over(last_of_month))
        .where("_nth = 1")
    )
    measured = with_measures(states).select(
        "job_id", "_exported", "month", "on_time", "capacity_util_cents", "lead_time_us", "resource_util_cents", "score"
    )
    replaced = F.lead("_exported").over(Window.partitionBy("job_id").orderBy("_exported"))
    means = {
        "avg_capacity_pct": (F.col("capacity_util_cents"), 100.0),
        "avg_lead_hrs": (F.col("lead_time_us").cast("decimal(38,0)"), float(MICROS_PER_HOUR)),
        "avg_resource_pct": (F.col("resource_util_cents"), 100.0),
        "avg_efficiency": (F.col("score"), 1.0),
    }
    runs = (
        measured.withColumn("_replaced", replaced)
        .where(F.col("month").isNotNull())
        .groupBy("month", "_exported", "_replaced")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if("on_time").alias("on_time"),
            *[F.sum(value).alias(f"sum_{name}") for name, (value, _) in means.items()],
            *[F.count(value).alias(f"n_{name}") for name, (value, _) in means.items()],
        )
    )
    last_report = records.select(F.add_months(F.max(exported), 1)).scalar()
    reports = F.sequence(F.add_months("_exported", 1), F.coalesce("_replaced", last_report), F.expr("INTERVAL 1 MONTH"))
    return (
        runs.withColumn("report_date", F.explode(reports))
        .groupBy("month", "report_date")
        .agg(
            F.sum("jobs").alias("job_count"),
            (F.sum("on_time") * 100.0 / F.sum("jobs")).alias("on_time_pct"),
            *[
                (F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).cast("double") / unit).alias(name)
                for name, (_, unit) in means.items()
            ],
        )
    )


def kpi_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every dashboard measure of two job tables side by side: overall, per department and per shift.

    Both hold one row per job. A group that one table lacks has no jobs there:
    its ``job_count`` is 0 and its other measures are null.
    """

    def measures(jobs: DataFrame, name: str) -> DataFrame:
        table = kpi_dashboard(jobs).withColumn("job_count", F.col("job_count").cast("double"))
        return table.unpivot(["level", "group_key"], DASHBOARD_COLUMNS, "kpi", name)

    def value(name: str) -> Column:
        return F.when(F.col("kpi") == "job_count", F.coalesce(F.max(name), F.lit(0.0))).otherwise(F.max(name)).alias(name)

    both = measures(before, "before").unionByName(measures(after, "after"), allowMissingColumns=True)
    return both.groupBy("level", "group_key", "kpi").agg(value("before"), value("after"))
