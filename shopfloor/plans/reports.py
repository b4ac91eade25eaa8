"""The four report views and the KPI report, each writing its tables alongside.

Every result reads the job table's own columns that it needs; measures are
cheap projections, so no copy of the jobs is kept. Small tables that several
results share are computed once and go with the session. Each result is then written as its own
dataset under a new folder (``shopfloor.sources.sinks.write_report_tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import storage
from shopfloor.operators import delays, derive, distributions, efficiency, kpis, matrices
from shopfloor.plans.delays import DELAY_PARETO_SQL
from shopfloor.plans.kpis import KPI_DASHBOARD_SQL
from shopfloor.plans.schedule import MONTHLY_QUANTITY_SQL
from shopfloor.plans.utilization import RESOURCE_MATRIX_SQL
from shopfloor.schema import SHIFTS
from shopfloor.sources import read_job_records
from shopfloor.sources.sinks import write_report_tables
from shopfloor.sources.tables import table_path


def _tag(data_dir: str) -> str:
    return storage.input_tag(table_path(data_dir, "job_records"))


def _out(spark: SparkSession, report: str, data_dir: str) -> str:
    return storage.location(spark, "reports", report, _tag(data_dir))


def schedule_tables(jobs: DataFrame) -> dict[str, DataFrame]:
    adherence = storage.stored(kpis.adherence_by(jobs, "department"), "adherence")
    return {
        "monthly_quantity": kpis.monthly_quantity(jobs),
        "duration_comparison": derive.duration_comparison(jobs),
        "duration_extent": kpis.duration_extent(jobs),
        "adherence_status": kpis.adherence_status(adherence),
        "departments_by_adherence": delays.departments_by_adherence(adherence),
        "delay_histogram": distributions.delay_histogram(jobs),
        "delay_summary": delays.delay_summary(jobs),
    }


def resource_tables(jobs: DataFrame) -> dict[str, DataFrame]:
    return {
        "resource_matrix": matrices.resource_matrix(jobs),
        "resource_matrix_wide": matrices.resource_matrix_wide(jobs, SHIFTS),
        "capacity_matrix": matrices.capacity_matrix(jobs),
        "capacity_matrix_wide": matrices.capacity_matrix_wide(jobs),
    }


def efficiency_tables(jobs: DataFrame) -> dict[str, DataFrame]:
    scores = derive.department_scores(jobs)
    return {
        "segments": efficiency.segment_report(jobs),
        "efficiency_density": distributions.efficiency_density(jobs),
        "efficiency_box_stats": distributions.efficiency_box_stats(scores),
        "efficiency_outliers": distributions.efficiency_outliers(scores),
        "efficiency_by_shift": kpis.efficiency_by(jobs, "shift"),
        "shift_efficiency_vs_overall": efficiency.shift_efficiency_vs_overall(jobs),
    }


def delay_tables(jobs: DataFrame) -> dict[str, DataFrame]:
    stats = storage.stored(delays.delay_cause_stats(jobs), "cause-stats")
    counts = matrices.department_cause_counts(jobs)
    return {
        "delay_pareto": delays.delay_pareto(stats),
        "delay_cause_stats": stats,
        "department_cause_share": matrices.department_cause_share(counts),
        "department_cause_stack": matrices.department_cause_stack(counts),
        "delay_efficiency_regression": distributions.delay_efficiency_regression(jobs),
        "delay_efficiency_trend": distributions.delay_efficiency_trend(jobs),
    }


def _report(spark: SparkSession, data_dir: str, name: str, tables: dict[str, DataFrame], main: str) -> DataFrame:
    paths = write_report_tables(tables, _out(spark, name, data_dir))
    return spark.read.parquet(paths[main])


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI dashboard (overall, per department, per shift), with all report tables written."""
    jobs = read_job_records(spark, data_dir)
    tables = {"kpi_dashboard": kpis.kpi_dashboard(jobs)}
    for group, make in [("schedule", schedule_tables), ("resource", resource_tables), ("efficiency", efficiency_tables), ("delay", delay_tables)]:
        for k, v in make(jobs).items():
            tables[f"{group}__{k}"] = v
    return _report(spark, data_dir, "kpi_report", tables, "kpi_dashboard")


KPI_REPORT_SQL = KPI_DASHBOARD_SQL


def schedule_vs_actual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly planned and made units, with duration, adherence and delay-histogram tables written."""
    jobs = read_job_records(spark, data_dir)
    return _report(spark, data_dir, "schedule_vs_actual", schedule_tables(jobs), "monthly_quantity")


SCHEDULE_VS_ACTUAL_REPORT_SQL = MONTHLY_QUANTITY_SQL


def resource_allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew utilization per department and shift, with the capacity matrix written (long and wide)."""
    jobs = read_job_records(spark, data_dir)
    return _report(spark, data_dir, "resource_allocation", resource_tables(jobs), "resource_matrix")


RESOURCE_ALLOCATION_REPORT_SQL = RESOURCE_MATRIX_SQL


def efficiency_segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts and shares, with density, box statistics and shift means written."""
    jobs = read_job_records(spark, data_dir)
    return _report(spark, data_dir, "efficiency_segmentation", efficiency_tables(jobs), "segments")


def delay_root_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto of delay causes, with cause, department and regression tables written."""
    jobs = read_job_records(spark, data_dir)
    return _report(spark, data_dir, "delay_root_cause", delay_tables(jobs), "delay_pareto")


DELAY_ROOT_CAUSE_REPORT_SQL = DELAY_PARETO_SQL
