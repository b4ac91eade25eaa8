"""Job-record queries: current jobs, conflicting exports, rule checks, backlog, monthly KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import storage
from shopfloor.operators import records as rec
from shopfloor.sources import read_job_records
from shopfloor.plans.sqltext import measures_from
from shopfloor.schema import DELAY_CAUSES, DEPARTMENTS, JOB_COLUMNS, NO_DELAY, SHIFTS
from shopfloor.sources.tables import table_path
from shopfloor.streaming.incremental import MonthlyKpiTable


def _tag(data_dir: str) -> str:
    return storage.input_tag(table_path(data_dir, "job_records"))


def current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest export of each job id, published as a new version of the current-job table."""
    table = storage.location(spark, "current_jobs", _tag(data_dir))
    path = storage.publish(rec.current_jobs(read_job_records(spark, data_dir)), table)
    return spark.read.parquet(path)


CURRENT_JOBS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY exported_at DESC NULLS LAST, "
    "source_file DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in JOB_COLUMNS[1:]) + ") AS rn "
    "FROM job_records WHERE job_id IS NOT NULL) WHERE rn = 1"
)


def job_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state in which each job was exported, published as a table to compute any figure as of a past date."""
    table = storage.location(spark, "job_versions", _tag(data_dir))
    return spark.read.parquet(storage.publish(rec.job_version_history(read_job_records(spark, data_dir)), table))


_CHANGED_SQL = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER t" for c in JOB_COLUMNS[1:])

JOB_VERSION_HISTORY_SQL = (
    "WITH e AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY job_id, exported_at ORDER BY "
    "source_file DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in JOB_COLUMNS[1:]) + ") AS rn "
    "FROM job_records WHERE job_id IS NOT NULL) WHERE rn = 1), "
    "v AS (SELECT *, row_number() OVER t = 1 OR " + _CHANGED_SQL + " AS changed FROM e "
    "WINDOW t AS (PARTITION BY job_id ORDER BY exported_at NULLS FIRST)) "
    "SELECT " + ", ".join(JOB_COLUMNS) + ", CAST(row_number() OVER t AS INTEGER) AS version, exported_at AS valid_from, "
    "lead(exported_at) OVER t AS valid_to FROM v WHERE changed WINDOW t AS (PARTITION BY job_id ORDER BY exported_at NULLS FIRST)"
)


def analysis_ready_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean job table that analyses start from, published as a new version."""
    table = storage.location(spark, "analysis_ready_jobs", _tag(data_dir))
    return spark.read.parquet(storage.publish(rec.analysis_ready_jobs(rec.current_jobs(read_job_records(spark, data_dir))), table))


def _label_sql(column: str, names: list[str]) -> str:
    folded = f"trim(regexp_replace(lower({column}), '[ \\t\\n\\r\\x{{00A0}}]+', ' ', 'g'))"
    cases = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in names)
    return f"CASE {folded} {cases} ELSE {column} END AS {column}"


ANALYSIS_READY_JOBS_SQL = (
    "SELECT * EXCLUDE (source_file, exported_at) REPLACE ("
    + ", ".join([_label_sql("department", DEPARTMENTS), _label_sql("shift", SHIFTS), _label_sql("delay_reason", [NO_DELAY, *DELAY_CAUSES])])
    + ", CASE WHEN NOT isnan(efficiency_score) THEN efficiency_score END AS efficiency_score, "
    "CASE WHEN NOT isnan(delay_hours) THEN delay_hours END AS delay_hours) FROM (" + CURRENT_JOBS_SQL + ")"
)


def job_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job ids exported more than once with differing values."""
    return rec.job_id_conflicts(read_job_records(spark, data_dir))


JOB_ID_CONFLICTS_SQL = (
    "SELECT job_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count, min(exported_at) AS first_exported_at, "
    "max(exported_at) AS last_exported_at FROM (SELECT *, count(*) AS n FROM job_records WHERE job_id IS NOT NULL GROUP BY ALL) "
    "GROUP BY job_id HAVING count(*) >= 2"
)


def job_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (row, broken rule) pair; the breaking rows are also published as a quarantine table."""
    records = read_job_records(spark, data_dir)
    storage.publish(rec.quarantined_records(records), storage.location(spark, "quarantined_records", _tag(data_dir)))
    return rec.job_record_validation(records)


JOB_RECORD_VALIDATION_SQL = """
SELECT job_id, exported_at, source_file, rule FROM (
  SELECT job_id, exported_at, source_file, unnest([
    CASE WHEN job_id IS NULL THEN 'null_job_id' END,
    CASE WHEN department IS NULL THEN 'null_department' END,
    CASE WHEN shift IS NULL THEN 'null_shift' END,
    CASE WHEN machine_id IS NULL THEN 'null_machine' END,
    CASE WHEN department IS NOT NULL AND department NOT IN ('Assembly', 'Machining', 'Fabrication', 'Quality', 'Packaging') THEN 'unknown_department' END,
    CASE WHEN scheduled_start IS NULL OR scheduled_end IS NULL OR scheduled_end < scheduled_start THEN 'bad_plan' END,
    CASE WHEN actual_end IS NULL THEN 'unfinished' END,
    CASE WHEN machine_capacity = 0 THEN 'zero_capacity' END,
    CASE WHEN max_workers = 0 THEN 'zero_crew' END,
    CASE WHEN isnan(efficiency_score) OR efficiency_score < 0 OR efficiency_score > 100 THEN 'score_out_of_range' END,
    CASE WHEN delay_hours IS NULL OR isnan(delay_hours) THEN 'bad_delay' END
  ]) AS rule FROM job_records
) WHERE rule IS NOT NULL
"""


def open_jobs_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per machine over the current jobs."""
    return rec.open_jobs_by_machine(rec.current_jobs(read_job_records(spark, data_dir)))


OPEN_JOBS_BY_MACHINE_SQL = (
    "WITH c AS (" + CURRENT_JOBS_SQL + ") SELECT machine_id, count(*) AS current_jobs, "
    "count_if(actual_end IS NULL) AS open_jobs, CAST(coalesce(sum(scheduled_qty) FILTER (WHERE actual_end IS NULL), 0) AS BIGINT) "
    "AS open_planned_qty, min(scheduled_start) FILTER (WHERE actual_end IS NULL) AS oldest_open_start "
    "FROM c WHERE machine_id IS NOT NULL GROUP BY machine_id"
)


def incremental_monthly_kpis(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Monthly KPIs of current jobs, built by ``runs`` incremental runs in export order.

    Run cut-offs are quantiles of the export time, so each run picks up the
    export files first seen by then; a final run takes whatever is left.
    Running again finds nothing new and leaves the table as it is.
    """
    records = read_job_records(spark, data_dir)
    table = MonthlyKpiTable(spark, storage.location(spark, "monthly_kpis", _tag(data_dir)))
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("exported_at"))
    probs = [i / runs for i in range(1, runs)]
    cuts = records.select(us.cast("double").alias("u")).approxQuantile("u", probs, 0.001) if probs else []
    for c in cuts:
        cutoff = spark.range(1).select(
            F.timestamp_add("MICROSECOND", F.lit(int(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        ).first()[0]
        table.run(records, cutoff)
    table.run(records)
    return table.monthly()


INCREMENTAL_MONTHLY_KPIS_SQL = (
    "WITH cur AS (" + CURRENT_JOBS_SQL + "), jobs AS (" + measures_from("cur") + ") "
    "SELECT month, count(*) AS job_count, count_if(on_time) * 1e2 / count(*) AS on_time_pct, "
    "sum(capacity_util_cents) / count(capacity_util_cents) / 1e2 AS avg_capacity_pct, avg(lead_time_hrs) AS avg_lead_hrs, "
    "avg(score) AS avg_efficiency FROM jobs WHERE month IS NOT NULL GROUP BY month"
)
