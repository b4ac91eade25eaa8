"""Figures that new exports change: reports of past dates, the nightly load, and where late hours come from."""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from shopfloor.operators.exports import merge_current
from shopfloor.operators.machines import lateness_breakdown
from shopfloor.operators.records import analysis_ready_jobs, current_jobs
from shopfloor.operators.restatements import kpis_as_reported
from shopfloor.plans import exports
from shopfloor.plans.kpis import KPI_DASHBOARD_SQL
from shopfloor.schema import CSV_HEADER_NAMES, EXPORT_LINE_SCHEMA, RECORD_SCHEMA
from shopfloor.sources import read_job_records
from tests.compare import assert_same


def _dashboard(jobs, folder):
    """The dashboard of ``jobs`` as DuckDB computes it, one row per group and measure."""
    jobs.write.parquet(f"{folder}/jobs")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW job_records AS SELECT * FROM read_parquet('{folder}/jobs/*.parquet')")
    wide = con.sql(KPI_DASHBOARD_SQL).df()
    return wide.astype({"job_count": float}).melt(["level", "group_key"], var_name="kpi")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_nightly_load_report(spark, data_root, fresh_dir, folder):
    data = f"{data_root}/{folder}"
    got = exports.nightly_load_report(spark, data).toPandas()
    before = _dashboard(analysis_ready_jobs(current_jobs(read_job_records(spark, data))), fresh_dir())
    after = _dashboard(analysis_ready_jobs(exports.upsert_job_exports(spark, data)), fresh_dir())
    want = before.merge(after, "outer", ["level", "group_key", "kpi"], suffixes=("_before", "_after"))
    want.columns = ["level", "group_key", "kpi", "before", "after"]
    counts = want["kpi"] == "job_count"
    want.loc[counts, ["before", "after"]] = want.loc[counts, ["before", "after"]].fillna(0.0)
    assert_same(got, want)
    assert_same(exports.nightly_load_report(spark, data).toPandas(), got)


def _job(job_id, exported, month, end_hour):
    start = datetime(2025, month, 10, 8)
    return {
        "job_id": job_id, "exported_at": exported, "source_file": "a.csv", "scheduled_start": start,
        "scheduled_end": start.replace(hour=12), "actual_start": start, "actual_end": start.replace(hour=end_hour),
    }


def test_nightly_load_finds_the_replaced_jobs_without_a_second_read(spark, fresh_dir, monkeypatch):
    """A loaded row replaces its job also where either has no department; a job gone from the records stays in the table."""
    folder, reads = fresh_dir(), []
    monkeypatch.setattr(exports, "read_job_records", lambda *a: reads.append(a) or read_job_records(*a))

    def exported(**departments):
        rows = [{"job_id": job, "department": name, "source_file": "a.csv", "exported_at": datetime(2025, 1, 1)} for job, name in departments.items()]
        jobs = spark.createDataFrame([tuple(r.get(f.name) for f in RECORD_SCHEMA) for r in rows], RECORD_SCHEMA)
        jobs.write.mode("overwrite").parquet(f"{folder}/job_records.parquet")

    def counts():
        reads.clear()
        rows = exports.nightly_load_report(spark, folder).where("kpi = 'job_count' and level != 'shift'").collect()
        assert len(reads) == 1
        return {r["group_key"]: (r["before"], r["after"]) for r in rows}

    loaded = {"J2": "quality ", "J3": "", "J4": "Packaging"}
    lines = [",".join(CSV_HEADER_NAMES), *[f"{job},M1,{name}" + "," * 13 for job, name in loaded.items()], "J5,too short"]
    spark.createDataFrame([("b.csv", i, line) for i, line in enumerate(lines, 1)], EXPORT_LINE_SCHEMA).write.parquet(f"{folder}/job_export_lines.parquet")
    exported(J1="Assembly", J2=None, J3="Assembly")
    assert counts() == {None: (3, 4), "Assembly": (2, 1), "Quality": (0, 1), "Packaging": (0, 1)}
    exported(J2=None, J3="Assembly")
    assert counts() == {None: (2, 4), "Assembly": (1, 1), "Quality": (0, 1), "Packaging": (0, 1)}


def test_merge_computes_each_side_once(spark, data_root):
    data = f"{data_root}/odd"
    current = current_jobs(read_job_records(spark, data)).withColumnRenamed("source_file", "source")
    rows = read_job_records(spark, data).select("*", F.lit("b.csv").alias("file_name"), F.lit(2).alias("line_no"))
    merged = merge_current(current, rows.where("machine_id = 'M-01' or job_id is null"))
    assert merged.columns == [*RECORD_SCHEMA.names[:16], "source"]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_a_correction_changes_only_later_reports(spark):
    rows = [
        _job("a", datetime(2025, 1, 20), 1, 14),
        _job("a", datetime(2025, 3, 1), 2, 11),  # exported at midnight: the report of that day leaves it out
        _job("b", datetime(2025, 1, 31, 23), 1, 11),
    ]
    records = spark.createDataFrame([tuple(r.get(f.name) for f in RECORD_SCHEMA) for r in rows], RECORD_SCHEMA)
    got = kpis_as_reported(records).select("month", F.col("report_date").cast("string"), "job_count", "on_time_pct").collect()
    assert sorted(map(tuple, got)) == [
        ("2025-01", "2025-02-01", 2, 50.0),
        ("2025-01", "2025-03-01", 2, 50.0),
        ("2025-01", "2025-04-01", 1, 100.0),
        ("2025-02", "2025-04-01", 1, 100.0),
    ]
    assert kpis_as_reported(records.limit(0)).isEmpty()


def test_parts_of_late_hours_add_up(spark, data_root):
    data = f"{data_root}/odd"
    stops = spark.read.parquet(f"{data}/job_stops.parquet")
    rows = lateness_breakdown(current_jobs(read_job_records(spark, data)), stops).collect()
    assert rows
    for r in rows:
        assert r.start_delay_hrs + r.planned_stop_hrs + r.fault_hrs + r.pace_hrs == pytest.approx(r.late_hrs)
