"""Tables that grow between runs, empty and constant input, and difficult CSV fields."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopfloor import storage
from shopfloor.operators import distributions, efficiency, kpis
from shopfloor.plans import exports, records
from shopfloor.schema import RECORD_SCHEMA
from shopfloor.sources import read_job_records
from shopfloor.sources.csv_files import scan_jobs_csv
from shopfloor.sources.csv_lines import parse_integer, split_fields, strip_carriage_return
from shopfloor.streaming.incremental import MonthlyKpiTable


def _copy(spark, data_root, folder, half=False):
    """The small table set, job_records whole or up to the middle of all export times; files are replaced between runs."""
    rows = spark.read.parquet(f"{data_root}/odd/job_records.parquet")
    if half:
        times = sorted(r[0] for r in rows.select("exported_at").collect())
        rows = rows.where(F.col("exported_at") <= F.lit(times[len(times) // 2]))
    rows.write.mode("overwrite").parquet(f"{folder}/job_records.parquet")
    lines = spark.read.parquet(f"{data_root}/odd/job_export_lines.parquet")
    lines.write.mode("overwrite").parquet(f"{folder}/job_export_lines.parquet")


@pytest.mark.parametrize("query", [records.incremental_monthly_kpis, exports.upsert_job_exports])
def test_rows_exported_later_are_taken_in(spark, data_root, fresh_dir, query):
    grown, whole = fresh_dir(), fresh_dir()
    _copy(spark, data_root, grown, half=True)
    before = query(spark, grown).count()
    _copy(spark, data_root, grown)
    _copy(spark, data_root, whole)
    got, want = query(spark, grown), query(spark, whole)
    key = got.columns[0]
    assert before > 0
    assert got.select(key).exceptAll(want.select(key)).isEmpty() and want.select(key).exceptAll(got.select(key)).isEmpty()
    count = "job_count" if "job_count" in got.columns else "source"
    assert sorted(map(tuple, got.select(key, count).collect()), key=str) == sorted(map(tuple, want.select(key, count).collect()), key=str)


def test_exports_without_name_or_time_are_read_once(spark, fresh_dir):
    def exported(*rows):
        whole = [tuple({"job_id": job, "scheduled_start": datetime(2024, month, 5), "source_file": name, "exported_at": at}.get(c) for c in RECORD_SCHEMA.names) for job, month, name, at in rows]
        return spark.createDataFrame(whole, RECORD_SCHEMA)

    table, day = MonthlyKpiTable(spark, fresh_dir()), datetime(2024, 6, 1)
    counts = lambda: {r["month"][-2:]: r["job_count"] for r in table.monthly().collect()}
    first = exported(("J1", 1, "a.csv", None), ("J2", 2, None, day), ("J3", 2, None, None))
    assert table.run(first) and counts() == {"01": 1, "02": 2}
    assert table.run(first) is None
    assert table.run(first.union(exported(("J1", 3, "b.csv", day), ("J2", 3, "b.csv", day)))) and counts() == {"02": 1, "03": 2}


def test_late_rows_of_a_processed_day_are_read_without_copies(spark, fresh_dir):
    def exported(*rows):
        whole = [tuple({"job_id": job, "scheduled_start": datetime(2024, month, 5), "source_file": "a.csv", "exported_at": at}.get(c) for c in RECORD_SCHEMA.names) for job, month, at in rows]
        return spark.createDataFrame(whole, RECORD_SCHEMA)

    copies = lambda: storage.list_dirs(spark, spark.sparkContext._jsc.sc().getCheckpointDir().get())
    table, before = MonthlyKpiTable(spark, fresh_dir()), [x for x in copies() if x.startswith("rdd-")]
    counts = lambda: {r["month"][-2:]: r["job_count"] for r in table.monthly().collect()}
    noon, morning = datetime(2024, 6, 1, 12), datetime(2024, 6, 1, 6)
    first = exported(("J1", 1, noon), ("J2", 2, noon))
    assert table.run(first) and counts() == {"01": 1, "02": 1}
    late = first.union(exported(("J1", 3, morning), ("J3", 3, morning)))
    assert table.run(late) and counts() == {"01": 1, "02": 1, "03": 1}
    assert table.run(late.union(exported(("J4", 4, noon)))) is None  # an export is read once
    assert [x for x in copies() if x.startswith("rdd-")] == before


def test_a_run_passes_over_older_exports(spark, fresh_dir):
    """J1 moves to another month and back; the reader gets the span of changed file names, so it can leave older data out."""
    folder, table = fresh_dir(), MonthlyKpiTable(spark, fresh_dir())
    months = {datetime(2024, 6, day, 9): month for day, month in ((1, 1), (2, 2), (3, 1))}
    for n, (at, month) in enumerate(months.items(), 1):
        row = {"job_id": "J1", "scheduled_start": datetime(2024, month, 5), "source_file": f"{at:%m%d}.csv", "exported_at": at}
        spark.createDataFrame([tuple(row.get(c) for c in RECORD_SCHEMA.names)], RECORD_SCHEMA).write.mode("append").parquet(folder)
        records = spark.read.parquet(folder)
        if n > 1:
            plan = table._unread(records)[0]._jdf.queryExecution().executedPlan().toString()
            assert f"GreaterThanOrEqual(source_file,060{n}.csv)" in plan
        assert table.run(records)
        assert [(r["month"], r["job_count"]) for r in table.monthly().collect()] == [(f"2024-0{month}", 1)]
        assert table.run(records) is None


def test_constant_delay_gives_null_statistics(spark, data_root):
    jobs = read_job_records(spark, f"{data_root}/odd").withColumn("delay_hours", F.lit(2.0))
    fit = distributions.delay_efficiency_regression(jobs).first()
    assert fit["n"] > 2 and fit["slope"] is None and fit["std_err"] is None and fit["p_value"] is None


@pytest.mark.parametrize("hours", [0.1, 2.3, 7.7])
def test_constant_delay_over_many_partitions(spark, hours):
    """Merged sums of squares of 0.1 or 7.7 aren't quite zero; one department's delays vary."""
    jobs = spark.range(10_007).select(
        F.when(F.col("id") % 3 == 0, "Packaging").otherwise("Assembly").alias("department"),
        F.lit("Power Outage").alias("delay_reason"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 5).otherwise(F.lit(hours)).cast("double").alias("delay_hours"),
        (F.col("id") % 89).cast("double").alias("efficiency_score"),
    ).repartition(7)
    fits = {r["department"]: r for r in distributions.delay_efficiency_regression_by_department(jobs).collect()}
    assert fits["Packaging"]["slope"] is not None and fits["Assembly"]["n"] == 6671
    assert [fits["Assembly"][x] for x in ("slope", "intercept", "r", "p_value", "std_err")] == [None] * 5
    constant = jobs.where("department = 'Assembly'")
    assert distributions.delay_efficiency_regression(constant).first()["slope"] is None
    assert distributions.delay_efficiency_trend(constant).isEmpty()
    level = distributions.delay_efficiency_regression(jobs.withColumn("efficiency_score", F.lit(hours))).first()
    assert (level["slope"], level["r"]) == (0.0, None) and abs(level["intercept"] - hours) < 1e-12


def test_share_of_all_is_zero_without_banded_jobs(spark, data_root):
    jobs = read_job_records(spark, f"{data_root}/odd").withColumn("efficiency_score", F.lit(None).cast("double"))
    rows = efficiency.segment_share_of_all(jobs).collect()
    assert len(rows) == 4 and {r["pct_of_all"] for r in rows} == {0.0}
    assert {r["pct_of_all"] for r in efficiency.segment_share_of_all(jobs.limit(0)).collect()} == {None}


def test_dashboard_of_an_empty_table_has_its_overall_row(spark, data_root):
    jobs = read_job_records(spark, f"{data_root}/odd")
    assert [r["level"] for r in kpis.kpi_dashboard(jobs.limit(0)).collect()] == ["overall"]
    assert kpis.kpi_dashboard(jobs).where("level = 'overall'").count() == 1


def test_csv_fields(spark):
    long = "x," * 500_000
    cases = {
        "a,b,": ["a", "b", ""],
        "": [""],
        f'"{long}",b': [long, "b"],
        'ab"c,d"e,f': ['ab"c,d"e', "f"],
        '"abc"def,g': ['"abc"def', "g"],
        '"say ""hi"", now",2': ['say "hi", now', "2"],
        'a,"never closed, b': ["a", '"never closed, b'],
        'a\x1fb,"c\x1e0,\x1f","\x1e1",\x1e': ["a\x1fb", "c\x1e0,\x1f", "\x1e1", "\x1e"],
    }
    rows = spark.createDataFrame([(line,) for line in cases], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    assert {r["line"]: r["fields"] for r in rows.collect()} == cases


def test_carriage_returns_and_integers(spark):
    line = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string").select(strip_carriage_return(F.col("line")))
    assert [r[0] for r in line.collect()] == ["a\r", "b", "c"]
    cases = {"12": 12, "12.0": 12, "-3.": -3, "12.00000000001": None, "1.5": None, "": None, "x": None, "99999999999999999999": None}
    got = spark.createDataFrame([(x,) for x in cases], "x string").select("x", parse_integer(F.col("x")).alias("n"))
    assert {r["x"]: r["n"] for r in got.collect()} == cases


def test_quoted_line_break_in_a_csv_file(spark, fresh_dir):
    from shopfloor.schema import CSV_HEADER_NAMES

    path = f"{fresh_dir()}/jobs.csv"
    with open(path, "w") as out:
        out.write(",".join(CSV_HEADER_NAMES) + "\n" + 'J1' + "," * (len(CSV_HEADER_NAMES) - 1) + '"two\nlines"\n')
    rows = scan_jobs_csv(spark, path).collect()
    assert len(rows) == 1 and rows[0]["delay_reason"] == "two\nlines"
