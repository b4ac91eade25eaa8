"""Every table that a report writes, read back and compared with SQL or with the result it was written from."""

import pytest

from shopfloor.plans import delays, efficiency, kpis, reports, schedule, utilization
from shopfloor.sources import read_job_records
from shopfloor.sources.sinks import write_report_tables
from tests.compare import assert_same, duck

MODULES = (delays, efficiency, kpis, schedule, utilization)
#: Tables that no SQL statement describes.
UNSTATED = {"resource_matrix_wide", "capacity_matrix_wide", "segments", "delay_efficiency_regression", "delay_efficiency_trend"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("make", [reports.schedule_tables, reports.resource_tables, reports.efficiency_tables, reports.delay_tables])
def test_written_tables(spark, data_root, fresh_dir, make, folder):
    data = f"{data_root}/{folder}"
    tables = make(read_job_records(spark, data))
    paths = write_report_tables(tables, fresh_dir())
    assert set(paths) == set(tables)
    for name, path in paths.items():
        got = spark.read.parquet(path).toPandas()
        statements = [getattr(m, f"{name.upper()}_SQL") for m in MODULES if hasattr(m, f"{name.upper()}_SQL")]
        assert bool(statements) != (name in UNSTATED), name
        assert_same(got, duck(data).sql(statements[0]).df() if statements else tables[name].toPandas())


def test_csv_tables_have_a_header(spark, fresh_dir):
    paths = write_report_tables({"one": spark.range(3)}, fresh_dir(), fmt="csv")
    assert spark.read.option("header", True).csv(paths["one"]).count() == 3
