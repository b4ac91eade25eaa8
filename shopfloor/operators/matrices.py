"""Two-key matrices: crew by department and shift, capacity by machine and
department, delay causes by department.

The long form (row key, column key, value) is the main result; its schema
does not depend on the data. Where empty cells must read 0, the full grid is
built with ``pivot`` on the bounded key (departments), filled, and unpivoted
back, so no cross join is needed and the unbounded key (free-text causes)
stays spread over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.derive import with_measures
from shopfloor.operators.kpis import avg_capacity_pct, avg_resource_pct
from shopfloor.storage import stored


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def resource_matrix(jobs: DataFrame) -> DataFrame:
    """Mean crew percentage per (department, shift); pairs without a value absent."""
    m = with_measures(jobs).where(_both("department", "shift") & F.col("resource_util_cents").isNotNull())
    return m.groupBy("department", "shift").agg(avg_resource_pct().alias("avg_resource_pct"))


def resource_matrix_wide(jobs: DataFrame, shifts: list[str]) -> DataFrame:
    """Wide view of ``resource_matrix``: a column per listed shift, empty cells null."""
    wide = resource_matrix(jobs).groupBy("department").pivot("shift", shifts).agg(F.first("avg_resource_pct"))
    return wide.toDF("department", *_unique_names(shifts))


def _fill_grid(cells: DataFrame, row_key: str, col_key: str, value: str, fill) -> DataFrame:
    """Complete a long table to the full row-key x column-key grid, filling gaps.

    The cells are read three times, so they are computed once and stored.
    ``col_key`` must have few distinct values (departments): they are gathered
    into one array, attached to every distinct row key and exploded. Keys are
    compared exactly, so text variants stay separate cells.
    """
    cells = stored(cells, "cells")
    keys = cells.agg(F.collect_set(col_key).alias("_keys"))
    rows = cells.select(row_key).distinct()
    grid = _attach_row(rows, keys).select(row_key, F.explode("_keys").alias(col_key))
    return grid.join(cells, [row_key, col_key], "left").select(
        row_key, col_key, F.coalesce(F.col(value), F.lit(fill)).alias(value)
    )


def _attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table to every row of ``df`` (broadcast)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def _unique_names(values: list[str]) -> list[str]:
    """Column names for pivoted values, unique even where Spark ignores case."""
    seen: dict[str, int] = {}
    out = []
    for v in values:
        k = v.lower()
        seen[k] = seen.get(k, 0) + 1
        out.append(v if seen[k] == 1 else f"{v}#{seen[k]}")
    return out


def pivot_wide(cells: DataFrame, row_key: str, col_key: str, value: str, fill=None, most: int = 1000) -> DataFrame:
    """Wide view of a long table: one row per ``row_key``, one column per ``col_key`` value.

    The column values are read from the long table first, so the pivot runs
    with an explicit value list. More of them than ``most`` are an error.
    """
    cells = stored(cells, "cells")
    values = sorted(r[0] for r in cells.select(col_key).distinct().limit(most + 1).collect())
    if len(values) > most:
        raise ValueError(f"{col_key} has more than {most} values, too many for columns")
    wide = cells.groupBy(row_key).pivot(col_key, values).agg(F.first(value))
    wide = wide.toDF(row_key, *_unique_names(values))
    return wide.na.fill(fill) if fill is not None else wide


def capacity_matrix(jobs: DataFrame) -> DataFrame:
    """Mean capacity percentage per (machine, department), 0 where a pair has no value.

    Machines and departments are those with at least one value in a row whose
    other key is also present, so a machine or department with no value at
    all is dropped before the grid is filled.
    """
    return _fill_grid(_capacity_cells(jobs), "machine_id", "department", "avg_capacity_pct", 0.0).select(
        "machine_id", "department", F.col("avg_capacity_pct").cast("double")
    )


def _capacity_cells(jobs: DataFrame) -> DataFrame:
    m = with_measures(jobs).where(_both("machine_id", "department") & F.col("capacity_util_cents").isNotNull())
    return m.groupBy("machine_id", "department").agg(avg_capacity_pct().alias("avg_capacity_pct"))


def capacity_matrix_wide(jobs: DataFrame) -> DataFrame:
    """Wide view of ``capacity_matrix``: one row per machine, a column per department."""
    return pivot_wide(_capacity_cells(jobs), "machine_id", "department", "avg_capacity_pct", 0.0)


def _cause_cells(jobs: DataFrame) -> DataFrame:
    src = jobs.where(_both("department", "delay_reason") & (F.col("delay_reason") != "No Delay"))
    return src.groupBy("department", "delay_reason").agg(F.count(F.lit(1)).alias("job_count"))


def department_cause_counts(jobs: DataFrame) -> DataFrame:
    """Row counts per (department, cause) over attributed delays, 0 for empty cells.

    Causes include free text and grow with the data; departments are few. The
    grid is therefore built per cause, with the department list attached.
    """
    return _fill_grid(_cause_cells(jobs), "delay_reason", "department", "job_count", 0).select(
        "department", "delay_reason", F.col("job_count").cast("long")
    )


def department_cause_counts_wide(jobs: DataFrame) -> DataFrame:
    """Wide view: a row per cause, a column per department, zero-filled."""
    return pivot_wide(_cause_cells(jobs), "delay_reason", "department", "job_count", 0)


def department_cause_share(counts: DataFrame) -> DataFrame:
    """Each cause's percentage of its department's delayed rows."""
    counts = stored(counts, "cause-counts")
    totals = counts.groupBy("department").agg(F.sum("job_count").alias("_total"))
    return counts.join(totals, "department").select(
        "department",
        "delay_reason",
        F.coalesce(F.try_divide(F.col("job_count") * 100.0, F.col("_total")), F.lit(0.0)).alias("share_pct"),
    )


def department_cause_stack(counts: DataFrame) -> DataFrame:
    """Running share bounds of causes within each department, causes in name order.

    Bounds come from running sums of the integer counts, so the last cause of
    a department ends at exactly 100.
    """
    from shopfloor.operators.ordering import running_totals

    counts = stored(counts, "cause-counts")
    totals = counts.groupBy("department").agg(F.sum("job_count").alias("_total"))
    out = running_totals(
        counts,
        [F.col("delay_reason").asc()],
        {"_before": F.col("job_count")},
        partition_by=["department"],
        inclusive=False,
    ).join(totals, "department")

    def pct(c):
        return F.coalesce(F.try_divide(c * 100.0, F.col("_total")), F.lit(0.0))

    return out.select(
        "department",
        "delay_reason",
        pct(F.col("_before")).alias("lower_pct"),
        pct(F.col("_before") + F.col("job_count")).alias("upper_pct"),
    )
