"""Ranks and running totals over aggregated tables, computed in parallel.

An unpartitioned window sends every row to one task. The tables ranked here
(one row per delay cause, per department and cause, ...) are small for the
named causes but grow with the data through free-text reasons, so ranks and
running totals are computed as a distributed prefix sum instead:

1. range-partition the rows on the sort order, and tag each row with its
   partition; the tagged rows are checkpointed so every later step sees the
   same assignment, even after a lost executor re-runs a task;
2. take running totals within each partition;
3. add the totals of all earlier partitions, from a table with one row per
   partition (and group).

Work is spread over all partitions, and nothing but one number per partition
is combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    order_by: list[Column],
    values: dict[str, Column],
    partition_by: list[str] | None = None,
    inclusive: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append running sums of ``values`` in ``order_by`` order, per ``partition_by`` group.

    ``order_by`` must make rows unique within a group, so that ties advance one
    row at a time. With ``inclusive`` the sum includes the current row, else
    it covers only earlier rows (0 for the first).
    """
    partition_by = list(partition_by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in partition_by] + list(order_by)
    tagged = (
        df.withColumns({f"_v_{k}": v for k, v in values.items()})
        .repartitionByRange(n, *keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    upper = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy("_pid", *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, upper
    )
    local = tagged.withColumns(
        {f"_l_{k}": F.coalesce(F.sum(f"_v_{k}").over(w_local), F.lit(0)) for k in values}
    )
    totals = tagged.groupBy("_pid", *partition_by).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    w_off = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *partition_by, *[F.coalesce(F.sum(f"_t_{k}").over(w_off), F.lit(0)).alias(f"_o_{k}") for k in values]
    )
    joined = local.join(offsets, ["_pid", *partition_by])
    out = joined.withColumns({k: F.col(f"_l_{k}") + F.col(f"_o_{k}") for k in values})
    drop = ["_pid"] + [f"_{p}_{k}" for k in values for p in ("v", "l", "o")]
    return out.drop(*drop)


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Append a 1-based position in ``order_by`` order (which must be unique)."""
    out = running_totals(df, order_by, {name: F.lit(1)})
    return out.withColumn(name, F.col(name).cast("int"))


def running_max_before(
    df: DataFrame,
    order_by: list[Column],
    value: Column,
    name: str,
    partition_by: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: the greatest ``value`` of the earlier rows of each group, null for the first.

    Built like ``running_totals``: range partitions on (group, order), a
    maximum within each partition, and the maxima of all earlier partitions
    of the group from a table with one row per partition and group. A group
    larger than a partition is spread over several tasks.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in partition_by] + list(order_by)
    tagged = (
        df.withColumn("_v", value)
        .repartitionByRange(n, *keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w_local = Window.partitionBy("_pid", *partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_l", F.max("_v").over(w_local))
    maxima = tagged.groupBy("_pid", *partition_by).agg(F.max("_v").alias("_t"))
    w_off = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select("_pid", *partition_by, F.max("_t").over(w_off).alias("_o"))
    joined = local.join(offsets, ["_pid", *partition_by])
    return joined.withColumn(name, F.greatest("_l", "_o")).drop("_pid", "_v", "_l", "_o")
