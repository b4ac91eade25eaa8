"""Exact percentiles of whole-number columns in bounded memory and two passes.

Spark's ``percentile`` keeps one counter per distinct value of a group, which
grows with the table where nearly all values differ. Here a first pass, shared
with a group's other aggregates, finds for each wanted rank two values between
which it lies. ``percentile_approx`` bounds its rank error, so the bracket is
certain and narrow. A second pass counts the distinct values inside brackets
and, as one number each, all that lies between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranks are known to a ten-thousandth of a group; brackets reach four times as far to either side.
ACCURACY, REACH = 10_000, 4e-4


def rank_brackets(value: Column, quantiles: dict[str, float]) -> Column:
    """Aggregate: how many values there are, and the bracket of each quantile's ranks."""
    ends = [x for q in sorted(quantiles.values()) for x in (max(q - REACH, 0.0), min(q + REACH, 1.0))]
    return F.struct(F.count(value).alias("rows"), F.percentile_approx(value, ends, ACCURACY).alias("ends"), F.min(value).alias("least"), F.max(value).alias("most"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], brackets: DataFrame, unit: float = 1.0) -> DataFrame:
    """One row per group with the named ``quantiles`` of ``value / unit``, interpolated at rank (n - 1) q.

    ``value`` is a whole number. ``brackets`` has a row for each group, with
    ``_brackets`` from ``rank_brackets`` over the same rows. Rows with a null
    value or key are left out, and so are groups without any other row.
    """
    found = F.col("_brackets")
    count, ends = found["rows"], found["ends"]
    pairs = [(ends[2 * i], ends[2 * i + 1]) for i in range(len(quantiles))]
    # Small groups are counted whole; in others a bracket reaches at least three ranks beyond the wanted ones.
    small = count <= ACCURACY
    pairs = [
        (F.when(small | F.lit(q <= REACH), found["least"]).otherwise(low), F.when(small | F.lit(q >= 1 - REACH), found["most"]).otherwise(high))
        for q, (low, high) in zip(sorted(quantiles.values()), pairs)
    ]
    v = F.col("_value")
    cell, exact = F.lit(None).cast("long"), F.lit(False)
    for low, high in pairs:
        inside = (v >= low) & (v <= high)
        cell = F.when(inside, v).when(v > high, high).otherwise(cell)
        exact = F.when(inside, True).when(v > high, False).otherwise(exact)

    rows = df.select(*keys, F.col(value).alias("_value")).dropna().join(brackets.select(*keys, "_brackets"), keys)
    cells = rows.select(*keys, count.alias("_rows"), cell.alias("_cell"), exact.alias("_exact")).groupBy(*keys, "_rows", "_cell", "_exact").agg(F.count(F.lit(1)).alias("_count"))
    order = Window.partitionBy(*keys).orderBy(F.col("_cell").asc_nulls_first(), F.desc("_exact"))
    running = cells.withColumn("_upto", F.sum("_count").over(order)).where("_exact")

    def at(rank: Column) -> Column:
        held = (F.col("_upto") - F.col("_count") <= rank) & (rank < F.col("_upto"))
        return F.max(F.when(held, F.col("_cell"))) / F.lit(unit)

    def interpolated(q: float) -> Column:
        position = (F.col("_rows") - 1) * F.lit(q)
        low, high = F.floor(position), F.ceil(position)
        below, above = at(low), at(high)
        return F.when(below == above, below).otherwise((high - position) * below + (position - low) * above)

    return running.groupBy(*keys, "_rows").agg(*[interpolated(q).alias(name) for name, q in quantiles.items()]).drop("_rows")
