"""Statistical aggregate expressions: least squares, Student's t p-values, grids."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def regression_aggregates(y: Column, x: Column) -> list[Column]:
    """Count, means, centred sums of squares and whether values vary, over complete (y, x) pairs.

    Spark's ``regr_*`` aggregates skip pairs with a null on either side and
    combine partial results with a numerically stable update. Merging still
    rounds, so a constant column can get a sum of squares just above zero;
    only its least and greatest value tell it from one that varies.
    """
    both = x.isNotNull() & y.isNotNull()
    varies = lambda c: F.min(F.when(both, c)) < F.max(F.when(both, c))
    return [
        varies(x).alias("_x_varies"),
        varies(y).alias("_y_varies"),
        F.regr_count(y, x).alias("_n"),
        F.regr_avgx(y, x).alias("_mx"),
        F.regr_avgy(y, x).alias("_my"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
    ]


def regr_t_pvalue(r: Column, k: Column) -> Column:
    """Two-sided p-value of Pearson's ``r`` with ``k`` degrees of freedom.

    Equals the regularised incomplete beta function I(1 - r^2; k/2, 1/2),
    evaluated by the Commons Math library that ships with Spark.
    """
    x = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        (k / 2.0).cast("double"),
        F.lit(0.5),
    ).cast("double")


def regression_statistics() -> list[Column]:
    """Slope, intercept, r, p-value and slope standard error from ``regression_aggregates``.

    Undefined statistics are null, never an error: slope and intercept when x
    is constant or there are fewer than two pairs; r when x or y is constant;
    the standard error and p-value also when there are fewer than three pairs.
    """
    n, mx, my = F.col("_n"), F.col("_mx"), F.col("_my")
    sxx, syy, sxy = F.when(F.col("_x_varies"), F.col("_sxx")), F.when(F.col("_y_varies"), F.col("_syy")).otherwise(0.0), F.when(F.col("_y_varies"), F.col("_sxy")).otherwise(0.0)
    slope = F.when((n >= 2) & (sxx > 0), sxy / sxx)
    intercept = my - slope * mx
    raw_r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    r = F.when(raw_r > 1.0, 1.0).when(raw_r < -1.0, -1.0).otherwise(raw_r)
    k = n - 2
    resid = F.greatest(F.lit(0.0), syy - slope * sxy)
    std_err = F.when((k >= 1) & (sxx > 0), F.sqrt(resid / k / sxx))
    p_value = F.when((k >= 1) & r.isNotNull(), regr_t_pvalue(r, k))
    return [
        n.cast("long").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r.alias("r"),
        p_value.alias("p_value"),
        std_err.alias("std_err"),
    ]


def even_grid(lo: Column, hi: Column, i: Column, points: int) -> Column:
    """Point ``i`` of ``points`` evenly spaced values from ``lo`` to ``hi``; the last is ``hi``."""
    step = (hi - lo) / float(points - 1)
    return F.when(i == points - 1, hi).otherwise(lo + i * step)


SQRT_2PI = math.sqrt(2.0 * math.pi)
