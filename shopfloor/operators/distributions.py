"""Distribution statistics: histogram, kernel density, box statistics, regression.

Each is a summary pass (one small aggregate), a broadcast of that summary,
and a second pass over the rows, so no group's values are ever gathered in
one place. Summaries with a fixed number of rows (one row, four bands, a
point grid) are broadcast explicitly; per-department summaries are left to
adaptive execution, which broadcasts them when their measured size is small
and can split skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.measures import clean
from shopfloor.functions.stats import SQRT_2PI, even_grid, regression_aggregates, regression_statistics
from shopfloor.operators.derive import is_attributed, is_positive_delay, with_measures


def _attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table to every row of ``df``."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


# ---- histogram --------------------------------------------------------------------


def histogram(values: DataFrame, col: str, bins: int = 25) -> DataFrame:
    """Equal-width histogram of ``col`` from its least to greatest value, empty bins kept.

    Bins are closed on the left, the last also on the right. When all values
    are equal the range is widened by 0.5 on each side. The bin of a value is
    computed arithmetically and then corrected against the published edges
    ``lo + i * w``, so a value on an edge always falls in the bin that edge
    opens.
    """
    v = values.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    st = v.agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"), F.count(F.lit(1)).alias("_n"))
    st = st.where(F.col("_n") > 0).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    w = (hi - lo) / float(bins)
    i0 = F.least(F.floor((F.col("x") - lo) / (hi - lo) * bins).cast("int"), F.lit(bins - 1))
    i1 = F.when(F.col("x") < lo + i0 * w, i0 - 1).otherwise(i0)
    i2 = F.when((i1 < bins - 1) & (F.col("x") >= lo + (i1 + 1) * w), i1 + 1).otherwise(i1)
    counts = _attach_row(v, st).select(i2.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("job_count"))
    grid = st.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    return (
        grid.join(counts, "bin", "left")
        .select(
            b.cast("int").alias("bin"),
            (lo + b * w).alias("lower_hrs"),
            F.when(b == bins - 1, hi).otherwise(lo + (b + 1) * w).alias("upper_hrs"),
            F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count"),
        )
    )


def delay_histogram(jobs: DataFrame, bins: int = 25) -> DataFrame:
    """Histogram of positive start delays; no rows when there is none."""
    return histogram(jobs.where(is_positive_delay()), "delay_hours", bins)


# ---- kernel density ------------------------------------------------------------------


def kernel_density(values: DataFrame, col: str, group_cols: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a grid over each group's own range.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)`` with the sample standard
    deviation ``s``. Groups with fewer than two values, or all values equal,
    give no rows. Equal values are counted first, then every distinct value
    contributes to every grid point of its group; the sums are combined per
    task before the shuffle, so the cost is ``points`` per distinct value and
    the shuffle is ``points`` rows per group per task.
    """
    v = values.select(*group_cols, F.col(col).alias("x")).where(F.col("x").isNotNull())
    st = (
        v.groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("x").alias("_sd"),
            F.min("x").alias("_lo"),
            F.max("x").alias("_hi"),
        )
        .where((F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo")))
        .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2))
    )
    distinct = v.groupBy(*group_cols, "x").agg(F.count(F.lit(1)).alias("_c"))
    if group_cols:
        joined = distinct.join(st, group_cols)
    else:
        joined = _attach_row(distinct, st)
    pts = joined.select(
        *group_cols, "x", "_c", "_n", "_h", "_lo", "_hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    gx = even_grid(F.col("_lo"), F.col("_hi"), F.col("point"), points)
    z = (gx - F.col("x")) / F.col("_h")
    contrib = F.col("_c") * F.exp(-0.5 * z * z)
    dens = pts.groupBy(*group_cols, "point", "_n", "_h", "_lo", "_hi").agg(F.sum(contrib).alias("_s"))
    return dens.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        even_grid(F.col("_lo"), F.col("_hi"), F.col("point"), points).alias("x"),
        (F.col("_s") / (F.col("_n") * F.col("_h") * SQRT_2PI)).alias("density"),
    )


def efficiency_density(jobs: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density of efficiency scores per band, each over its band's range."""
    m = with_measures(jobs).where(F.col("eff_segment").isNotNull())
    return kernel_density(m, "score", ["eff_segment"], points)


def efficiency_density_pooled(jobs: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density of all efficiency scores together."""
    return kernel_density(with_measures(jobs), "score", [], points)


# ---- box statistics --------------------------------------------------------------------


def box_fences(scores: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Exact quartiles and Tukey fences of ``value`` per ``key``."""
    q = F.percentile(value, [0.25, 0.5, 0.75])
    st = scores.groupBy(key).agg(q.alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return st.select(
        key,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        (F.col("_q")[0] - whisker * iqr).alias("_low_fence"),
        (F.col("_q")[2] + whisker * iqr).alias("_high_fence"),
    )


def box_stats(scores: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per ``key``.

    A whisker is the furthest value inside its fence, but never inside the
    box: ``least(q1, min(x >= low fence))`` and likewise above.
    """
    fences = box_fences(scores, key, value, whisker)
    x = F.col(value)
    lo_f, hi_f = F.col("_low_fence"), F.col("_high_fence")
    agg = scores.select(key, value).join(fences, key).groupBy(key, "q1", "median", "q3").agg(
        F.min(F.when(x >= lo_f, x)).alias("_wl"),
        F.max(F.when(x <= hi_f, x)).alias("_wh"),
        F.count_if((x < lo_f) | (x > hi_f)).alias("outlier_count"),
    )
    return agg.select(
        key, "q1", "median", "q3",
        F.least("q1", "_wl").alias("whisker_low"),
        F.greatest("q3", "_wh").alias("whisker_high"),
        "outlier_count",
    )


def box_outliers(scores: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Rows strictly outside their group's Tukey fences."""
    fences = box_fences(scores, key, value, whisker)
    x = F.col(value)
    return scores.join(fences, key).where((x < F.col("_low_fence")) | (x > F.col("_high_fence")))


def efficiency_box_stats(scores: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box statistics of efficiency per department, from ``department_scores`` rows."""
    return box_stats(scores, "department", "efficiency_score", whisker)


def efficiency_outliers(scores: DataFrame, whisker: float = 1.5) -> DataFrame:
    return box_outliers(scores, "department", "efficiency_score", whisker).select(
        "job_id", "department", "efficiency_score"
    )


# ---- regression ------------------------------------------------------------------------


def _regression_rows(jobs: DataFrame) -> DataFrame:
    return jobs.where(is_attributed()).select(
        "department",
        clean("delay_hours").alias("x"),
        clean("efficiency_score").alias("y"),
    )


def linear_fit(rows: DataFrame, y: str, x: str, group_cols: list[str] | None = None) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` over complete pairs, per group."""
    group_cols = group_cols or []
    aggs = regression_aggregates(F.col(y), F.col(x))
    g = rows.groupBy(*group_cols).agg(*aggs) if group_cols else rows.agg(*aggs)
    return g.select(*group_cols, *regression_statistics())


def delay_efficiency_regression(jobs: DataFrame) -> DataFrame:
    """Least squares of efficiency on delay over all attributed-delay rows."""
    return linear_fit(_regression_rows(jobs), "y", "x")


def delay_efficiency_regression_by_department(jobs: DataFrame) -> DataFrame:
    """The same fit per non-null department, for departments with a complete pair."""
    rows = _regression_rows(jobs).where(F.col("department").isNotNull())
    return linear_fit(rows, "y", "x", ["department"]).where(F.col("n") > 0)


def delay_efficiency_trend(jobs: DataFrame, points: int = 100) -> DataFrame:
    """Fitted efficiency at evenly spaced delays from 0 to the largest attributed delay."""
    rows = _regression_rows(jobs)
    g = rows.agg(*regression_aggregates(F.col("y"), F.col("x")), F.max("x").alias("_m"))
    fit = g.select(*regression_statistics(), "_m").where(F.col("slope").isNotNull() & F.col("_m").isNotNull())
    pts = fit.select("slope", "intercept", "_m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    d = even_grid(F.lit(0.0), F.col("_m"), F.col("point"), points)
    return pts.select(
        F.col("point").cast("int").alias("point"),
        d.alias("delay_hours"),
        (F.col("slope") * d + F.col("intercept")).alias("fitted_efficiency"),
    )
