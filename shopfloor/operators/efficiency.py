"""Efficiency bands: counts, shares, band-order views and shift comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.derive import with_measures
from shopfloor.operators.ordering import with_position
from shopfloor.schema import EFFICIENCY_BANDS


def band_table(spark: SparkSession) -> DataFrame:
    """The four efficiency bands as a four-row table (segment_order, eff_segment)."""
    return spark.createDataFrame(
        [(o, label) for o, label, _, _ in EFFICIENCY_BANDS], "segment_order int, eff_segment string"
    )


def segment_counts(jobs: DataFrame) -> DataFrame:
    """Rows per efficiency band; always four rows, 0 for an empty band."""
    counts = (
        with_measures(jobs)
        .where(F.col("segment_order").isNotNull())
        .groupBy("segment_order")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    bands = F.broadcast(band_table(jobs.sparkSession))
    return bands.join(counts, "segment_order", "left").select(
        "segment_order", "eff_segment", F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count")
    )


def segment_report(jobs: DataFrame) -> DataFrame:
    """Band counts with their share of all rows and of banded rows, from one pass.

    The per-band aggregate has at most five rows (four bands and "no band"),
    so both denominators come from a window over that tiny table.
    """
    m = with_measures(jobs)
    per_band = m.groupBy("segment_order").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    per_band = per_band.select(
        "segment_order",
        "n",
        F.sum("n").over(everything).alias("_all"),
        F.sum(F.when(F.col("segment_order").isNotNull(), F.col("n"))).over(everything).alias("_banded"),
    )
    # The row of jobs without a band stays until its totals have reached every band.
    out = band_table(jobs.sparkSession).join(per_band, "segment_order", "full")
    out = out.withColumns(
        {
            "_all": F.max("_all").over(everything),
            "_banded": F.max("_banded").over(everything),
        }
    )
    n = F.coalesce("n", F.lit(0))
    return out.where(F.col("eff_segment").isNotNull()).select(
        "segment_order",
        "eff_segment",
        n.cast("long").alias("job_count"),
        F.try_divide(n * 100.0, F.col("_all")).alias("pct_of_all"),
        F.try_divide(n * 100.0, F.col("_banded")).alias("pct_of_banded"),
    )


def segment_share_of_all(jobs: DataFrame) -> DataFrame:
    return segment_report(jobs).select("eff_segment", "job_count", "pct_of_all")


def segment_share_of_banded(jobs: DataFrame) -> DataFrame:
    return segment_report(jobs).select("eff_segment", "job_count", "pct_of_banded")


def segments_in_band_order(counts: DataFrame) -> DataFrame:
    """Band counts with position equal to band order."""
    return counts.select(F.col("segment_order").alias("position"), "eff_segment", "job_count")


def segment_scores(jobs: DataFrame, min_jobs: int = 2) -> DataFrame:
    """Scores of banded rows whose band holds at least ``min_jobs`` rows."""
    m = with_measures(jobs).where(F.col("segment_order").isNotNull())
    big = m.groupBy("segment_order").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_jobs)
    # At most four rows: one per band.
    return m.join(F.broadcast(big.select("segment_order")), "segment_order", "left_semi").select(
        "job_id", "eff_segment", "efficiency_score"
    )


def shifts_by_efficiency(by_shift: DataFrame) -> DataFrame:
    """Shifts ranked by mean efficiency, lowest first, nulls last."""
    return with_position(by_shift, [F.col("avg_efficiency").asc_nulls_last(), F.col("shift").asc()]).select(
        "position", "shift", "avg_efficiency"
    )


def shift_efficiency_vs_overall(jobs: DataFrame) -> DataFrame:
    """Flag shifts whose mean score is at or above the mean over all rows.

    One pass: grouping sets give the per-shift means and the overall mean
    (null shifts included) together; the overall mean is then spread to the
    shift rows by a window over those few result rows.
    """
    m = with_measures(jobs)
    g = m.groupingSets([[], ["shift"]], "shift").agg(
        F.grouping_id("shift").alias("_gid"), F.avg("score").alias("avg_efficiency")
    )
    g = g.withColumn(
        "overall_efficiency", F.max(F.when(F.col("_gid") == 1, F.col("avg_efficiency"))).over(Window.partitionBy())
    )
    return g.where((F.col("_gid") == 0) & F.col("shift").isNotNull()).select(
        "shift",
        "avg_efficiency",
        "overall_efficiency",
        (F.col("avg_efficiency") >= F.col("overall_efficiency")).alias("at_or_above"),
    )
