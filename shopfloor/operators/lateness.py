"""How late planned jobs will end, learned from finished jobs: a chance to be late, and a date to promise."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.measures import hours_between, micros_between
from shopfloor.operators.records import documented_label
from shopfloor.schema import DEPARTMENTS, SHIFTS
from shopfloor.storage import stored


def _size(name: str) -> Column:
    """A count on a log scale, so that a few huge ones don't rule the fit; 0 if missing."""
    return F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("double"))


def planned_features() -> dict[str, Column]:
    """What is known of a job when it is planned. Texts are categories, numbers are measures."""
    return {
        "machine": F.col("machine_id"),
        "department_name": documented_label(F.col("department"), DEPARTMENTS),
        "shift_name": documented_label(F.col("shift"), SHIFTS),
        "weekday": F.dayofweek("scheduled_start").cast("string"),
        "hour": F.hour("scheduled_start").cast("string"),
        "planned_hours": F.log1p(F.greatest(hours_between("scheduled_start", "scheduled_end"), F.lit(0.0))),
        "planned_units": _size("scheduled_qty"),
        "capacity": _size("machine_capacity"),
        "crew": _size("max_workers"),
        "load": F.least(F.coalesce(F.try_divide("scheduled_qty", "machine_capacity"), F.lit(1.0)), F.lit(2.0)),
    }


def late_job_risk(current: DataFrame, cutoff: str = "2025-07-01 00:00:00", num_features: int = 4096, penalty: float = 0.02) -> DataFrame:
    """Late probability of each job planned to start at or after ``cutoff``.

    A logistic regression learns from the jobs planned before the cutoff and
    finished before it. Categories are hashed to ``num_features`` columns, so
    no list of them is built and an unseen machine gets the general rate.
    ``penalty`` (L2) holds back effects that few jobs support. Without such jobs the result is empty.
    """
    features = planned_features()
    at = F.lit(cutoff).cast("timestamp_ntz")
    jobs = current.where(F.col("scheduled_start").isNotNull() & F.col("scheduled_end").isNotNull()).select(
        "job_id",
        "scheduled_start",
        "actual_end",
        (F.col("actual_end") > F.col("scheduled_end")).alias("late"),
        *[value.alias(name) for name, value in features.items()],
    )
    hashed = FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=num_features).transform(jobs)
    finished = hashed.where((F.col("scheduled_start") < at) & (F.col("actual_end") < at))
    upcoming = hashed.where(F.col("scheduled_start") >= at)
    if finished.isEmpty():
        return upcoming.select("job_id", "late", F.lit(0.0).alias("late_probability")).limit(0)
    labelled = finished.select("features", F.col("late").cast("double").alias("label"))
    model = LogisticRegression(family="binomial", regParam=penalty).fit(labelled)
    return model.transform(upcoming).select("job_id", "late", vector_to_array("probability")[1].alias("late_probability"))


def promised_finish_times(
    current: DataFrame, cutoff: str = "2025-07-01 00:00:00", chance: float = 0.95, least_jobs: int = 1000
) -> DataFrame:
    """For each job planned to start at or after ``cutoff``, the time by which it will have ended with ``chance``.

    The promise is the planned end plus a margin: the ``chance`` percentile of
    the time by which jobs like it, finished before the cutoff, overran. Jobs
    are alike in department and planned length, in steps of two hours up to
    twelve. With fewer than ``least_jobs`` such jobs the whole department
    counts, then all jobs. Without finished jobs the result is empty.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    length = F.least(F.greatest(F.floor(hours_between("scheduled_start", "scheduled_end") / 2), F.lit(0)), F.lit(6))
    jobs = current.where(F.col("scheduled_start").isNotNull() & F.col("scheduled_end").isNotNull()).select(
        "job_id", "scheduled_start", "scheduled_end", "actual_end",
        F.coalesce(documented_label(F.col("department"), DEPARTMENTS), F.lit("")).alias("_department"),
        length.alias("_length"),
    )
    margins = (
        jobs.where((F.col("scheduled_start") < at) & (F.col("actual_end") < at))
        .rollup("_department", "_length")
        .agg(
            F.grouping_id().alias("_level"),
            F.count(F.lit(1)).alias("_jobs"),
            F.percentile_approx(micros_between("scheduled_end", "actual_end"), chance, 10000).alias("_margin"),
        )
    )
    margins = stored(margins, "overrun-margins")
    enough = margins.where(F.col("_jobs") >= least_jobs)
    alike = enough.where("_level = 0").select("_department", "_length", F.col("_margin").alias("_alike"))
    department = enough.where("_level = 1").select("_department", F.col("_margin").alias("_in_department"))
    overall = margins.where("_level = 3").select(F.max("_margin")).scalar()
    margin = F.coalesce("_alike", "_in_department", overall)
    return (
        jobs.where(F.col("scheduled_start") >= at)
        .join(alike, ["_department", "_length"], "left")
        .join(department, "_department", "left")
        .select("job_id", "scheduled_end", F.timestamp_add("MICROSECOND", margin, "scheduled_end").alias("promised_end"))
        .where(F.col("promised_end").isNotNull())
    )
