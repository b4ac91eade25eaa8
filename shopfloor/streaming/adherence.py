"""Per-department on-time counts of current jobs, kept up to date from a stream.

A job's current row is its latest export (greatest exported_at, then
source_file; among exports tied on both, the greatest department and outcome).
The stream keeps it for each job in its state store, as a plain maximum. After each micro-batch the rows of all jobs are summed
by department into a new version of the small counts table, so a job whose
newest export changes its department or outcome leaves no trace of the old.

Each micro-batch scans the state once, spread over all partitions, so choose
a trigger interval that suits the number of jobs. The checkpoint holds
offsets and state: a restart continues from the last committed micro-batch,
and a replayed one writes a new attempt of its counts version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.measures import on_time
from shopfloor.storage import ChangeLog


def start_adherence_stream(records: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Start the stream of ``records`` (a streaming DataFrame) updating counts in ``table_dir``."""
    log = ChangeLog(records.sparkSession, table_dir)
    newest = (
        records.where(F.col("job_id").isNotNull() & F.col("exported_at").isNotNull())
        .groupBy("job_id")
        .agg(F.max(F.struct("exported_at", "source_file", "department", on_time().alias("on_time"))).alias("job"))
    )

    def count(jobs: DataFrame, batch_id: int) -> None:
        counts = jobs.where(F.col("job.department").isNotNull()).groupBy("job.department").agg(
            F.count(F.lit(1)).alias("job_count"), F.count_if("job.on_time").alias("on_time_jobs")
        )
        log.append(counts.coalesce(1), f"b{batch_id:012d}")

    writer = newest.writeStream.outputMode("complete").foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The counts version of the newest committed micro-batch."""
    log = ChangeLog(spark, table_dir)
    done = log.committed()
    if not done:
        return None
    b = max(done)
    return spark.read.parquet(f"{log.dir}/data/batch_id={b}/attempt={done[b]}")


def department_adherence(counts: DataFrame) -> DataFrame:
    """Final view: departments with current jobs, their on-time count and rate."""
    return counts.where(F.col("job_count") > 0).select(
        "department", "job_count", "on_time_jobs", (F.col("on_time_jobs") * 100.0 / F.col("job_count")).alias("on_time_pct")
    )
