"""Streams whose files arrive out of order, and the late-job model on held-out jobs."""

import math

from pyspark.sql import functions as F

from shopfloor.operators.lateness import late_job_risk, promised_finish_times
from shopfloor.operators.records import current_jobs
from shopfloor.plans import events, streams
from shopfloor.schema import EVENT_SCHEMA, RECORD_SCHEMA
from shopfloor.sources import read_job_records
from shopfloor.sources.tables import read_stream
from shopfloor.streaming import adherence, completions, job_state
from tests.compare import assert_same, duck


def _in_parts(spark, source, target, order, parts=4):
    """The rows of ``source`` as one file per part of their ``order``, written latest first."""
    rows = spark.read.parquet(source)
    cuts = rows.withColumn("_us", F.unix_micros(F.col(order).cast("timestamp"))).approxQuantile("_us", [i / parts for i in range(1, parts)], 0.01)
    part = sum((F.unix_micros(F.col(order).cast("timestamp")) > c).cast("int") for c in cuts)
    for i in reversed(range(parts)):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(target)


def test_adherence_does_not_depend_on_batch_order(spark, data_root, fresh_dir):
    folder = fresh_dir()
    _in_parts(spark, f"{data_root}/odd/job_records.parquet", f"{folder}/job_records.parquet", "exported_at")
    stream = read_stream(spark, folder, "job_records", RECORD_SCHEMA, max_files_per_trigger=1)
    adherence.start_adherence_stream(stream, f"{folder}/out", f"{folder}/progress").awaitTermination()
    got = adherence.department_adherence(adherence.latest_counts(spark, f"{folder}/out")).toPandas()
    assert_same(got, duck(f"{data_root}/odd").sql(streams.STREAMING_ADHERENCE_BY_DEPARTMENT_SQL).df())


def test_hourly_windows_keep_events_that_arrive_out_of_order(spark, data_root, fresh_dir):
    folder = fresh_dir()
    _in_parts(spark, f"{data_root}/sf0.001/job_events.parquet", f"{folder}/job_events.parquet", "received_at")
    stream = read_stream(spark, folder, "job_events", EVENT_SCHEMA, max_files_per_trigger=1)
    completions.start_hourly_completions_stream(stream, f"{folder}/out", f"{folder}/progress").awaitTermination()
    closed = completions.closed_windows(spark, f"{folder}/out")
    got = completions.complete_windows(closed, spark.read.parquet(f"{folder}/job_events.parquet")).toPandas()
    assert_same(got, duck(f"{data_root}/sf0.001").sql(events.HOURLY_COMPLETIONS_STREAM_SQL).df())


def test_job_states_over_several_runs(spark, data_root, fresh_dir):
    """Events arrive latest first, and all of them once more in a later run; a single batch is read without a shuffle."""
    folder, source = fresh_dir(), f"{data_root}/odd/job_events.parquet"
    _in_parts(spark, source, f"{folder}/job_events.parquet", "received_at")

    def run():
        stream = read_stream(spark, folder, "job_events", EVENT_SCHEMA, max_files_per_trigger=2)
        job_state.start_job_state_stream(stream, f"{folder}/out", f"{folder}/progress").awaitTermination()
        return job_state.current_states(spark, f"{folder}/out").toPandas()

    want = duck(f"{data_root}/odd").sql(events.JOB_STATE_FROM_EVENTS_SQL).df()
    assert_same(run(), want)
    spark.read.parquet(source).coalesce(1).write.mode("append").parquet(f"{folder}/job_events.parquet")
    assert_same(run(), want)
    stream = read_stream(spark, folder, "job_events", EVENT_SCHEMA)
    job_state.start_job_state_stream(stream, f"{folder}/whole", f"{folder}/whole_progress").awaitTermination()
    states = job_state.current_states(spark, f"{folder}/whole")
    assert "Aggregate" not in states._jdf.queryExecution().optimizedPlan().toString()
    assert_same(states.toPandas(), want)


def test_late_job_risk_on_jobs_after_the_cutoff(spark, data_root):
    current = current_jobs(read_job_records(spark, f"{data_root}/sf0.01"))
    cutoff = "2025-07-01 00:00:00"
    scored = late_job_risk(current, cutoff)
    share = (
        current.where(F.col("scheduled_start") < cutoff)
        .where(F.col("scheduled_end").isNotNull() & (F.col("actual_end") < F.lit(cutoff).cast("timestamp_ntz")))
        .groupBy("department")
        .agg(F.avg((F.col("actual_end") > F.col("scheduled_end")).cast("double")).alias("share"))
    )
    rows = scored.join(current.select("job_id", "department"), "job_id").join(share, "department").where("late is not null").collect()

    def loss(column):
        clipped = [min(max(r[column], 0.01), 0.99) for r in rows]
        return -sum(math.log(p if r["late"] else 1 - p) for p, r in zip(clipped, rows)) / len(rows)

    assert len(rows) > 1000 and loss("late_probability") <= loss("share") + 0.01
    print("log loss", loss("late_probability"), "by department share", loss("share"))


def test_late_job_risk_without_finished_jobs(spark, data_root):
    current = current_jobs(read_job_records(spark, f"{data_root}/odd"))
    assert late_job_risk(current.where("actual_end is null")).isEmpty()
    assert late_job_risk(current, "2020-01-01 00:00:00").isEmpty()


def test_promised_finish_times_on_jobs_after_the_cutoff(spark, data_root):
    current = current_jobs(read_job_records(spark, f"{data_root}/sf0.01"))
    cutoff = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    overran = F.timestamp_diff("SECOND", F.col("scheduled_end"), F.col("actual_end")) / 3600
    finished = current.where((F.col("scheduled_start") < cutoff) & (F.col("actual_end") < cutoff))
    plain = finished.select(F.percentile(overran, F.lit(0.95))).first()[0]
    promised = promised_finish_times(current)
    assert promised.where("promised_end is null").isEmpty()
    margin = (F.timestamp_diff("SECOND", F.col("scheduled_end"), F.col("promised_end")) / 3600).alias("margin")
    ended = current.select("job_id", "actual_end").where("actual_end is not null")
    rows = promised.join(ended, "job_id").select(margin, overran.alias("overran")).collect()

    def loss(over, margin):
        return 0.95 * (over - margin) if over > margin else 0.05 * (margin - over)

    assert len(rows) > 2000
    assert 0.93 <= sum(r.overran <= r.margin for r in rows) / len(rows) <= 0.97
    assert sum(loss(r.overran, r.margin) for r in rows) <= 1.02 * sum(loss(r.overran, plain) for r in rows)


def test_promised_finish_times_without_finished_jobs(spark, data_root):
    current = current_jobs(read_job_records(spark, f"{data_root}/odd"))
    assert promised_finish_times(current.where("actual_end is null")).isEmpty()
    assert not promised_finish_times(current).isEmpty()
