"""Event-feed queries: job states (batch and streaming), replans, delivery quality, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import storage
from shopfloor.operators import events as ev
from shopfloor.operators import records as rec
from shopfloor.plans.records import CURRENT_JOBS_SQL
from shopfloor.schema import EVENT_SCHEMA, JOB_FIELDS
from shopfloor.sources import read_job_events, read_job_records
from shopfloor.sources.tables import read_stream, table_path
from shopfloor.streaming import completions, job_state


def _tag(data_dir: str) -> str:
    return storage.input_tag(table_path(data_dir, "job_events"))


def job_state_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the event feed, read as a stream, into one current state row per job.

    The stream runs until it has consumed what is available, then the current
    table is read back. Run again on the same folder, it resumes from its
    checkpoint and only new events are processed. Folders named job_states hold
    the progress of an earlier form of the stream, which this one can't resume.
    """
    table = storage.location(spark, "folded_job_states", _tag(data_dir))
    ckpt = storage.location(spark, "_checkpoints", "folded_job_states", _tag(data_dir))
    q = job_state.start_job_state_stream(read_stream(spark, data_dir, "job_events", EVENT_SCHEMA), table, ckpt)
    q.awaitTermination()
    return job_state.current_states(spark, table)


def _latest_set_sql(name: str, dtype) -> str:
    unset = f"{name} IS NULL" + (f" OR isnan({name})" if dtype.typeName() == "double" else "")
    return f"arg_max({name}, (event_time, event_id)) FILTER (WHERE NOT ({unset})) AS {name}"


JOB_STATE_FROM_EVENTS_SQL = (
    "SELECT job_id, "
    + ", ".join(_latest_set_sql(n, t) for n, t in JOB_FIELDS[1:])
    + ", max(event_time) AS last_event_time, arg_max(event_type, (event_time, event_id)) AS last_event_type, "
    "count(DISTINCT event_id) AS event_count FROM (SELECT DISTINCT ON (event_id) * FROM job_events) GROUP BY job_id"
)


def replan_summary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: jobs planned, jobs replanned and the mean move of the planned start."""
    return ev.replan_summary_by_department(read_job_events(spark, data_dir))


_DISTINCT_EVENTS_SQL = "(SELECT DISTINCT * FROM job_events)"

REPLAN_SUMMARY_BY_DEPARTMENT_SQL = (
    "WITH e AS " + _DISTINCT_EVENTS_SQL + ", "
    "p AS (SELECT job_id, arg_max(department, (event_time, event_id)) AS department, "
    "arg_max(scheduled_start, (event_time, event_id)) AS ps FROM e WHERE event_type = 'planned' GROUP BY job_id), "
    "r AS (SELECT job_id, arg_max(scheduled_start, (event_time, event_id)) AS rs FROM e WHERE event_type = 'replanned' GROUP BY job_id), "
    "j AS (SELECT p.*, r.job_id IS NOT NULL AS replanned, rs FROM p LEFT JOIN r USING (job_id) WHERE department IS NOT NULL) "
    "SELECT department, count(*) AS planned_jobs, count_if(replanned) AS replanned_jobs, "
    "avg((epoch_us(rs) - epoch_us(ps)) / 3.6e9) FILTER (WHERE replanned) AS avg_start_shift_hrs FROM j GROUP BY department"
)


def event_lateness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of event time: events, late arrivals, worst lateness and repeated deliveries."""
    return ev.event_lateness_summary(read_job_events(spark, data_dir))


EVENT_LATENESS_SUMMARY_SQL = (
    "SELECT CAST(event_time AS DATE) AS day, count(DISTINCT event_id) AS events, count(*) AS rows, "
    "count(*) - count(DISTINCT event_id) AS duplicate_deliveries, "
    "count(DISTINCT event_id) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events, "
    "max(CAST(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS BIGINT)) AS max_lateness_secs "
    "FROM job_events GROUP BY 1"
)


def event_daily_on_time_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily finished jobs and on-time finishes per department, from the folded job states."""
    return ev.daily_on_time_by_department(ev.job_state_from_events(read_job_events(spark, data_dir)))


EVENT_DAILY_ON_TIME_BY_DEPARTMENT_SQL = (
    "WITH s AS (" + JOB_STATE_FROM_EVENTS_SQL + ") SELECT department, CAST(actual_end AS DATE) AS day, "
    "count(*) AS finished_jobs, count(*) FILTER (WHERE actual_end <= scheduled_end) AS on_time_jobs, "
    "count(*) FILTER (WHERE actual_end <= scheduled_end) * 1e2 / count(*) AS on_time_pct "
    "FROM s WHERE actual_end IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2"
)


def event_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's event-feed state with its current exported row."""
    current = rec.current_jobs(read_job_records(spark, data_dir))
    states = ev.job_state_from_events(read_job_events(spark, data_dir))
    return ev.event_record_reconciliation(current, states)


def _same_sql(c: str) -> str:
    return f"CASE WHEN c.job_id IS NOT NULL AND s.job_id IS NOT NULL THEN c.{c} IS NOT DISTINCT FROM s.{c} END"


EVENT_RECORD_RECONCILIATION_SQL = (
    "WITH c AS (" + CURRENT_JOBS_SQL + "), s AS (" + JOB_STATE_FROM_EVENTS_SQL + ") "
    "SELECT coalesce(c.job_id, s.job_id) AS job_id, c.job_id IS NOT NULL AS in_records, s.job_id IS NOT NULL AS in_events, "
    + _same_sql("actual_end") + " AS end_matches, " + _same_sql("actual_qty") + " AS qty_matches, "
    + _same_sql("efficiency_score") + " AS score_matches FROM c FULL OUTER JOIN s ON c.job_id = s.job_id"
)


def hourly_completions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed jobs, units made and mean efficiency per hour, from the feed as a stream.

    The stream appends each window once it is closed. Windows that are still
    open when the input runs out, or that closed before an event which the
    feed delivered out of order, are computed from the feed.
    """
    tag = _tag(data_dir)
    table = storage.location(spark, "hourly_completions", tag)
    ckpt = storage.location(spark, "_checkpoints", "hourly_completions", tag)
    q = completions.start_hourly_completions_stream(read_stream(spark, data_dir, "job_events", EVENT_SCHEMA), table, ckpt)
    q.awaitTermination()
    return completions.complete_windows(completions.closed_windows(spark, table), read_job_events(spark, data_dir))


HOURLY_COMPLETIONS_STREAM_SQL = (
    "WITH f AS (SELECT DISTINCT ON (event_id) * FROM job_events WHERE event_type = 'finished' "
    "AND epoch_us(received_at) - epoch_us(event_time) <= 21600000000) "
    "SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, "
    "time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS finished_events, "
    "CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS actual_qty, "
    "avg(CASE WHEN isnan(efficiency_score) THEN NULL ELSE efficiency_score END) AS avg_efficiency FROM f GROUP BY 1, 2"
)
