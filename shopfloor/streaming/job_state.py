"""Fold the job event feed, read as a stream, into a table of current job states.

Repeated deliveries are dropped by (job_id, event_id) in the stream's state
store, and a streaming aggregation keeps each job's fold (see
``shopfloor.operators.events.fold_aggregates``). In update mode every
micro-batch emits the new state of the jobs it touched, which is appended to
a change log; the current table is the newest state per job. Because each
attribute is a "latest by (event_time, event_id)" choice, the result does
not depend on arrival order or lateness.

The checkpoint keeps the stream's offsets and state, so a restarted query
continues from the last committed micro-batch; a micro-batch replayed after a
failure writes a new attempt, and only committed attempts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.events import STATE_COLUMNS, fold_aggregates
from shopfloor.storage import ChangeLog


def batch_name(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def start_job_state_stream(events: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Start the streaming fold of ``events`` (a streaming DataFrame) into ``table_dir``."""
    spark = events.sparkSession
    log = ChangeLog(spark, table_dir)
    states = events.dropDuplicates(["job_id", "event_id"]).groupBy("job_id").agg(*fold_aggregates(events))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select(*STATE_COLUMNS), batch_name(batch_id))

    writer = states.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_states(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest state row per job in the change log."""
    log = ChangeLog(spark, table_dir)
    batches, changes = log.committed(), log.read()
    if changes is None:
        raise FileNotFoundError(f"no committed job states in {table_dir}")
    if len(batches) == 1:  # it has one row per job
        return changes.select(*STATE_COLUMNS)
    latest = changes.groupBy("job_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("batch_id")).alias("_s"))
    return latest.select("job_id", *[F.col("_s")[c].alias(c) for c in STATE_COLUMNS[1:]])
