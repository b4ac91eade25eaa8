"""Hourly completions from the event feed as a stream, with late events dropped.

Only ``finished`` events count, each event id once. An event received more
than ``max_delay`` after its event time is too late and is left out; the rule
reads the event's own two timestamps, so which events are kept never depends
on arrival order. The watermark on event time, set to the same delay, lets
Spark finalise a one-hour window once no kept event can still fall in it:
the append-mode sink writes each window exactly once, and the state of
finished windows (and of the repeat filter) is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.measures import clean, hours_between, micros_between
from shopfloor.storage import ChangeLog

WINDOW_COLUMNS = ["window_start", "window_end", "finished_events", "actual_qty", "avg_efficiency"]


def kept_finishes(events: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    """Finished events received within ``max_delay_hours`` of their event time."""
    limit_us = int(max_delay_hours * 3_600_000_000)
    return events.where(
        (F.col("event_type") == "finished") & (micros_between("event_time", "received_at") <= limit_us)
    )


def hourly_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("finished_events"),
        F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("actual_qty"),
        F.avg(clean("efficiency_score")).alias("avg_efficiency"),
    ]


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(wall_clock: Column) -> Column:
    """A wall-clock timestamp as the instant with the same UTC reading.

    Watermarks need instants; reading wall-clock times as UTC keeps every
    hour a real, distinct hour whatever the session time zone.
    """
    return F.timestamp_micros(micros_between(_epoch(), wall_clock))


def as_wall_clock(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def _windowed(df: DataFrame) -> DataFrame:
    w = F.window("event_instant", "1 hour")
    return df.groupBy(w.alias("w")).agg(*hourly_aggregates()).select(
        as_wall_clock(F.col("w.start")).alias("window_start"),
        as_wall_clock(F.col("w.end")).alias("window_end"),
        "finished_events",
        "actual_qty",
        "avg_efficiency",
    )


def hourly_completions(events: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    """The batch form: the same windows over a static feed."""
    kept = kept_finishes(events, max_delay_hours).dropDuplicates(["event_id"])
    return _windowed(kept.withColumn("event_instant", as_instant(F.col("event_time"))))


def start_hourly_completions_stream(events: DataFrame, table_dir: str, checkpoint: str, max_delay_hours: float = 6.0, available_now: bool = True):
    """Start the windowed stream; each closed window is appended to ``table_dir`` once."""
    spark = events.sparkSession
    log = ChangeLog(spark, table_dir)
    delay = f"{int(max_delay_hours * 60)} minutes"
    kept = (
        kept_finishes(events, max_delay_hours)
        .withColumn("event_instant", as_instant(F.col("event_time")))
        .withWatermark("event_instant", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    windows = _windowed(kept)

    def emit(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, f"b{batch_id:012d}")

    writer = windows.writeStream.outputMode("append").foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def closed_windows(spark: SparkSession, table_dir: str) -> DataFrame | None:
    df = ChangeLog(spark, table_dir).read()
    return None if df is None else df.select(*WINDOW_COLUMNS)


def complete_windows(closed: DataFrame | None, events: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    """The windows of ``closed`` that hold all their events, and the others computed from the feed.

    A watermark lets go of events that arrive after their window closed. Such
    windows show by their count, which needs only three columns of the feed.
    """
    if closed is None:
        return hourly_completions(events, max_delay_hours)
    hours = F.floor(hours_between(_epoch(), F.col("event_time"))).cast("int")
    window_start = F.timestamp_add("HOUR", hours, _epoch())
    counts = (
        kept_finishes(events, max_delay_hours)
        .groupBy(window_start.alias("window_start"))
        .agg(F.count_distinct("event_id").alias("finished_events"))
    )
    whole = closed.join(counts, ["window_start", "finished_events"], "left_semi").select(WINDOW_COLUMNS)
    missing = counts.join(closed, ["window_start", "finished_events"], "left_anti").select("window_start")
    rest = events.withColumn("window_start", window_start).join(missing, "window_start", "left_semi")
    return whole.unionByName(hourly_completions(rest, max_delay_hours))
