"""Monthly KPIs over current jobs, refreshed incrementally by export runs.

Each run takes the exports not processed yet (a file name and a time, so an export is
never split between runs), works out which jobs they change, and rewrites
only the months those changes touch:

1. the new exports are recorded, and the newest new row per job is compared
   with the job's current row; a newer one wins and is appended to the current-rows change log under its
   month, and if the job moved from another month a tombstone is appended
   under the old month;
2. every month that received a row or a tombstone is recomputed from the
   change log, reading only those month partitions;
3. the recomputed month rows (a month left empty gets job_count 0) are
   appended to the monthly change log;
4. the run's commit marker is written last.

Each run also keeps a digest of every file's days, so that the next one
matches only rows of changed days with the processed exports.

A run stopped before its marker is invisible to readers and to the next run,
which processes the same files again. The current-rows log is partitioned by
month so step 2 prunes to the touched months.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor import storage
from shopfloor.operators.derive import with_measures
from shopfloor.operators.kpis import avg_capacity_pct, avg_lead_hrs
from shopfloor.operators.records import latest_export_order

MONTHLY_COLUMNS = ["month", "job_count", "on_time_pct", "avg_capacity_pct", "avg_lead_hrs", "avg_efficiency"]
_ROW_COLUMNS = [
    "job_id", "exported_at", "source_file", "month", "deleted",
    "on_time", "capacity_util_cents", "lead_time_us", "lead_time_hrs", "score",
]


def _digests(exports: DataFrame) -> DataFrame:
    """Per file and day: how many rows there are, and two sums that change if any of their export times does."""
    code = F.xxhash64("exported_at")
    halves = [F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(code, 32)).alias("high")]
    return exports.groupBy("source_file", F.to_date("exported_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"), *halves)


class MonthlyKpiTable:
    """State of the incremental monthly KPI job under one folder."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.dir = table_dir.rstrip("/")

    # ---- committed state ------------------------------------------------------------------

    def runs(self) -> list[str]:
        return storage.list_files(self.spark, f"{self.dir}/commits")

    def _read(self, sub: str, runs: list[str]) -> DataFrame | None:
        if not runs or not storage.exists(self.spark, f"{self.dir}/{sub}"):
            return None
        df = self.spark.read.option("basePath", f"{self.dir}/{sub}").parquet(f"{self.dir}/{sub}")
        return df.where(F.col("run_id").isin(runs))

    def processed_files(self) -> DataFrame | None:
        return self._read("files", self.runs())

    def current_rows(self, months: DataFrame | None = None) -> DataFrame | None:
        """Newest change-log entry per job (tombstones included), optionally for some months."""
        log = self._read("rows", self.runs())
        if log is None:
            return None
        if months is not None:
            log = log.join(months, "month", "left_semi")
        w = Window.partitionBy("job_id").orderBy(F.col("run_id").desc(), F.col("deleted").asc())
        return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

    def monthly(self) -> DataFrame:
        """The monthly KPI table: newest row per month, empty months left out."""
        log = self._read("monthly", self.runs())
        if log is None:
            return self.spark.createDataFrame(
                [], "month string, job_count long, on_time_pct double, avg_capacity_pct double, avg_lead_hrs double, avg_efficiency double"
            )
        latest = log.groupBy("month").agg(F.max_by(F.struct(*MONTHLY_COLUMNS[1:]), F.col("run_id")).alias("_m"))
        out = latest.select("month", *[F.col("_m")[c].alias(c) for c in MONTHLY_COLUMNS[1:]])
        return out.where(F.col("job_count") > 0)

    def _unread(self, records: DataFrame) -> tuple[DataFrame, DataFrame | None] | None:
        """Rows of exports not processed yet, and the digests of ``records``; None if nothing changed.

        A file's day whose digest is as the last run left it holds nothing
        new. Only rows of other days are matched with the processed exports.
        Where file names begin with or hold a date in order, the span of the
        changed names lets the Parquet reader pass over older data. (It can't
        do so by times without a zone.) To the first run all rows are new,
        and it takes the digests from the exports that it writes.
        """
        done, runs = self.processed_files(), self.runs()
        if done is None:
            return records, None
        days = storage.stored(_digests(records), "days")

        def same(*columns: str) -> Column:
            return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])

        named = lambda df: df.select(*[F.col(c).alias(f"_{c}") for c in df.columns])
        last = self._read("days", runs[-1:])
        changed = days if last is None else days.join(named(last.select(*days.columns)), same(*days.columns), "left_anti")
        changed = named(storage.stored(changed.select("source_file", "day"), "changed"))
        count, least, most = changed.agg(F.count(F.lit(1)), F.min("_source_file"), F.max("_source_file")).first()
        if not count:
            return None
        span = F.col("source_file").isNull() | F.col("source_file").between(least, most)
        of_changed = lambda df: df.where(span).withColumn("day", F.to_date("exported_at")).join(changed, same("source_file", "day"), "left_semi").drop("day")
        seen = storage.stored(of_changed(done.select("source_file", "exported_at")).distinct(), "seen")
        return of_changed(records).join(named(seen), same("source_file", "exported_at"), "left_anti"), days

    # ---- one run ----------------------------------------------------------------------------

    def run(self, records: DataFrame, exported_until=None) -> str | None:
        """Process the exports not processed yet (up to ``exported_until``).

        An export is a file name and a time: rows exported later under the
        name of an earlier file are new. A missing name or time is a value of
        its own and comes before all others; exports without a time wait for a
        run without ``exported_until``.
        """
        eligible = records if exported_until is None else records.where(F.col("exported_at") <= F.lit(exported_until))
        found = self._unread(eligible)
        if found is None:
            return None
        new, days = found
        run_id = storage.new_version_name()
        exports = new.select("source_file", "exported_at").withColumn("run_id", F.lit(run_id))
        exports.write.mode("append").partitionBy("run_id").parquet(f"{self.dir}/files")
        if not storage.exists(self.spark, f"{self.dir}/files/run_id={run_id}"):  # no rows, no folder
            return None
        if days is None:
            days = _digests(self._read("files", [run_id]))
        new = with_measures(new).where(F.col("job_id").isNotNull())
        w = Window.partitionBy("job_id").orderBy(*latest_export_order())
        newest = new.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        newest = newest.select(*[c for c in _ROW_COLUMNS if c != "deleted"], F.lit(False).alias("deleted"))

        prev = self.current_rows()
        if prev is None:
            changes = newest
        else:
            p = prev.where(~F.col("deleted")).select(
                "job_id", F.col("exported_at").alias("_pe"), F.col("source_file").alias("_ps"), F.col("month").alias("_pm"), F.lit(True).alias("_known")
            )
            j = newest.join(p, "job_id", "left")
            before = F.struct(F.col("_pe").alias("exported_at"), F.col("_ps").alias("source_file"))
            newer = F.col("_known").isNull() | (F.struct("exported_at", "source_file") > before)  # nulls in structs come first
            moved = F.col("_known").isNotNull() & ~F.col("_pm").eqNullSafe(F.col("month"))
            old = {"job_id": F.col("job_id"), "exported_at": F.col("_pe"), "source_file": F.col("_ps"), "month": F.col("_pm"), "deleted": F.lit(True)}
            types = {f.name: f.dataType for f in newest.schema}
            winner = F.struct(*_ROW_COLUMNS)
            tomb = F.struct(*[old.get(c, F.lit(None)).cast(types[c]).alias(c) for c in _ROW_COLUMNS])
            # Both from one row, so that the join runs once.
            changes = j.where(newer).select(F.inline(F.when(moved, F.array(winner, tomb)).otherwise(F.array(winner))))
        changes.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id", "month").parquet(f"{self.dir}/rows")

        # The months touched are the folders just written. A job's last entry in a month tells whether it is still there.
        touched = [name.removeprefix("month=") for name in storage.list_dirs(self.spark, f"{self.dir}/rows/run_id={run_id}")]
        log = self._read("rows", [*self.runs(), run_id]).where(F.col("month").isin(touched))
        if prev is not None:
            wl = Window.partitionBy("job_id", "month").orderBy(F.col("run_id").desc())
            log = log.withColumn("_rn", F.row_number().over(wl)).where(F.col("_rn") == 1)
        jobs = F.count_if(~F.col("deleted"))
        monthly = log.groupBy("month").agg(  # tombstones have no measures
            jobs.alias("job_count"),
            F.try_divide(F.count_if("on_time") * 100.0, jobs).alias("on_time_pct"),
            avg_capacity_pct().alias("avg_capacity_pct"),
            avg_lead_hrs().alias("avg_lead_hrs"),
            F.avg("score").alias("avg_efficiency"),
        )
        monthly.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(f"{self.dir}/monthly")
        days.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(f"{self.dir}/days")
        storage.write_marker(self.spark, f"{self.dir}/commits/{run_id}", run_id)
        return run_id
