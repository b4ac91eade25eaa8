"""Job-record housekeeping: current rows, conflicting exports, rule checks, backlog.

``job_records`` holds one row per export of a job; a job exported again with
corrected values has several rows, and some rows repeat exactly. These
operators shuffle once by ``job_id`` (never a hot key) and do the rest of
their work inside that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.measures import clean
from shopfloor.schema import DELAY_CAUSES, DEPARTMENTS, JOB_COLUMNS, NO_DELAY, RECORD_COLUMNS, SHIFTS


def latest_export_order() -> list[Column]:
    """Newest export first: greatest exported_at, then source_file.

    Exports tied on both are then ordered by their values, so the choice
    among them is the same on every run.
    """
    return [F.col("exported_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in JOB_COLUMNS[1:]
    ]


def current_jobs(records: DataFrame) -> DataFrame:
    """One row per job id: its export with the greatest exported_at, then source_file.

    Rows with a null job id are left out; values are copied unchanged.
    """
    w = Window.partitionBy("job_id").orderBy(*latest_export_order())
    return (
        records.where(F.col("job_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*RECORD_COLUMNS)
    )


def job_id_conflicts(records: DataFrame) -> DataFrame:
    """Job ids with at least two distinct rows (all 18 columns, NaN equal to NaN).

    Identical rows are first counted on all columns, which collapses copies
    inside each task and spreads one job's versions over many tasks; the
    per-job totals are then partial aggregates too, so a job exported very
    many times never lands whole in one task.
    """
    versions = records.where(F.col("job_id").isNotNull()).groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy("job_id")
        .agg(
            F.sum("_rows").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .where(F.col("version_count") >= 2)
    )


def _rule(name: str, cond: Column) -> Column:
    return F.when(cond, F.lit(name))


def validation_rules() -> list[Column]:
    """One expression per schema rule, giving the rule's name when a row breaks it."""
    score = F.col("efficiency_score")
    delay = F.col("delay_hours")
    dept = F.col("department")
    return [
        _rule("null_job_id", F.col("job_id").isNull()),
        _rule("null_department", dept.isNull()),
        _rule("null_shift", F.col("shift").isNull()),
        _rule("null_machine", F.col("machine_id").isNull()),
        _rule("unknown_department", dept.isNotNull() & ~dept.isin(DEPARTMENTS)),
        _rule(
            "bad_plan",
            F.col("scheduled_start").isNull()
            | F.col("scheduled_end").isNull()
            | (F.col("scheduled_end") < F.col("scheduled_start")),
        ),
        _rule("unfinished", F.col("actual_end").isNull()),
        _rule("zero_capacity", F.col("machine_capacity") == 0),
        _rule("zero_crew", F.col("max_workers") == 0),
        _rule("score_out_of_range", F.isnan(score) | (score < 0) | (score > 100)),
        _rule("bad_delay", delay.isNull() | F.isnan(delay)),
    ]


def job_record_validation(records: DataFrame) -> DataFrame:
    """One row per (input row, broken rule); rows breaking nothing give no row.

    A narrow transformation: each row is checked on its own, with no shuffle.
    """
    broken = F.filter(F.array(*validation_rules()), lambda r: r.isNotNull())
    return records.select("job_id", "exported_at", "source_file", F.explode(broken).alias("rule"))


def quarantined_records(records: DataFrame) -> DataFrame:
    """The full rows that break at least one rule, with the list of rules broken."""
    broken = F.filter(F.array(*validation_rules()), lambda r: r.isNotNull())
    return records.withColumn("rules", broken).where(F.size("rules") > 0)


def open_jobs_by_machine(current: DataFrame) -> DataFrame:
    """Backlog per machine over current rows: unfinished jobs, their planned units, oldest start."""
    is_open = F.col("actual_end").isNull()
    return (
        current.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("current_jobs"),
            F.count_if(is_open).alias("open_jobs"),
            F.coalesce(F.sum(F.when(is_open, F.col("scheduled_qty"))), F.lit(0)).cast("long").alias("open_planned_qty"),
            F.min(F.when(is_open, F.col("scheduled_start"))).alias("oldest_open_start"),
        )
    )


def job_version_history(records: DataFrame) -> DataFrame:
    """Every state in which a job was exported, with the period it held.

    Of the exports of a job at one time, the one that ``current_jobs`` would
    choose counts. An export opens a new version if any job column differs
    from the export before; null equals null and NaN equals NaN. One shuffle
    and one sort serve all steps, as each of them follows the same order.
    """
    w = Window.partitionBy("job_id").orderBy(F.col("exported_at").asc_nulls_first(), *latest_export_order()[1:])
    by_time = Window.partitionBy("job_id").orderBy(F.col("exported_at").asc_nulls_first())
    state = F.struct(*JOB_COLUMNS)
    exports = (
        records.where(F.col("job_id").isNotNull())
        .withColumns({"_first": F.row_number().over(w) == 1, "_before": F.lag("exported_at").over(w)})
        .where(F.col("_first") | ~F.col("exported_at").eqNullSafe(F.col("_before")))
    )
    versions = exports.withColumn("_state", F.lag(state).over(by_time)).where(F.col("_state").isNull() | ~state.eqNullSafe(F.col("_state")))
    return versions.select(
        *JOB_COLUMNS,
        F.row_number().over(by_time).alias("version"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to"),
    )


#: White space in labels: space, tab, line feed, carriage return and no-break space.
LABEL_SPACE = "[ \\t\\n\\r\\u00A0]+"


def documented_label(text: Column, names: list[str]) -> Column:
    """The name that ``text`` equals but for the case of A-Z and white space; ``text`` itself if there is none."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    folded = F.trim(F.regexp_replace(folded, LABEL_SPACE, " "))
    known = F.create_map(*[F.lit(x) for name in names for x in (name.lower(), name)])
    # Most texts are documented names already and need no folding.
    return F.when(text.isin(names), text).otherwise(F.coalesce(F.element_at(known, folded), text))


def analysis_ready_jobs(current: DataFrame) -> DataFrame:
    """One clean row per job of ``current``: labels in their documented spelling, NaN as null, all else unchanged."""
    return current.select(JOB_COLUMNS).withColumns(
        {
            "department": documented_label(F.col("department"), DEPARTMENTS),
            "shift": documented_label(F.col("shift"), SHIFTS),
            "delay_reason": documented_label(F.col("delay_reason"), [NO_DELAY, *DELAY_CAUSES]),
            "efficiency_score": clean("efficiency_score"),
            "delay_hours": clean("delay_hours"),
        }
    )
