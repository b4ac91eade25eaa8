"""Landing-zone CSV exports: typed rows, quarantine, per-file audit, merge into current jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.schema import CSV_HEADER_NAMES, JOB_COLUMNS
from shopfloor.sources.csv_lines import (
    bind_by_header,
    classify_data_lines,
    missing_header_columns,
    parse_export_lines,
)


class MissingHeaderColumn(ValueError):
    """A landing file's header lacks one of the sixteen job columns."""


def check_headers(parsed: DataFrame) -> None:
    """Raise naming the first missing column (and its file) if any header lacks one."""
    missing = missing_header_columns(parsed).orderBy("file_name", "column").limit(1).collect()
    if missing:
        f, c = missing[0]["file_name"], missing[0]["column"]
        raise MissingHeaderColumn(f"header of {f} lacks column {c}")


def parse_exports(lines: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) from landing lines.

    Typed rows: file_name, line_no and the 16 job columns. Quarantine:
    file_name, line_no, line and reason ('empty' or 'field_count'). For
    ``headers`` see ``parse_export_lines``.
    """
    classified = classify_data_lines(parse_export_lines(lines, headers))
    rows = bind_by_header(classified.where(F.col("reason").isNull()))
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, bad


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per landing file: header shape, line counts, parsed and quarantined lines."""
    parsed = parse_export_lines(lines)
    standard = F.array(*[F.lit(h) for h in CSV_HEADER_NAMES])
    classified = classify_data_lines(parsed).select("file_name", "reason")
    per_file_lines = parsed.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.size("header"))).alias("header_fields"),
        F.max(F.when(F.col("line_no") == 1, F.col("header") == standard)).alias("standard_order"),
        F.max(F.col("had_cr")).alias("carriage_returns"),
    )
    per_file_data = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("reason").isNull()).alias("good_lines")
    )
    out = per_file_lines.join(per_file_data, "file_name", "left")
    data = F.coalesce("data_lines", F.lit(0))
    good = F.coalesce("good_lines", F.lit(0))
    return out.select(
        "file_name",
        F.col("header_fields").cast("int"),
        F.coalesce("standard_order", F.lit(False)).alias("standard_order"),
        data.cast("long").alias("data_lines"),
        good.cast("long").alias("good_lines"),
        (data - good).cast("long").alias("quarantined_lines"),
        "carriage_returns",
    )


def latest_csv_rows(rows: DataFrame) -> DataFrame:
    """Per job id, the typed CSV row from the greatest file name, then line number."""
    w = Window.partitionBy("job_id").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return (
        rows.where(F.col("job_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*JOB_COLUMNS, F.col("file_name").alias("source"))
    )


def overlay(rows: DataFrame, newer: DataFrame) -> DataFrame:
    """Per job id, the row of ``newer`` or else the one of ``rows``; ``replaced`` is the row that gave way, or null.

    Both have one row per job and the same columns. One join finds all, so that neither side is computed twice.
    """
    whole = lambda df, name: df.select("job_id", F.struct(*rows.columns).alias(name))
    both = whole(rows, "_old").join(whole(newer, "_new"), "job_id", "full_outer")
    replaced = F.when(F.col("_new").isNotNull(), F.col("_old")).alias("replaced")
    return both.select(F.coalesce("_new", "_old").alias("_row"), replaced).select("_row.*", "replaced")


def merge_current(current: DataFrame, csv_rows: DataFrame, keep_replaced: bool = False) -> DataFrame:
    """Current jobs with the CSV batch merged in: CSV rows replace whole rows, new jobs are added.

    ``current`` has one row per job, with the 16 job columns and ``source``.
    Jobs absent from the batch keep their row. With ``keep_replaced``, the
    column ``in_records`` of ``current`` stays (null in CSV rows), and
    ``replaced`` holds the row that a CSV row replaces.
    """
    latest = latest_csv_rows(csv_rows)
    if not keep_replaced:
        return overlay(current.select(*latest.columns), latest).drop("replaced")
    latest = latest.withColumn("in_records", F.lit(None).cast("boolean"))
    return overlay(current.select(*latest.columns), latest)


def before_merge(merged: DataFrame) -> DataFrame:
    """The jobs of job_records as they were before a merge, out of its result with the replaced rows."""
    old = F.col("replaced")
    before = lambda c: F.when(old.isNotNull(), old[c]).otherwise(F.col(c)).alias(c)
    return merged.where(before("in_records")).select(*[before(c) for c in JOB_COLUMNS])
