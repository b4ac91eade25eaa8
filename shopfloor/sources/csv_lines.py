"""Parsing CSV export text with Spark expressions.

The landing zone stores export files as rows of text lines. Lines are split
into fields at the commas outside double quotes, bound to job columns by the names in each file's header line, and typed with
``try_cast`` so a bad value becomes null instead of failing the job. Nothing
runs in Python: a data line never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.schema import CSV_HEADER_NAMES, CSV_HEADER_TO_COLUMN, JOB_FIELDS, MISSING_TOKENS

#: Stands for a separating comma while a line is split. Where text holds it or the escape sign, both are escaped.
SEPARATOR, ESCAPE = "\x1f", "\x1e"

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Array of the line's fields, enclosing quotes removed and doubled quotes undone.

    Quotes cut the line into parts that are outside and inside quotes in turn,
    and only commas outside separate fields. The work is linear in the line's
    length. A quote that is never closed holds the rest of the line.
    """
    swap = lambda text, pairs: reduce(lambda c, pair: F.replace(c, *map(F.lit, pair)), pairs, text)
    escapes = [(ESCAPE, ESCAPE + "0"), (SEPARATOR, ESCAPE + "1")]
    parts = F.split(swap(line, escapes), '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", SEPARATOR)).otherwise(part))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        return F.when(quoted, F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)

    restore = lambda field: swap(unquote(field), [(b, a) for a, b in reversed(escapes)])
    return F.transform(F.split(F.array_join(marked, '"'), SEPARATOR, -1), restore)


def missing_to_null(f: Column, tokens: list[str] | None = None) -> Column:
    tokens = MISSING_TOKENS if tokens is None else tokens
    return F.when(~f.isin(tokens), f)


def parse_timestamp(f: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' as a wall-clock timestamp; anything else null."""
    return F.when(f.rlike(TIMESTAMP_PATTERN), f.try_cast("timestamp_ntz"))


def parse_integer(f: Column) -> Column:
    """An integer, also written as an integral decimal ('12.0'); otherwise null."""
    return F.regexp_extract(f, r"^([+-]?\d+)(?:\.0*)?$", 1).try_cast("long")


def parse_double(f: Column) -> Column:
    return f.try_cast("double")


def typed_value(f: Column, dtype: str) -> Column:
    """A text field as the given job column type, with missing tokens as null."""
    v = missing_to_null(f)
    if dtype == "timestamp_ntz":
        return parse_timestamp(v)
    if dtype == "bigint":
        return parse_integer(v)
    if dtype == "double":
        return parse_double(v)
    return v


def typed_job_columns(field_of) -> list[Column]:
    """The 16 typed job columns, taking each raw text field from ``field_of(header_name)``."""
    out = []
    for header, (name, dtype) in zip(CSV_HEADER_NAMES, JOB_FIELDS):
        out.append(typed_value(field_of(header), dtype.simpleString()).alias(name))
    return out


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header) of every file that has a line 1; header is the array of its names."""
    header = split_fields(strip_carriage_return(F.col("line")))
    return lines.where(F.col("line_no") == 1).select("file_name", header.alias("header"))


def parse_export_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Split every line into fields and attach its file's header.

    Returns file_name, line_no, line (carriage return removed), had_cr,
    fields and header (array of header names, null when the file has no
    line 1). Header lines stay in the output with line_no 1. ``headers``
    from ``file_headers`` saves looking for them in ``lines`` again.
    """
    base = lines.select(
        "file_name",
        "line_no",
        F.col("line").endswith("\r").alias("had_cr"),
        strip_carriage_return(F.col("line")).alias("line"),
    ).withColumn("fields", split_fields(F.col("line")))
    return base.join(file_headers(lines) if headers is None else headers, "file_name", "left")


def classify_data_lines(parsed: DataFrame) -> DataFrame:
    """Data lines (after line 1) with a quarantine reason, or null for good lines."""
    data = parsed.where(F.col("line_no") > 1)
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("header").isNull() | (F.size("fields") != F.size("header")), F.lit("field_count"))
    )
    return data.withColumn("reason", reason)


def missing_header_columns(parsed: DataFrame) -> DataFrame:
    """(file_name, column) for every required header name a file's header lacks."""
    headers = parsed.where(F.col("line_no") == 1).select("file_name", "header")
    required = F.array(*[F.lit(h) for h in CSV_HEADER_NAMES])
    return headers.select(
        "file_name", F.explode(F.array_except(required, F.col("header"))).alias("column")
    )


def bind_by_header(good: DataFrame) -> DataFrame:
    """Typed job rows from good data lines, each field taken by its header name.

    Fields are looked up in a step of their own, as typing uses each text several times.
    """

    def field_of(header_name: str) -> Column:
        pos = F.array_position(F.col("header"), header_name)
        return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))

    texts = good.select("file_name", "line_no", *[field_of(name).alias(name) for name in CSV_HEADER_NAMES])
    return texts.select("file_name", "line_no", *typed_job_columns(F.col))


def header_column_map() -> dict[str, str]:
    return dict(CSV_HEADER_TO_COLUMN)
