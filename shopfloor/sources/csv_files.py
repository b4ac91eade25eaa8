"""Reading job CSV files from storage, and conforming foreign tables to the job schema.

``scan_jobs_csv`` reads every column as text, binds columns by header name
(never by position) and types them with the same rules as the landing-zone
parser: missing-value tokens are null, timestamps must be valid wall-clock
times, integers may be written as integral decimals, and bad values become
null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import CSV_HEADER_TO_COLUMN, JOB_COLUMNS, JOB_FIELDS
from shopfloor.sources.csv_lines import typed_value


class MissingColumn(ValueError):
    """A table lacks one of the sixteen job columns."""


def scan_jobs_csv(spark: SparkSession, path: str, rename: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """Job rows from CSV files with a header line, typed by name.

    Quoted fields may hold line breaks. That makes each file one task's work;
    for very large files without such fields, ``multi_line=False`` lets Spark
    split them.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return conform_jobs(raw, rename)


def conform_jobs(df: DataFrame, rename: dict[str, str] | None = None, typed: bool = False) -> DataFrame:
    """The sixteen job columns, by name, from a table with other names or types.

    ``rename`` maps source names to job column names; the export header names
    (``Job_ID`` and so on) are known without it. Text columns are parsed with
    the CSV rules; with ``typed`` the columns are already typed and are only
    cast. A missing column raises an error naming it.
    """
    mapping = {**CSV_HEADER_TO_COLUMN, **(rename or {})}
    renamed = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})
    missing = [c for c in JOB_COLUMNS if c not in renamed.columns]
    if missing:
        raise MissingColumn(f"missing job column {missing[0]}")
    cols = []
    for name, dtype in JOB_FIELDS:
        c = F.col(name)
        if typed:
            v = c.try_cast(dtype)
            if dtype.simpleString() == "double":
                v = F.when(~F.isnan(v), v)
            cols.append(v.alias(name))
        else:
            cols.append(typed_value(c.cast("string"), dtype.simpleString()).alias(name))
    return renamed.select(*cols)
