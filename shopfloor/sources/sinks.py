"""Writing report tables: one dataset per named result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopfloor.storage import new_version_name


def write_report_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named table as its own dataset under a new folder of ``out_dir``.

    Returns name -> path. The folder is new for every call, so earlier
    reports are never overwritten. CSV output gets a header line.
    """
    run_dir = f"{out_dir.rstrip('/')}/{new_version_name()}"
    paths = {}
    for name, df in tables.items():
        path = f"{run_dir}/{name}"
        w = df.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            w = w.option("header", True)
        w.save(path)
        paths[name] = path
    return paths
