"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["job_records", "job_events", "job_export_lines", "job_stops", "job_inspections"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, float) != isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows up to float tolerance."""
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    a = sorted(_rows(spark_pdf), key=_key)
    b = sorted(_rows(ref_pdf), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
