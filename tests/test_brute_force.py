"""Queries that no SQL statement states, checked against brute force in plain Python.

Each test recomputes the result row by row with pandas and numpy from the
same tables: least squares with a numerically integrated Student's t tail,
exact ranks for the approximate quantiles, exact distinct counts, a
many-start EM for the mixture, and a character-by-character CSV reader.
"""

from __future__ import annotations

import datetime
import math
import re
from decimal import Decimal, InvalidOperation

import numpy as np
import pandas as pd
import pytest

from shopfloor.operators.mixture import fit_two_gaussians
from shopfloor.plans import delays, efficiency, exports, kpis, streams, utilization
from shopfloor.plans.sqltext import JOBS
from tests.compare import assert_same, duck

FOLDERS = ["odd", "sf0.001"]


def _records(data: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data}/job_records.parquet")


# ---------------------------------------------------------------- regression


def _t_two_sided(t: float, df: int) -> float:
    """P(|T| >= |t|) for Student's t, by integrating cos^(df-1) after t = sqrt(df)·tan(θ)."""
    theta0 = math.atan(abs(t) / math.sqrt(df))
    grid = np.linspace(0.0, math.pi / 2, 400_001)
    with np.errstate(divide="ignore"):
        f = np.exp((df - 1) * np.log(np.cos(grid)))
    f[-1] = 0.0 if df > 1 else 1.0
    total = np.trapezoid(f, grid)
    tail = grid >= theta0
    part = np.trapezoid(f[tail], grid[tail])
    # The part of the cell holding theta0 that the grid mask leaves out.
    i = int(np.argmax(tail))
    if i > 0:
        part += (grid[i] - theta0) * 0.5 * (f[i] + np.exp((df - 1) * math.log(math.cos(theta0))))
    return part / total


def _ols(x: np.ndarray, y: np.ndarray) -> dict:
    n = len(x)
    out = {"n": n, "slope": None, "intercept": None, "r": None, "p_value": None, "std_err": None}
    if n < 2:
        return out
    mx, my = x.mean(), y.mean()
    sxx, syy, sxy = ((x - mx) ** 2).sum(), ((y - my) ** 2).sum(), ((x - mx) * (y - my)).sum()
    if sxx > 0:
        out["slope"] = sxy / sxx
        out["intercept"] = my - out["slope"] * mx
    if sxx > 0 and syy > 0:
        out["r"] = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    if n >= 3 and sxx > 0:
        resid = max(0.0, syy - out["slope"] * sxy)
        out["std_err"] = math.sqrt(resid / (n - 2) / sxx)
        if out["r"] is not None:
            r = out["r"]
            t = math.inf if abs(r) == 1 else r * math.sqrt((n - 2) / (1 - r * r))
            out["p_value"] = 0.0 if math.isinf(t) else _t_two_sided(t, n - 2)
    return out


def _attributed_pairs(data: str) -> pd.DataFrame:
    df = _records(data)
    df = df[df["delay_reason"].isna() | (df["delay_reason"] != "No Delay")]
    return df


def _complete(df: pd.DataFrame) -> pd.DataFrame:
    return df[df["delay_hours"].notna() & df["efficiency_score"].notna()]


def _check_fit(got: dict, want: dict) -> None:
    assert got["n"] == want["n"]
    for k in ["slope", "intercept", "r", "std_err"]:
        if want[k] is None:
            assert got[k] is None or (isinstance(got[k], float) and math.isnan(got[k])), k
        else:
            assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12), (k, got[k], want[k])
    if want["p_value"] is None:
        assert got["p_value"] is None or math.isnan(got["p_value"])
    else:
        assert math.isclose(got["p_value"], want["p_value"], rel_tol=1e-6, abs_tol=1e-12), (got["p_value"], want["p_value"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_efficiency_regression(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    pairs = _complete(_attributed_pairs(data))
    want = _ols(pairs["delay_hours"].to_numpy(float), pairs["efficiency_score"].to_numpy(float))
    got = delays.delay_efficiency_regression(spark, data).toPandas()
    assert len(got) == 1
    _check_fit(got.iloc[0].to_dict(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_efficiency_regression_by_department(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    pairs = _complete(_attributed_pairs(data))
    pairs = pairs[pairs["department"].notna()]
    got = delays.delay_efficiency_regression_by_department(spark, data).toPandas().set_index("department")
    assert sorted(got.index) == sorted(pairs["department"].unique())
    for dept, g in pairs.groupby("department"):
        want = _ols(g["delay_hours"].to_numpy(float), g["efficiency_score"].to_numpy(float))
        row = got.loc[dept].to_dict()
        row = {k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in row.items()}
        _check_fit(row, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_efficiency_trend(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = _attributed_pairs(data)
    fit = _ols(*(_complete(rows)[c].to_numpy(float) for c in ["delay_hours", "efficiency_score"]))
    m = rows["delay_hours"].max()
    got = delays.delay_efficiency_trend(spark, data).toPandas().sort_values("point")
    if fit["slope"] is None or pd.isna(m):
        assert got.empty
        return
    assert list(got["point"]) == list(range(100))
    xs = np.array([i * m / 99 for i in range(100)])
    xs[99] = m
    assert np.allclose(got["delay_hours"], xs, rtol=1e-12, atol=1e-12)
    assert np.allclose(got["fitted_efficiency"], fit["slope"] * xs + fit["intercept"], rtol=1e-9, atol=1e-9)


# ------------------------------------------------------ approximate answers


def _rank_ok(values: np.ndarray, got: float, q: float, tol: float = 0.01) -> bool:
    """``got`` is one of ``values`` and one of its 1-based ranks is within tol·n of q·n.

    One rank of slack is allowed on top, since ranks are whole numbers and
    q·n usually is not: in a group of three, no rank is within 1% of 1.5.
    """
    v = np.sort(values)
    n = len(v)
    lo = int(np.searchsorted(v, got, "left")) + 1
    hi = int(np.searchsorted(v, got, "right"))
    if hi < lo:
        return False
    return max(lo, q * n - tol * n - 1) <= min(hi, q * n + tol * n + 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_lead_time_percentiles_by_department(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    con = duck(data)
    vals = con.sql(JOBS + "SELECT department, lead_time_hrs FROM jobs WHERE department IS NOT NULL AND lead_time_hrs IS NOT NULL").df()
    exact = utilization.lead_time_percentiles_by_department(spark, data).toPandas().set_index("department")
    got = utilization.approx_lead_time_percentiles_by_department(spark, data).toPandas().set_index("department")
    assert sorted(got.index) == sorted(exact.index)
    for dept, g in vals.groupby("department"):
        v = g["lead_time_hrs"].to_numpy(float)
        assert got.loc[dept, "job_count"] == len(v) == exact.loc[dept, "job_count"]
        assert math.isclose(got.loc[dept, "avg_lead_hrs"], exact.loc[dept, "avg_lead_hrs"], rel_tol=1e-12)
        assert _rank_ok(v, got.loc[dept, "p50_lead_hrs"], 0.5)
        assert _rank_ok(v, got.loc[dept, "p95_lead_hrs"], 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_efficiency_quantiles_by_machine(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    df = _records(data)
    df = df[df["machine_id"].notna() & df["efficiency_score"].notna()]
    got = efficiency.approx_efficiency_quantiles_by_machine(spark, data).toPandas().set_index("machine_id")
    assert sorted(got.index) == sorted(df["machine_id"].unique())
    for m, g in df.groupby("machine_id"):
        v = g["efficiency_score"].to_numpy(float)
        assert got.loc[m, "job_count"] == len(v)
        for col, q in [("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p90", 0.9)]:
            assert _rank_ok(v, got.loc[m, col], q), (m, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_jobs_by_month(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    df = _records(data)
    df = df[df["job_id"].notna() & df["scheduled_start"].notna()]
    month = df["scheduled_start"].dt.strftime("%Y-%m")
    want = df.assign(month=month).groupby("month").agg(rows=("job_id", "size"), distinct=("job_id", "nunique"))
    got = kpis.approx_distinct_jobs_by_month(spark, data).toPandas().set_index("month")
    assert sorted(got.index) == sorted(want.index)
    for m, row in want.iterrows():
        assert got.loc[m, "rows"] == row["rows"]
        assert abs(got.loc[m, "distinct_jobs"] - row["distinct"]) <= 0.05 * row["distinct"], m


# ------------------------------------------------------------------ mixture


def _em(x: np.ndarray, start, iters: int = 20_000, tol: float = 1e-14):
    w, m1, s1, m2, s2 = start
    last = None
    for _ in range(iters):
        l1 = np.log(w) - np.log(s1) - 0.5 * ((x - m1) / s1) ** 2
        l2 = np.log(1 - w) - np.log(s2) - 0.5 * ((x - m2) / s2) ** 2
        mx = np.maximum(l1, l2)
        lse = mx + np.log(np.exp(l1 - mx) + np.exp(l2 - mx))
        ll = float(lse.sum() - 0.5 * len(x) * math.log(2 * math.pi))
        r = np.exp(l1 - lse)
        n1 = r.sum()
        n2 = len(x) - n1
        if n1 < 1e-9 or n2 < 1e-9:
            return None
        m1, m2 = (r * x).sum() / n1, ((1 - r) * x).sum() / n2
        v1, v2 = (r * (x - m1) ** 2).sum() / n1, ((1 - r) * (x - m2) ** 2).sum() / n2
        if v1 < 1e-12 or v2 < 1e-12:
            return None
        w, s1, s2 = n1 / len(x), math.sqrt(v1), math.sqrt(v2)
        if last is not None and abs(ll - last) <= tol * abs(ll):
            break
        last = ll
    return ll, (w, m1, s1, m2, s2)


def _best_mixture(x: np.ndarray):
    mu, sd = x.mean(), x.std()
    best = None
    for w in (0.2, 0.35, 0.5, 0.65, 0.8):
        for a, b in [(-1.5, 0.5), (-1, 1), (-0.5, 1.5), (-2, 0.2), (-0.2, 2)]:
            for f in (0.4, 0.7, 1.0):
                fit = _em(x, (w, mu + a * sd, sd * f, mu + b * sd, sd * f))
                if fit is not None and (best is None or fit[0] > best[0]):
                    best = fit
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_efficiency_mixture_fit(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    x = _records(data)["efficiency_score"].dropna().to_numpy(float)
    ll, (w, m1, s1, m2, s2) = _best_mixture(x)
    comps = sorted([(m1, w, s1), (m2, 1 - w, s2)])
    got = streams.efficiency_mixture_fit(spark, data).toPandas().sort_values("component")
    assert list(got["component"]) == [1, 2]
    assert got["log_likelihood"].nunique() == 1
    got_ll = got["log_likelihood"].iloc[0]
    # Never worse than the brute-force best, and no better than it by more than the tolerance.
    assert got_ll >= ll - 1e-4 * abs(ll)
    if got_ll <= ll + 1e-4 * abs(ll):
        for (m, wt, s), (_, row) in zip(comps, got.iterrows()):
            assert math.isclose(row["mean"], m, rel_tol=0.01)
            assert math.isclose(row["weight"], wt, rel_tol=0.01)
            assert math.isclose(row["sd"], s, rel_tol=0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_efficiency_gap_verdict(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    x = _records(data)["efficiency_score"].dropna().to_numpy(float)
    n = len(x)
    got = streams.efficiency_gap_verdict(spark, data).toPandas().iloc[0]
    assert got["n"] == n
    ll1 = -0.5 * n * (math.log(2 * math.pi * x.var()) + 1.0)
    assert math.isclose(got["bic_one"], -2 * ll1 + 2 * math.log(n), rel_tol=1e-9)
    ll2, _ = _best_mixture(x)
    assert math.isclose(got["bic_two"], -2 * ll2 + 5 * math.log(n), rel_tol=1e-4)
    separated = got["ashman_d"] > 2 and min(got["low_weight"], got["high_weight"]) >= 0.05
    assert got["bimodal"] == (got["bic_two"] < got["bic_one"] - 10 and separated)
    assert got["verdict"] == ("skills_gap" if got["bimodal"] else "systems_constraint")


# --------------------------------------------------------------- CSV ingest

# The sixteen header names of an export file, in job-schema order.
HEADER_NAMES = [
    "Job_ID", "Machine_ID", "Department", "Shift", "Scheduled_Start", "Scheduled_End", "Actual_Start", "Actual_End",
    "Scheduled_Qty", "Actual_Qty", "Machine_Capacity", "Workers_Assigned", "Max_Workers", "Efficiency_Score",
    "Delay_Hours", "Delay_Reason",
]
COLUMNS = [
    "job_id", "machine_id", "department", "shift", "scheduled_start", "scheduled_end", "actual_start", "actual_end",
    "scheduled_qty", "actual_qty", "machine_capacity", "workers_assigned", "max_workers", "efficiency_score",
    "delay_hours", "delay_reason",
]
KINDS = ["s"] * 4 + ["t"] * 4 + ["i"] * 5 + ["d"] * 2 + ["s"]
NULL_TOKENS = {"", "NA", "N/A", "NULL", "NaN", "None", "null"}
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$")


def _split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _typed(text: str, kind: str):
    if text in NULL_TOKENS:
        return None
    if kind == "s":
        return text
    if kind == "t":
        m = TS.match(text)
        if not m:
            return None
        try:
            frac = (m.group(7) or "").ljust(6, "0")[:6]
            return datetime.datetime(*(int(g) for g in m.groups()[:6]), int(frac))
        except ValueError:
            return None
    if kind == "i":
        try:
            d = Decimal(text.strip())
        except InvalidOperation:
            return None
        if not d.is_finite() or d != d.to_integral_value() or abs(d) >= 2**63:
            return None
        return int(d)
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def _parse_files(data: str):
    lines = pd.read_parquet(f"{data}/job_export_lines.parquet").drop_duplicates(["file_name", "line_no"])
    rows, audit = [], []
    for name, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        crs = any(s.endswith("\r") for s in g["line"])
        text = {int(k): (v[:-1] if v.endswith("\r") else v) for k, v in zip(g["line_no"], g["line"])}
        header = _split(text[1]) if 1 in text else None
        good = 0
        for no, line in text.items():
            if no == 1:
                continue
            if line == "" or header is None:
                continue
            f = _split(line)
            if len(f) != len(header):
                continue
            good += 1
            by_name = dict(zip(header, f))
            rows.append([name, no] + [_typed(by_name[h], k) for h, k in zip(HEADER_NAMES, KINDS)])
        data_lines = sum(1 for k in text if k != 1)
        audit.append([name, len(header) if header else 0, header == HEADER_NAMES, data_lines, good, data_lines - good, crs])
    parsed = pd.DataFrame(rows, columns=["file_name", "line_no", *COLUMNS])
    audit = pd.DataFrame(
        audit, columns=["file_name", "header_fields", "standard_order", "data_lines", "good_lines", "quarantined_lines", "carriage_returns"]
    )
    return parsed, audit


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_job_exports(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    want, _ = _parse_files(data)
    got = exports.ingest_job_exports(spark, data).toPandas()
    assert_same(got[want.columns], want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_file_audit(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    _, want = _parse_files(data)
    got = exports.export_file_audit(spark, data).toPandas()
    assert_same(got[want.columns], want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_job_exports(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    parsed, _ = _parse_files(data)
    parsed = parsed[parsed["job_id"].notna()]
    latest = parsed.sort_values(["file_name", "line_no"]).groupby("job_id", sort=False).tail(1)
    latest = latest.assign(source=latest["file_name"])[[*COLUMNS, "source"]]
    from shopfloor.plans.records import CURRENT_JOBS_SQL

    cur = duck(data).sql(CURRENT_JOBS_SQL).df()
    cur = cur[~cur["job_id"].isin(set(latest["job_id"]))]
    cur = cur.assign(source=cur["source_file"])[[*COLUMNS, "source"]]
    want = pd.concat([latest, cur], ignore_index=True)
    got = exports.upsert_job_exports(spark, data).toPandas()
    assert_same(got[want.columns], want)
    # Merging the same batch again leaves the table as it was.
    again = exports.upsert_job_exports(spark, data).toPandas()
    assert_same(again[want.columns], want)


def test_mixture_of_many_distinct_values(spark):
    """Made-up scores, nearly all different, over more than one partition: the fit finds what they were drawn from."""
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(40, 6, 60_000), rng.normal(70, 9, 90_000)])
    fit = fit_two_gaussians(spark.createDataFrame(pd.DataFrame({"x": x})), "x").orderBy("component").collect()
    assert [r["weight"] for r in fit] == pytest.approx([0.4, 0.6], rel=0.02)
    assert [r["mean"] for r in fit] == pytest.approx([40, 70], rel=0.01) and [r["sd"] for r in fit] == pytest.approx([6, 9], rel=0.02)
    ll, _ = _best_mixture(x[::50])
    part = fit_two_gaussians(spark.createDataFrame(pd.DataFrame({"x": x[::50]})), "x").first()
    assert part["log_likelihood"] >= ll - 1e-6 * abs(ll)
