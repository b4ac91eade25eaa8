"""Shares of the spread in efficiency against a least-squares fit over every single job."""

import numpy as np
import pandas as pd
import pytest

from shopfloor.operators.drivers import GROUPS, SLOPES, efficiency_drivers
from shopfloor.operators.derive import with_measures
from shopfloor.operators.records import analysis_ready_jobs, current_jobs
from shopfloor.sources import read_job_records


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_shares_match_a_fit_over_all_jobs(spark, data_root, folder):
    jobs = analysis_ready_jobs(current_jobs(read_job_records(spark, f"{data_root}/{folder}")))
    rows = with_measures(jobs).select(*GROUPS, *SLOPES, "efficiency_score").toPandas()
    rows = rows.replace([np.inf, -np.inf], np.nan).dropna()
    y = rows["efficiency_score"].to_numpy(float)

    def explained(names):
        parts = [pd.get_dummies(rows[n]).to_numpy(float) if n in GROUPS else rows[[n]].to_numpy(float) for n in names]
        x = np.hstack([np.ones((len(y), 1)), *parts])
        rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        return 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean()))

    factors = [*GROUPS, *SLOPES]
    got = {r.factor: r for r in efficiency_drivers(jobs).collect()}
    assert sorted(got) == sorted(factors)
    for f in factors:
        assert got[f].job_count == len(y)
        assert got[f].share_alone == pytest.approx(explained([f]), abs=1e-9)
        assert got[f].share_added == pytest.approx(explained(factors) - explained([g for g in factors if g != f]), abs=1e-9)


def test_no_jobs_give_null_shares(spark, data_root):
    jobs = analysis_ready_jobs(current_jobs(read_job_records(spark, f"{data_root}/odd"))).limit(0)
    assert [tuple(r)[1:] for r in efficiency_drivers(jobs).collect()] == [(0, None, None)] * 5
