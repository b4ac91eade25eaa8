"""What drives efficiency: a linear model of the scores, and what each factor explains of their spread."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.derive import with_measures

GROUPS = ["machine_id", "department", "shift"]
SLOPES = ["delay_hours", "resource_util_pct"]


def efficiency_drivers(jobs: DataFrame) -> DataFrame:
    """Share of the spread in efficiency scores (R²) that each factor explains alone, and adds to all others.

    ``jobs`` holds one row per job with cleaned labels. Jobs need a finite
    score and a value of every factor. A factor that the others determine adds
    0. Without jobs, or if all scores are equal, the shares are null.

    Spark reduces the jobs to sums per machine, department and shift. Only
    these sums reach Spark's driver, which solves the least-squares equations.
    Their number depends on the size of the factory, not on the number of jobs.
    """
    numbers = [*SLOPES, "efficiency_score"]
    usable = with_measures(jobs).select(*GROUPS, *numbers).dropna()
    for name in numbers:
        usable = usable.where(F.abs(name) < float("inf"))
    scale = usable.agg(
        F.count(F.lit(1)).alias("jobs"),
        (F.max("efficiency_score") > F.min("efficiency_score")).alias("differ"),
        *[F.avg(c).alias(f"mean_{c}") for c in numbers],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in numbers],
    ).first()
    shares = {name: (None, None) for name in [*GROUPS, *SLOPES]}
    if scale["differ"]:
        unit = {c: (F.col(c) - scale[f"mean_{c}"]) / (scale[f"sd_{c}"] or 1.0) for c in numbers}
        pairs = [(a, b) for i, a in enumerate(numbers) for b in numbers[i:]]
        cells = usable.groupBy(*GROUPS).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(unit[c]).alias(c) for c in numbers],
            *[F.sum(unit[a] * unit[b]).alias(f"{a}*{b}") for a, b in pairs],
        )
        shares = _shares(cells.toPandas())
    rows = [(name, scale["jobs"], alone, added) for name, (alone, added) in shares.items()]
    return jobs.sparkSession.createDataFrame(rows, "factor string, job_count bigint, share_alone double, share_added double")


def _shares(cells: pd.DataFrame) -> dict[str, tuple[float, float]]:
    """R² of each factor alone, and what it adds to the others, from sums per cell."""
    columns, place = {"constant": [0]}, {"constant": np.zeros(len(cells), dtype=int)}
    width = 1
    for name in GROUPS:
        codes, levels = cells[name].factorize()
        columns[name], place[name] = list(range(width, width + len(levels))), codes + width
        width += len(levels)
    for name in [*SLOPES, "efficiency_score"]:
        columns[name] = [width]
        width += 1
    products = np.zeros((width, width))
    for a in place:
        for b in place:
            np.add.at(products, (place[a], place[b]), cells["n"].to_numpy(float))
    for name in [*SLOPES, "efficiency_score"]:
        i = columns[name][0]
        for a in place:
            np.add.at(products[:, i], place[a], cells[name].to_numpy())
        products[i, :] = products[:, i]
    for pair in [c for c in cells.columns if "*" in c]:
        a, b = (columns[c][0] for c in pair.split("*"))
        products[a, b] = products[b, a] = cells[pair].sum()
    length = np.sqrt(np.diag(products))
    length[length == 0] = 1.0
    products /= np.outer(length, length)  # columns of length 1, so that rare values weigh as much as common ones

    def explained(names: list[str]) -> float:
        chosen = [i for name in ["constant", *names] for i in columns[name]]
        score = products[chosen, -1]
        return float(score @ np.linalg.pinv(products[np.ix_(chosen, chosen)], rcond=1e-11, hermitian=True) @ score)

    factors = [*GROUPS, *SLOPES]
    full = explained(factors)
    return {f: (explained([f]), full - explained([g for g in factors if g != f])) for f in factors}
