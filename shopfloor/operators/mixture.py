"""Two-component Gaussian mixture of efficiency scores, and the bimodality verdict.

Equal scores are counted once into (value, count) rows. Each step of the fit
is one distributed pass over them, for several starting points at once: every
partition reduces its rows to the log-likelihood and its first and second
derivatives, a few dozen numbers for each start, and only their sums reach the
driver. Steps of expectation-maximisation lead each start into its basin, and
Newton steps, shortened until the likelihood rises, take it to the top. All
starts run until they have converged, whatever the table's size, and the best
one wins.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.storage import stored

LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def weighted_values(values: DataFrame, col: str) -> DataFrame:
    """(x, c): each distinct non-null, non-NaN value with its count."""
    x = F.col(col)
    return (
        values.where(x.isNotNull() & ~F.isnan(x))
        .groupBy(x.alias("x"))
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
    )


def _log_parts(x: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log-density of each value, the first component's share in it, and the values in units of each component."""
    w, m1, s1, m2, s2 = _natural(p)
    z1, z2 = (x - m1) / s1, (x - m2) / s2
    a = np.log(w) - p[2] - LOG_SQRT_2PI - 0.5 * z1**2
    b = np.log1p(-w) - p[4] - LOG_SQRT_2PI - 0.5 * z2**2
    density = np.logaddexp(a, b)
    return density, np.exp(a - density), np.exp(b - density), z1, z2


def _natural(p: np.ndarray) -> tuple[float, float, float, float, float]:
    """Weight, mean and deviation of both components from the free parameters: log-odds, means and log-deviations."""
    return 1.0 / (1.0 + math.exp(-p[0])), float(p[1]), math.exp(p[2]), float(p[3]), math.exp(p[4])


def _sums(starts: np.ndarray):
    """For each start and over a partition: log-likelihood, gradient, Hessian, and what a step of expectation-maximisation needs."""

    def run(rows):
        data = np.array([(r[0], r[1]) for r in rows], dtype=float).reshape(-1, 2)
        x, c = data[:, 0], data[:, 1]
        out = np.zeros((len(starts), 37))
        for k, p in enumerate(starts):
            w, _, s1, _, s2 = _natural(p)
            density, r1, r2, z1, z2 = _log_parts(x, p)
            zero = np.zeros_like(x)
            # Derivatives of the two components' log-densities by the five parameters.
            da = np.stack([zero + 1 - w, z1 / s1, z1**2 - 1, zero, zero])
            db = np.stack([zero - w, zero, zero, z2 / s2, z2**2 - 1])
            apart = da - db
            hessian = (apart * (c * r1 * r2)) @ apart.T
            hessian[0, 0] -= w * (1 - w) * c.sum()
            for at, r, z, s in ((1, r1, z1, s1), (3, r2, z2, s2)):
                hessian[at, at] -= (c * r).sum() / s**2
                hessian[at, at + 1] -= 2 * (c * r * z).sum() / s
                hessian[at + 1, at] -= 2 * (c * r * z).sum() / s
                hessian[at + 1, at + 1] -= 2 * (c * r * z**2).sum()
            moments = [(c * r * z**i).sum() for r, z in ((r1, z1), (r2, z2)) for i in range(3)]
            out[k] = [(c * density).sum(), *(da @ (c * r1) + db @ (c * r2)), *hessian.ravel(), *moments]
        yield out

    return run


def _averaged(p: np.ndarray, moments: np.ndarray) -> np.ndarray | None:
    """The next parameters by expectation-maximisation; None if a component has collapsed onto one value."""
    n1, n2 = moments[0], moments[3]
    if min(n1, n2) <= 0:
        return None
    found = [math.log(n1 / n2)]
    for (n, z, zz), mean, log_sd in ((moments[:3], p[1], p[2]), (moments[3:], p[3], p[4])):
        spread = (zz / n - (z / n) ** 2) * math.exp(2 * log_sd)
        if spread <= 1e-12:
            return None
        found += [mean + z / n * math.exp(log_sd), 0.5 * math.log(spread)]
    return np.array(found)


def _newton(gradient: np.ndarray, hessian: np.ndarray, longest: float, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """An uphill step of at most ``longest`` in units of ``scale``, and the gain to expect from it."""
    g, h = gradient * scale, hessian * np.outer(scale, scale)
    curve, axes = np.linalg.eigh(h)
    step = axes @ ((axes.T @ g) / np.maximum(np.abs(curve), 1e-12 * np.abs(curve).max() + 1e-300))
    step *= min(1.0, longest / max(float(np.linalg.norm(step)), 1e-300))
    return step * scale, abs(float(g @ step))


def fit_two_gaussians(values: DataFrame, col: str, warm_up: int = 12, max_steps: int = 500, tol: float = 1e-12) -> DataFrame | None:
    """Maximum-likelihood two-component mixture of ``col``; two rows, component 1 the lower mean.

    Columns: component, weight, mean, sd, log_likelihood. None when fewer
    than two distinct values exist.
    """
    spark = values.sparkSession
    wv = stored(weighted_values(values, col), "values")
    st = wv.agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("x")).alias("sx"), F.sum(F.col("c") * F.col("x") ** 2).alias("sxx"),
        F.count(F.lit(1)).alias("k"),
    ).first()
    if st["k"] < 2:
        return None
    mean = st["sx"] / st["n"]
    sd = math.sqrt(max(st["sxx"] / st["n"] - mean * mean, 1e-12))
    # Starting points: split low/high around the mean at a few offsets and widths.
    splits = [(0.5, -1.0, 1.0, 0.6), (0.3, -1.2, 0.5, 0.6), (0.7, -0.5, 1.2, 0.6), (0.2, -2.0, 0.3, 0.8), (0.8, -0.3, 2.0, 0.8)]
    at = [np.array([math.log(w / (1 - w)), mean + d1 * sd, math.log(sd * f), mean + d2 * sd, math.log(sd * f)]) for w, d1, d2, f in splits]
    scale = np.array([1.0, sd, 1.0, sd, 1.0])

    # Partitions of some 100,000 distinct values each, kept in memory between passes.
    rows = wv.repartition(-(-st["k"] // 100_000)).rdd.map(tuple).cache()
    best: dict[int, tuple[float, np.ndarray]] = {}
    base: dict[int, tuple[float, np.ndarray, np.ndarray]] = {}
    longest = dict.fromkeys(range(len(at)), 0.5)
    active = list(range(len(at)))
    for turn in range(max_steps):
        sums = rows.mapPartitions(_sums(np.array([at[k] for k in active]))).treeReduce(lambda p, q: p + q)
        still = []
        for k, found in zip(active, sums):
            level = float(found[0])
            if turn < warm_up:
                following = _averaged(at[k], found[31:])
                if following is not None:
                    at[k] = following
                    still.append(k)
                continue
            if k in base and not level >= base[k][0]:
                longest[k] /= 4  # too far: try again from the last point
            else:
                base[k] = level, at[k], found
                longest[k] = min(2 * longest[k], 2.0)
            level, point, found = base[k]
            step, gain = _newton(found[1:6], found[6:31].reshape(5, 5), longest[k], scale)
            at[k] = point + step
            if min(at[k][2], at[k][4]) < math.log(1e-6):
                continue  # a component has collapsed onto one value
            if gain <= tol * abs(level) or longest[k] < 1e-9:
                best[k] = level, point
            else:
                still.append(k)
        active = still
        if not active:
            break
    rows.unpersist()
    best |= {k: base[k][:2] for k in active if k in base}
    if not best:
        return None
    level, point = max(best.values(), key=lambda x: x[0])
    w, m1, s1, m2, s2 = _natural(point)
    comps = sorted([(m1, w, s1), (m2, 1.0 - w, s2)])
    return spark.createDataFrame(
        [(i + 1, w, m, s, level) for i, (m, w, s) in enumerate(comps)], "component int, weight double, mean double, sd double, log_likelihood double"
    )


def gap_verdict(values: DataFrame, col: str) -> DataFrame:
    """Skills gap (two separated score populations) or systems constraint (one normal curve).

    Compares a one-component and a two-component normal fit by BIC and by
    Ashman's D separation of the two components; the scores count as bimodal
    only when the mixture is preferred (BIC lower by more than 10) and
    D > 2, with both components holding at least 5% of the jobs.
    """
    spark = values.sparkSession
    fit = fit_two_gaussians(values, col)
    wv = weighted_values(values, col)
    st = wv.agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("x")).alias("sx"), F.sum(F.col("c") * F.col("x") ** 2).alias("sxx")
    ).first()
    schema = (
        "verdict string, bimodal boolean, n long, bic_one double, bic_two double, ashman_d double, "
        "low_mean double, low_weight double, high_mean double, high_weight double"
    )
    n = st["n"] or 0.0
    if fit is None or n < 2:
        return spark.createDataFrame([("insufficient_data", None, int(n), None, None, None, None, None, None, None)], schema)
    mean = st["sx"] / n
    var = max(st["sxx"] / n - mean * mean, 1e-12)
    ll1 = -0.5 * n * (math.log(2 * math.pi * var) + 1.0)
    comps = fit.orderBy("component").collect()
    lo, hi = comps[0], comps[1]
    ll2 = lo["log_likelihood"]
    bic1 = -2 * ll1 + 2 * math.log(n)
    bic2 = -2 * ll2 + 5 * math.log(n)
    d = math.sqrt(2.0) * abs(hi["mean"] - lo["mean"]) / math.sqrt(lo["sd"] ** 2 + hi["sd"] ** 2)
    bimodal = bic2 < bic1 - 10 and d > 2 and min(lo["weight"], hi["weight"]) >= 0.05
    verdict = "skills_gap" if bimodal else "systems_constraint"
    return spark.createDataFrame(
        [(verdict, bimodal, int(n), bic1, bic2, d, lo["mean"], lo["weight"], hi["mean"], hi["weight"])], schema
    )
