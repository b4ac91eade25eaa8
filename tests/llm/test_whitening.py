"""Whitening against NumPy's own decompositions."""

from collections import defaultdict

import numpy as np
import pytest

from shopfloor.llm.bidiagonal import right_singular
from shopfloor.llm.whitening import whiten

RNG = np.random.default_rng(0)
TURN = np.linalg.qr(RNG.normal(size=(24, 24)))[0]
MATRICES = {
    "random": np.triu(RNG.normal(size=(24, 24))),
    "values from 1 to 1e-12": np.triu(RNG.normal(size=(24, 24))) * np.logspace(0, -12, 24)[:, None],
    "two values of many vectors": np.linalg.qr(TURN * np.r_[np.ones(12), np.full(12, 1e-3)] @ TURN.T)[1],
    "nearly equal values": np.eye(24) + 1e-9 * np.triu(RNG.normal(size=(24, 24))),
    "few rows": np.vstack([np.triu(RNG.normal(size=(3, 24))), np.zeros((21, 24))]),
    "constant columns": np.triu(RNG.normal(size=(24, 24))) * (np.arange(24) % 3 > 0),
    "zeros": np.zeros((24, 24)),
    "one number": np.array([[-3.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_vectors(name):
    r = MATRICES[name]
    values, vectors = right_singular(r)
    largest = max(np.abs(r).max(), 1e-300)
    assert np.allclose(values / largest, np.linalg.svd(r, compute_uv=False) / largest, rtol=1e-9, atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(len(r))).max() < 1e-10
    assert np.abs(r.T @ (r @ vectors) - vectors * values**2).max() <= 1e-12 * largest**2


def test_whole_numbers_far_from_zero(spark):
    """Copies, an odd length and nulls among made-up vectors with a million added to each entry."""
    x = (RNG.normal(size=(400, 6)) @ RNG.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + i, x[7].tolist(), 0) for i in range(50)]
    odd = [(2000, None, 0), (2001, [1, 2], 0), (2002, [None] * 6, 0), (2003, [], 0), (None, x[0].tolist(), 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, n int")
    got = defaultdict(dict)
    for r in whiten(table, components=4).collect():
        got[r["vec_id"]][r["component"]] = r
    assert set(got) == {i for i, _, _ in rows} | {None} and all(sorted(g) == [1, 2, 3, 4] for g in got.values())
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = np.array([[got[i][c]["whitened"] for c in range(1, 5)] for i in range(len(x))])
    want = ((x - fit.mean(axis=0)) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-9)
    first = got[7][1]
    deviation = sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[7], fit.sum(axis=0)))
    assert (first["n"], first["deviation"]) == (len(fit), deviation) and first["explained"] == pytest.approx(values[-1] / values.sum())
    assert first["identity_error"] < 1e-10 and got[1000][2]["whitened"] == got[7][2]["whitened"]


def test_floats_and_tables_without_variance(spark):
    table = spark.createDataFrame([(i, [float(i % 5), 1.0, float(i % 3)]) for i in range(30)] + [(99, [float("nan")] * 3)], "vec_id long, embedding array<float>")
    assert {(r["component"], r["n"]) for r in whiten(table).collect()} == {(1, 15), (2, 15)}
    assert whiten(table.where("vec_id = 3")).count() == 0 and whiten(table.limit(0)).count() == 0
