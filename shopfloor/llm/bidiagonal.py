"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections make the matrix bidiagonal. The differential qd
algorithm with shifts (dqds) finds the singular values of the bidiagonal
matrix, small ones as accurately as large ones, and a twisted factorisation
for each value gives its vector. All work is on one matrix of fixed size.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U.T @ r @ P``, and the orthogonal ``P``."""
    a, n = r.astype(float).copy(), len(r)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """Unit vector whose reflection turns ``x`` onto the first axis."""
        scale = np.abs(x).max(initial=0.0)
        if len(x) < 2 or not np.abs(x[1:]).any():
            return None
        v = x / scale
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        return v / np.sqrt(v @ v)

    for k in range(n):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if (v := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of the bidiagonal matrix with squared diagonal ``q`` > 0 and superdiagonal ``e``.

    The shift is one over the trace of the inverse, which never exceeds the
    smallest value, so every array stays positive.
    """
    found: list[float] = []
    parts = [(q.astype(float).copy(), e.astype(float).copy(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS * EPS * (moved + q[1:]))
            if len(small):
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            inverse = trace = 1 / q[0]
            for i in range(1, len(q)):
                inverse = (1 + e[i - 1] * inverse) / q[i]
                trace += inverse
            shift = (1 - 8 * len(q) * EPS) / trace
            if shift <= EPS * moved:
                shift = 0.0
            while True:
                d, new_q, new_e = q[0] - shift, np.empty_like(q), np.empty_like(e)
                for i in range(len(e)):
                    new_q[i] = d + e[i]
                    ratio = q[i + 1] / new_q[i]
                    new_e[i] = e[i] * ratio
                    d = d * ratio - shift
                    if d < 0:
                        break
                if d >= 0:
                    break
                shift = shift / 2 if shift > EPS * moved else 0.0
            new_q[-1] = max(d, np.finfo(float).tiny)
            q, e, moved = new_q, new_e, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float, before: np.ndarray) -> np.ndarray:
    """Unit eigenvector of ``B.T @ B`` for ``value``; B has diagonal ``a`` and superdiagonal ``b``, none of them 0.

    The shifted matrix is factorised from the top and from the bottom. Where
    the two meet with the least remainder, the vector is largest and follows
    from plain products. ``before`` has vectors of values too close to tell
    apart, to which the vector is made orthogonal.
    """
    n = len(a)
    tiny = np.finfo(float).tiny ** 0.5
    q, low = a * a, b / a[:-1]  # B.T B = L D L.T with D = q and L's subdiagonal low
    safe = lambda x: x if abs(x) > tiny else tiny
    top, up = np.empty(n - 1), np.empty(n - 1)
    s = np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = safe(s[i] + q[i])
        top[i] = q[i] * low[i] / pivot
        s[i + 1] = top[i] * low[i] * s[i] - value
    p = np.empty(n)
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = safe(q[i] * low[i] ** 2 + p[i + 1])
        up[i] = low[i] * q[i] / pivot
        p[i] = p[i + 1] * q[i] / pivot - value
    remainder = np.abs(s + p + value)
    for twist in np.argsort(remainder, kind="stable"):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -top[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.sqrt(z @ z)
        if not len(before):
            return z
        for _ in range(2):
            z -= before.T @ (before @ z)
        length = np.sqrt(z @ z)
        if length > 0.1 / np.sqrt(n):
            return z / length
    return z / max(length, tiny)


def right_singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of ``r``, falling, and the right singular vectors as columns."""
    n = len(r)
    a, b, right = bidiagonal(r)
    norm = max(np.abs(a).max(initial=0.0), np.abs(b).max(initial=0.0))
    if norm == 0:
        return np.zeros(n), np.eye(n)
    # Nothing below the matrix's rounding error may be 0 on the diagonal or join two parts.
    a, b = a / norm, b / norm
    a = np.where(np.abs(a) < EPS / 8, EPS / 8, a)
    edges = [0, *(np.flatnonzero(np.abs(b) < EPS / 8) + 1).tolist(), n]
    values, vectors = [], np.zeros((n, n))
    for start, end in zip(edges, edges[1:]):
        own_a, own_b = a[start:end], b[start : end - 1]
        squares = squared_values(own_a**2, own_b**2)
        rows: list[np.ndarray] = []
        for i, value in enumerate(squares):
            close = [rows[j] for j in range(i) if squares[j] - value <= 1e-5 * squares[j] + 100 * EPS]
            rows.append(_twisted(own_a, own_b, value, np.array(close)) if end - start > 1 else np.ones(1))
        vectors[start:end, len(values) : len(values) + end - start] = np.array(rows).T
        values += squares.tolist()
    order = np.argsort(-np.array(values), kind="stable")
    return np.sqrt(np.array(values)[order]) * norm, right @ vectors[:, order]
