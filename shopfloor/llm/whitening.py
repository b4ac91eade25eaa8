"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks reduce the centred vectors block by block to a triangular matrix with
the same singular values and right singular vectors, so no covariance matrix
is formed and small variances keep their digits. Triangles are stacked and
reduced again until one is left, whose size is the vectors' length squared. It
is solved by ``bidiagonal.right_singular``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from shopfloor.llm.bidiagonal import right_singular
from shopfloor.llm.scratch import saved

#: Tasks that stack the triangles of all others before the last one does.
STACKS = 32


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Centre:
    """Number and sums of vectors; whole numbers are centred without rounding."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.middle = n, sums // n
        self.rest = sums - n * self.middle

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``."""
        return self.n * (x - self.middle) - self.rest

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n


def _summed(rows: DataFrame, name: str, per_batch, kind: str) -> np.ndarray:
    """Sum over all rows of what ``per_batch`` makes of a matrix of vectors, a short list of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(per_batch(_matrix(batch["vector"])) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", name])

    sums = rows.select("vector").mapInArrow(run, f"place int, {name} {kind}").groupBy("place").agg(F.sum(name).alias(name))
    return np.array([r[name] for r in sums.orderBy("place").collect()])


def triangle(rows: DataFrame, centre: Centre) -> np.ndarray:
    """The triangular factor of all centred vectors."""

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = None
        for block in blocks:
            r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])

    width = len(centre.middle)
    first = lambda batches: reduce(centre.centred(_matrix(b["vector"])) for b in batches if b.num_rows)
    again = lambda batches: reduce(np.array(r).reshape(-1, width) for b in batches for r in b["r"].to_pylist())
    stacks = rows.select("vector").mapInArrow(first, "r array<double>")
    for count in (STACKS, 1):
        stacks = stacks.repartition(count).mapInArrow(again, "r array<double>")
    r = np.array(stacks.first()["r"]).reshape(-1, width)
    return np.vstack([r, np.zeros((width - len(r), width))])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Project every vector on the directions of largest variance, each scaled to variance 1.

    Directions are fitted on the distinct vectors, so copies don't weigh more.
    Returns a row for each vector and each of up to ``components`` directions:
    the id, ``component`` from 1 by falling variance, ``n`` (distinct vectors),
    ``deviation``, ``whitened``, ``explained`` (the component's share of the
    whole variance) and ``identity_error``, the largest entry by which the
    whitened vectors' covariance differs from the identity.

    ``deviation`` is the sum of squares of n * x - sum(x) over all dimensions.
    For vectors of whole numbers it is exact, and null where it would pass
    2**63; for others it is rounded. Vectors that are null, of another length
    than most, or that hold a null or a non-finite number are left out.
    Directions without variance beyond rounding are none, so a table with one
    distinct vector gives no rows. Ids may repeat or be null.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[vector_col].dataType
    whole = isinstance(kind, ArrayType) and isinstance(kind.elementType, IntegralType)
    number = "long" if whole else "double"
    usable: Column = F.forall("vector", lambda x: x.isNotNull() & (F.lit(True) if whole else ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast(f"array<{number}>").alias("vector")).where(usable & (F.size("vector") > 0))
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, component int, n long, deviation {number}, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths[0]["length"])

    distinct = saved(rows.select("vector").distinct(), "distinct")
    n = distinct.count()
    centre = Centre(n, _summed(distinct, "total", lambda x: x.sum(axis=0), number))
    values, directions = right_singular(triangle(distinct, centre))
    kept = min(components, int((values > values[0] * len(values) * np.finfo(float).eps).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    explained = values[:kept] ** 2 / (values**2).sum()
    project = directions[:, :kept] * (np.sqrt(n) / values[:kept])

    def products(x: np.ndarray) -> np.ndarray:
        white = centre.centred(x) @ project
        return (white.T @ white / n).ravel()

    error = float(np.abs(_summed(distinct, "product", products, "double").reshape(kept, kept) - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = centre.scaled(_matrix(batch["vector"]))
            deviation = (scaled * scaled).sum(axis=1)
            beyond = (scaled.astype(float) ** 2).sum(axis=1) > 9.2e18 if whole else np.zeros(len(scaled), bool)
            every = np.repeat(np.arange(len(scaled)), kept)
            size = len(every)
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0].take(pa.array(every)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(scaled))),
                    pa.array(np.full(size, n)),
                    pa.array(deviation[every], mask=beyond[every]),
                    pa.array((scaled / n @ project).ravel()),
                    pa.array(np.tile(explained, len(scaled))),
                    pa.array(np.full(size, error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, schema)
