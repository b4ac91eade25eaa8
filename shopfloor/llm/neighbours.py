"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by its own centroids, so a pair of
centroids is a cell of a fine grid. A query walks the pairs in order of their
summed distance with a heap until the cells hold enough vectors. The distance
reached there bounds its search: vectors in cells within the bound are ranked
by their exact inner product, all others are passed over unseen.

Queries and vectors are cut into blocks, and each block of queries meets each
block of vectors in a task of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.grouping import groups
from shopfloor.llm.scratch import saved

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 2048
#: Centroids of each half.
CENTROIDS = 64


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Means of ``count`` clusters, found by Lloyd's rounds from evenly spaced points."""
    found = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, found)
        sums, sizes = np.zeros_like(found), np.bincount(nearest, minlength=count)
        np.add.at(sums, nearest, points)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def search_bound(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> float:
    """Summed distance up to which the nearest cells hold ``enough`` vectors; infinite if all cells together don't.

    ``first`` and ``second`` are a query's distances to each half's centroids,
    ``sizes`` the vectors in each pair's cell. The heap holds, for each first
    centroid reached so far, its nearest pair not yet visited.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    one, two, held = first[a].tolist(), second[b].tolist(), sizes[np.ix_(a, b)].tolist()
    heap = [(one[0] + two[0], 0, 0)]
    while heap:
        distance, i, j = heap[0]
        enough -= held[i][j]
        if enough <= 0:
            return distance
        if j + 1 < len(two):
            heapq.heapreplace(heap, (one[i] + two[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))
    return float("inf")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, share: float = 0.5, least: int = 2000, sample: int = 20_000
) -> DataFrame:
    """For every row that ``is_query`` marks, the ``k`` rows with the largest inner product, itself left out.

    A query examines cells until they hold ``share`` of all vectors and no
    fewer than ``least``; small tables are thus searched whole. Vectors without
    clear clusters need a large share, others do with a small one. Centroids are
    fitted on about ``sample`` vectors, all vectors are indexed. Returns
    ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner
    product in double precision; ties go to the smaller id. Vectors that are
    null, zero or of another length than most, or that hold a null or a
    non-finite number, take no part. Ids should be unique: rows with a query's
    own id are left out of its neighbours.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    schema = f"query_id long, rank int, `{id_col}` long, score double"
    if not lengths:
        return spark.createDataFrame([], schema)
    length, total = lengths[0]
    rows = rows.where(F.size("vector") == length)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < max(1, min(1.0, sample / total) * (1 << 20))).select("vector").toPandas()
    points = np.array([*drawn["vector"]]).reshape(-1, length) if len(drawn) else np.zeros((1, length))
    count = min(CENTROIDS, len(points))
    half = length // 2
    shared = spark.sparkContext.broadcast((centroids(points[:, :half], count), centroids(points[:, half:], count)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = shared.value
        for batch in batches:
            values = _matrix(batch["vector"])
            cell = _nearest(values[:, :half], one) * len(two) + _nearest(values[:, half:], two)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    indexed = saved(rows.mapInArrow(index, "id long, vector array<double>, query boolean, cell int"), "cells")
    sizes = np.zeros(count * count, np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():
        sizes[cell] = size
    counted = spark.sparkContext.broadcast(sizes.reshape(count, count))
    enough = max(least, int(share * total))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = shared.value
        for batch in batches:
            values = _matrix(batch["vector"])
            bound = [search_bound(a, b, counted.value, enough) for a, b in zip(-values[:, :half] @ one.T, -values[:, half:] @ two.T)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bound, pa.float64())], [*batch.schema.names, "bound"])

    asked = saved(indexed.where("query").select("id", "vector").repartition("id").mapInArrow(probe, "id long, vector array<double>, bound double"), "queries")
    blocks, turns = -(-total // BLOCK_VECTORS), max(1, -(-asked.count() // BLOCK_QUERIES))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = indexed.select(own(blocks).alias("block"), every(turns).alias("turn"), "id", "vector", "cell", F.lit(None).cast("double").alias("bound"))
    asks = asked.select(every(blocks).alias("block"), own(turns).alias("turn"), "id", "vector", F.lit(-1).alias("cell"), "bound")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = shared.value
        for group in groups(batches, ["block", "turn"]):
            ids, cell, values = group["id"].to_numpy(), group["cell"].to_numpy(), _matrix(group["vector"])
            asks = cell < 0
            near, others, cell = ids[~asks], values[~asks], cell[~asks]
            out = []
            for query, point, bound in zip(ids[asks], values[asks], group["bound"].to_numpy()[asks]):
                distance = np.add.outer(-one @ point[:half], -two @ point[half:]).ravel()
                seen = np.flatnonzero((distance <= bound + 1e-9)[cell] & (near != query))
                rough = others[seen] @ point
                if len(seen) > k:
                    seen = seen[rough >= np.partition(rough, -k)[-k] - 1e-9]
                score = (others[seen] * point).sum(axis=1)  # adds in the same order for equal vectors, so that ties stay ties
                best = np.lexsort((near[seen], -score))[:k]
                out.append((np.full(len(best), query), near[seen[best]], score[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"])

    met = held.unionByName(asks).repartition("block", "turn").sortWithinPartitions("block", "turn")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = met.mapInArrow(rank, "query_id long, id long, score double").withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
