"""Exact percentiles against Spark's own, which keeps every distinct value."""

import random

from pyspark.sql import functions as F

from shopfloor.operators.percentiles import exact_percentiles, rank_brackets


def test_percentiles_equal_sparks_own(spark):
    # Made-up values: nearly all differ in the large group; others hold ties, negatives, a single row or only nulls.
    rnd = random.Random(3)
    rows = [("large", rnd.randint(-(10**10), 10**11)) for _ in range(20_001)]
    rows += [("dense", rnd.randint(0, 3_000)) for _ in range(5_000)]
    rows += [("ties", v) for v in (-5, -5, 7, 7, 7, None)] + [("three", v) for v in (1, 5, 6)] + [("one", 42), ("nulls", None), (None, 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    quantiles = {"p50": 0.5, "p0": 0.0, "p27": 0.27, "p95": 0.95, "p100": 1.0}
    brackets = df.groupBy("g").agg(rank_brackets(F.col("v"), quantiles).alias("_brackets"))
    got = exact_percentiles(df.repartition(7), ["g"], "v", quantiles, brackets, unit=3.6e9).select("g", "p0", "p27", "p50", "p95", "p100")
    want = df.dropna().groupBy("g").agg(F.percentile(F.col("v") / 3.6e9, [0.0, 0.27, 0.5, 0.95, 1.0]).alias("p"))
    assert {r["g"]: list(r)[1:] for r in got.collect()} == {r["g"]: r["p"] for r in want.collect()}


def test_an_empty_table_has_no_percentiles(spark):
    df = spark.createDataFrame([], "g string, v long")
    brackets = df.groupBy("g").agg(rank_brackets(F.col("v"), {"p50": 0.5}).alias("_brackets"))
    assert exact_percentiles(df, ["g"], "v", {"p50": 0.5}, brackets).isEmpty()
