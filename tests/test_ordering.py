"""Distributed running maximum and running totals against a sequential scan."""

import random

import pandas as pd

from shopfloor.operators.ordering import running_max_before, running_totals
from pyspark.sql import functions as F


def _rows():
    # Made-up rows: group "hot" holds most of them, so it spans several range partitions.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 10 < 8 else f"g{i % 10}"
        rows.append((g, rnd.randint(0, 500), i, rnd.choice([None, rnd.randint(0, 10_000)])))
    return rows


def test_running_max_before_matches_scan(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id int, v int")
    got = running_max_before(df, [F.col("t").asc(), F.col("id").asc()], F.col("v"), "prev_max", ["g"], num_partitions=8)
    got = got.toPandas().set_index("id")["prev_max"]
    pdf = pd.DataFrame(_rows(), columns=["g", "t", "id", "v"]).sort_values(["g", "t", "id"])
    for _, grp in pdf.groupby("g"):
        best = None
        for _, r in grp.iterrows():
            want = best
            have = got.loc[r["id"]]
            assert (pd.isna(have) and want is None) or have == want, (r["id"], have, want)
            if not pd.isna(r["v"]):
                best = r["v"] if best is None else max(best, r["v"])


def test_running_totals_matches_scan(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id int, v int")
    got = running_totals(df, [F.col("t").asc(), F.col("id").asc()], {"n": F.lit(1)}, ["g"], num_partitions=8)
    got = got.toPandas().set_index("id")["n"]
    pdf = pd.DataFrame(_rows(), columns=["g", "t", "id", "v"]).sort_values(["g", "t", "id"])
    for _, grp in pdf.groupby("g"):
        for k, i in enumerate(grp["id"], start=1):
            assert got.loc[i] == k
