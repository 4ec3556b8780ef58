"""The segmented neighbour operator equals plain per-key windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from obsflow.operators.series import with_neighbours


def series_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2026, 1, 1)
    # One hot key with many readings a day, sparse keys with multi-day gaps,
    # a NULL key, NULL times and NULL values (all made up for the test).
    for key, n, step_h in [("hot", 600, 0.2), ("sparse", 40, 30.0), ("one", 1, 1.0), (None, 30, 5.0)]:
        t = start
        for i in range(n):
            t = t + dt.timedelta(hours=step_h * rng.uniform(0.2, 3.0))
            v = None if rng.random() < 0.1 else round(rng.uniform(-10, 30), 1)
            rows.append((key, t, v))
        rows.append((key, None, 1.0))
    return rows


def test_neighbours_match_windows(spark):
    df = spark.createDataFrame(series_rows(), "k string, t timestamp_ntz, v double")
    got = with_neighbours(df, ["k"], "t", ["v", "t"], lags=2, leads=2)
    got = {(r["k"], r["t"]): (r["_prev1"], r["_prev2"], r["_next1"], r["_next2"])
           for r in got.collect()}
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first())
    val = F.struct("v", "t")
    want = df.select("k", "t", F.lag(val, 1).over(w).alias("p1"), F.lag(val, 2).over(w).alias("p2"),
                     F.lead(val, 1).over(w).alias("n1"), F.lead(val, 2).over(w).alias("n2"))
    want = {(r["k"], r["t"]): (r["p1"], r["p2"], r["n1"], r["n2"]) for r in want.collect()}
    assert got == want


def test_segment_size_does_not_matter(spark):
    df = spark.createDataFrame(series_rows(3), "k string, t timestamp_ntz, v double")
    a = with_neighbours(df, ["k"], "t", ["v"], lags=2, leads=1, segment_seconds=3600)
    b = with_neighbours(df, ["k"], "t", ["v"], lags=2, leads=1, segment_seconds=30 * 86400)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
