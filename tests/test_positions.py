"""Exact positional splits equal a brute-force global sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from obsflow.operators.positions import split_by_position, with_positions
from obsflow.plans import cleaning, features
from obsflow.sources import cleaned, tables


def test_positions_brute_force(spark):
    rng = random.Random(11)
    # A skewed key: a third of the rows share one value of the first column.
    rows = [("hot" if rng.random() < 0.34 else f"k{rng.randint(0, 50):02d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b long")
    numbered, n = with_positions(df, [F.col("a").asc(), F.col("b").asc()])
    got = {(r["a"], r["b"]): r["position"] for r in numbered.collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert n == len(rows) and got == want


def test_split_counts(spark):
    for n in [0, 1, 4, 5, 9, 101]:
        df = spark.range(n).withColumn("x", F.col("id") * 7 % 13)
        s = split_by_position(df, [F.col("x").asc(), F.col("id").asc()]).collect()
        train = sorted((r["x"], r["id"]) for r in s if r["split"] == "train")
        allrows = sorted((r["x"], r["id"]) for r in s)
        assert len(train) == (n * 4) // 5
        assert train == allrows[: len(train)]


def test_stored_rows_are_split_at_one_key(spark, tmp_path):
    # Made-up readings in cities of very different size.
    rows = (spark.range(503).select(F.when(F.col("id") % 3 == 0, "B").otherwise(F.concat(F.lit("C"), F.col("id") % 17)).alias("city"),
                                    F.expr("timestamp_ntz '2025-01-01 00:00:00' + make_dt_interval(0, 0, cast(id * 7 % 503 as int))").alias("observed_at"),
                                    F.expr("if(id % 5 = 0, null, id / 10.0D)").alias("temperature_c"))
            .withColumns({c: F.lit(1.0) for c in features.FEATURES[1:]}))
    rows.write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    for order in ("series", "time"):
        want = features.split(stored, order)
        got = features.split_stored(stored, order).select(*want.columns)
        assert got.where("split = 'train'").count() == 402
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert features.split_stored(stored.limit(1)).first()["split"] == "test"


def test_next_readings_are_stored_with_the_cleaned_table(spark, root, tmp_path):
    raw = tables.read_raw(spark, f"{root}/sf0.001")
    cleaning.run_clean(raw, str(tmp_path / "cleaned"), with_next=True)
    found = features.engineer(cleaned.read_rebuild(spark, str(tmp_path / "cleaned")), also=[features.NEXT_TIME])
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    want = features.engineer(raw, also=[features.NEXT_TIME])
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
