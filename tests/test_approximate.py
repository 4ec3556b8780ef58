"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.sources import tables

from .conftest import folder


def rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_distinct_cities_estimate(spark):
    d = folder("sf0.01")
    got = {r["day"]: r for r in catalog.approx_distinct_cities_daily(spark, d).collect()}
    exact = (tables.read_raw(spark, d).where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())
             .groupBy(F.to_date("ingested_at").alias("day"))
             .agg(F.countDistinct("city").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    for r in exact:
        g = got[r["day"]]
        assert g["raw_rows"] == r["rows"]
        assert abs(g["cities_estimate"] - r["n"]) <= 0.05 * r["n"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_latency_and_temperature_quantiles(spark, folder_name):
    d = folder(folder_name)
    answers = tables.read_table(spark, d, "api_responses").select("location_id", "elapsed_ms").collect()
    cleaned = catalog.clean_observations(spark, d).where("city is not null and observed_at is not null and temperature_c is not null")
    months = cleaned.select("city", F.trunc("observed_at", "month"), "temperature_c").collect()
    cases = [(catalog.response_latency_quantiles, answers, 1, {"p50_ms": 0.5, "p95_ms": 0.95}),
             (catalog.monthly_temperature_quantiles, months, 2, {"p10_temp_c": 0.1, "p50_temp_c": 0.5, "p90_temp_c": 0.9})]
    for job, rows, keys, quantiles in cases:
        groups = {}
        for r in rows:
            groups.setdefault(tuple(r[:keys]), []).append(r[keys])
        got = {tuple(r[:keys]): r for r in job(spark, d).collect()}
        assert got.keys() == groups.keys()
        for key, values in groups.items():
            picked = [got[key][c] for c in quantiles]
            assert got[key][keys] == len(values)
            known = [v for v in values if v is not None]
            if known:
                assert picked == sorted(picked) and all(rank_ok(known, v, q) for v, q in zip(picked, quantiles.values())), key
