"""Physical plans: the rebuild scans and shuffles raw once and stays on the JVM."""

from __future__ import annotations

from obsflow import catalog
from obsflow.plans import cleaning
from obsflow.sources import tables

from .conftest import folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rebuild_shuffles_raw_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = cleaning.cleaned_frame(tables.read_raw(spark, folder("sf0.001")), keep_context=True)
        df.collect()
        final = plan_text(df).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The day's edge rows come from the shuffled rows; joining them back moves no full row.
    assert final.count("FileScan") == 1 and final.count("ReusedExchange") == 1
    assert final.count("REPARTITION_BY_COL") == 1 + final.count("ReusedExchange")
    moved = [line for line in final.split("\n") if "Exchange hashpartitioning" in line and "REPARTITION_BY_COL" not in line]
    assert len(moved) == 2
    assert "EvalPython" not in final and "PythonUDF" not in final


def test_scans_are_pruned(spark):
    df = catalog.ingestion_lag_stats(spark, folder("sf0.001"))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
            if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("temperature_c" not in line for line in scan)
