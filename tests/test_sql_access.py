"""Queries by text over the cleaned table, and the layers as catalog tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from obsflow import catalog, workflows
from obsflow.schemas import CLEANED_COLUMNS, READING
from obsflow.sources import queries, warehouse

from .conftest import assert_same_rows, folder, normalise, spark_rows


@pytest.fixture(scope="module")
def cleaned(spark):
    return catalog.clean_observations(spark, folder("sf0.001"))


def test_model_columns_in_order(spark, cleaned):
    found = workflows.query_scan(spark, folder("sf0.001"))
    assert_same_rows(spark_rows(found)[1], spark_rows(cleaned.select(*found.columns))[1])
    keys = [(r["city"].encode(), r["observed_at"]) for r in found.collect() if r["city"] is not None and r["observed_at"] is not None]
    assert keys == sorted(keys)


def test_plan_reads_only_the_columns_asked_for(cleaned, capsys):
    queries.query_table(cleaned, "weather_observations_cleaned").explain("formatted")
    columns = re.findall(r"ReadSchema: struct<(.*?)>", capsys.readouterr().out)
    assert columns and all({c.split(":")[0] for c in part.split(",")} == {"city", "observed_at", "temperature_c", "humidity_pct", "wind_speed_kmh",
                                                                           "temp_rolling_avg_c"} for part in columns)


def test_parameters_are_data(spark, cleaned):
    text = "SELECT count(*) AS n FROM weather_observations_cleaned WHERE city = :city -- one city"
    count = lambda city: queries.query_table(cleaned, "weather_observations_cleaned", text, {"city": city}).first()["n"]
    name = cleaned.where("city is not null").first()["city"]
    assert count(name) == cleaned.where(F.col("city") == name).count()
    assert count("x' OR '1' = '1") == count("x'; DROP TABLE weather_observations_cleaned; --") == 0
    assert queries.query_table(cleaned, "t", "WITH a AS (SELECT 1 AS x) SELECT x + :y AS z FROM a;", {"y": 2}).first()["z"] == 3


@pytest.mark.parametrize("statement", ["DROP SCHEMA kept", "CREATE TABLE kept.other (x INT) USING parquet", "INSERT INTO kept.things VALUES (2)"])
def test_only_queries_run(spark, cleaned, tmp_path, statement):
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS kept LOCATION '{tmp_path}/kept'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS kept.things USING parquet LOCATION '{tmp_path}/things' AS SELECT 1 AS x")
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        queries.query_table(cleaned, "t", statement)
    assert [r["tableName"] for r in spark.sql("SHOW TABLES IN kept").collect()] == ["things"]
    assert spark.table("kept.things").count() == 1


def test_raw_table_fills_in_load_times(spark, tmp_path):
    places = warehouse.Warehouse(str(tmp_path), "raw_times", "cleaned_times")
    warehouse.create(spark, places)
    given = dt.datetime(2026, 1, 5)
    rows = spark.createDataFrame([("A", dt.datetime(2026, 1, 1, h), 10.0 + h, 50.0, 1.0, 3) for h in range(4)],
                                 "city string, observed_at timestamp_ntz, temperature_c double, humidity_pct double, wind_speed_kmh double, weather_code int")
    warehouse.insert_readings(rows, places)
    warehouse.insert_readings(rows.withColumn("ingested_at", F.lit(str(given)).cast("timestamp_ntz")), places)
    warehouse.create(spark, places)
    times = [r["ingested_at"] for r in spark.table(places.raw).collect()]
    assert len(times) == 8 and times.count(given) == 4 and len(set(times)) == 2 and None not in times
    assert abs(max(times) - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=5)

    for _ in range(2):
        warehouse.rebuild_cleaned(spark, places)
        table = spark.table(places.cleaned)
        assert table.columns == CLEANED_COLUMNS and table.count() == 4
        assert {r["ingested_at"] for r in table.collect()} == {given}
    warehouse.insert_readings(rows.withColumn("city", F.lit("B")), places)
    assert warehouse.rebuild_cleaned(spark, places).count() == spark.table(places.cleaned).count() == 8


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_direct_path_through_the_warehouse(spark, name):
    loaded = workflows.load_warehouse(spark, folder(name))
    responses = catalog.flatten_response(spark, folder(name))
    assert loaded.select("ingested_at").distinct().count() == 1
    first: dict = {}
    rank = lambda r: [(r[c] is not None, r[c] or 0) for c in READING[2:]]
    for r in responses.collect():
        key = (r["city"], r["observed_at"])
        if key not in first or rank(r) < rank(first[key]):
            first[key] = r
    assert_same_rows(spark_rows(loaded.select(*READING))[1], normalise(tuple(r[c] for c in READING) for r in first.values()))
