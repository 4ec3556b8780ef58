"""The live cleaned table equals a rebuild, however the messages arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obsflow.functions.timefeatures import utc_wall_clock
from obsflow.operators import messages as msg
from obsflow.plans import cleaning
from obsflow.sources import topic
from obsflow.streaming import live_cleaned

from .conftest import assert_same_rows, folder, spark_rows


def rebuilt(messages):
    """The same table by the batch job: the time of publication decides between copies."""
    raw = msg.decoded(messages, ("partition", "offset", "published_at")).select(
        "*", utc_wall_clock(F.col("published_at")).alias("ingested_at"), F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"))
    return (cleaning.cleaned_frame(raw, keep_context=True).withColumn("partition", F.col("topic_partition")).withColumn("offset", F.col("topic_offset"))
            .select(*live_cleaned.COLUMNS))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_shuffled_batches_give_the_rebuilt_table(spark, tmp_path, name):
    messages = topic.read_topic(spark, folder(name) + "/topic_messages.parquet")
    # Files in random order of offsets and time, one to a micro-batch, so many readings are late.
    for part in range(4):
        messages.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    stream = topic.read_topic_stream(spark, str(tmp_path / "topic"), max_per_trigger=1)
    table, checkpoint = str(tmp_path / "cleaned"), str(tmp_path / "checkpoint")
    live_cleaned.follow(spark, stream, table, checkpoint)
    live = live_cleaned.read(spark, table)
    columns, rows = spark_rows(live.select(*live_cleaned.COLUMNS))
    assert_same_rows(rows, spark_rows(rebuilt(messages))[1])
    assert spark.read.parquet(f"{table}/rows").select("_batch").distinct().count() == 4

    bad = msg.validate(messages).where("not valid").select("partition", "offset", "reason").distinct()
    assert_same_rows(spark_rows(live_cleaned.read_rejects(spark, table).select("partition", "offset", "reason"))[1], spark_rows(bad)[1])

    written = spark.read.parquet(f"{table}/rows").count()
    live_cleaned.follow(spark, topic.read_topic_stream(spark, str(tmp_path / "topic"), max_per_trigger=1), table, checkpoint)
    assert spark.read.parquet(f"{table}/rows").count() == written


def test_a_late_reading_rewrites_only_what_follows_it(spark, tmp_path):
    # Made-up messages of one city; the third one is late.
    def publish(hour, temperature, offset):
        value = (f'{{"city": "A", "observed_at": "2026-01-0{1 + hour // 24}T{hour % 24:02}:00", "temperature_c": {temperature}, "humidity_pct": 50, '
                 f'"wind_speed_kmh": 1.0, "weather_code": 0}}')
        rows = spark.createDataFrame([("weather-readings", 0, offset, value)], "topic string, partition int, offset long, value string")
        (rows.withColumn("key", F.lit(None).cast("string")).withColumn("published_at", F.timestamp_seconds(F.lit(1_800_000_000 + offset)))
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "topic")))

    def follow():
        live_cleaned.follow(spark, topic.read_topic_stream(spark, str(tmp_path / "topic")), str(tmp_path / "cleaned"), str(tmp_path / "checkpoint"))
        return [r["temp_rolling_avg_c"] for r in live_cleaned.read(spark, str(tmp_path / "cleaned")).orderBy("observed_at").collect()]

    for n, hour in enumerate([1, 30, 31, 32, 60]):
        publish(hour, 10.0 * n, n)
    assert follow() == [0.0, 5.0, 10.0, 20.0, 30.0]
    publish(20, 90.0, 9)
    assert follow() == [0.0, 45.0, 33.33, 40.0, 20.0, 30.0]
    last = spark.read.parquet(str(tmp_path / "cleaned" / "rows")).where("_batch = 1")
    assert last.count() == 3


class Store(dict):
    """Stands for a city's state and counts how often readings are fetched or written."""

    trips = 0

    def exists(self):
        return "value" in self

    def get(self, *_):
        return self["value"]

    def update(self, value):
        self["value"] = value

    def containsKey(self, key):
        self.trips += 1
        return key in self

    def getValue(self, key):
        self.trips += 1
        return self[key]

    def updateValue(self, key, value):
        self.trips += 1
        self[key] = value


def test_a_years_readings_take_few_trips_to_the_state():
    known, readings = Store(), Store()
    at = [day * 86_400_000_000 for day in range(365)]
    for late in (0, 1):
        series = live_cleaned.Series(known, readings)
        for t in at[late::2]:
            assert series.put((t, 1, 0, t, 1.0, 1.0, 1.0, 1))
        series.save()
    series = live_cleaned.Series(known, readings)
    assert [r[0] for r in series.around(at[0], 1, 400)] == at[1:]
    assert readings.trips < 60
