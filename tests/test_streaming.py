"""Topic drains: restartable, resumable, quarantining, and equal to batch decoding."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from obsflow.operators import messages as msg
from obsflow.schemas import RAW, TOPIC
from obsflow.sources import positions
from obsflow.streaming import drain
from obsflow.sources.topic import read_topic_stream


def message(city, when, temp, code=3):
    return json.dumps({"city": city, "observed_at": when, "temperature_c": temp,
                       "humidity_pct": 70, "wind_speed_kmh": 3.2, "weather_code": code})


def write_topic(spark, folder, rows):
    df = spark.createDataFrame(
        [("weather-readings", p, o, None, v, dt.datetime(2026, 8, 1, 12, 0) + dt.timedelta(minutes=o))
         for p, o, v in rows], TOPIC)
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="obsflow-stream-")


# Topic records invented for the test: (partition, offset, value).
FIRST = [(0, 0, message("A", "2026-08-01T10:00", 20.0)),
         (0, 1, "{oops"),
         (1, 0, message("B", "2026-08-01T10:00", 11.0)),
         (1, 1, message("A", "2026-07-30T10:00", 18.0))]
SECOND = [(0, 2, message("A", "2026-08-01T11:00", 21.0)),
          (1, 2, '{"city": "Taipei", "temperature_c": 30.5}')]


def raw_rows(spark, path):
    if not os.path.exists(path):
        return []
    return spark.read.schema(RAW).parquet(path).collect()


def test_drain_twice_and_append(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, FIRST)
    args = (spark, topic, f"{work}/raw", f"{work}/ckpt", f"{work}/rejects", f"{work}/offsets")
    drain.drain_topic(*args)
    first = raw_rows(spark, f"{work}/raw")
    assert sorted((r["topic_partition"], r["topic_offset"]) for r in first) == [(0, 0), (1, 0), (1, 1)]
    drain.drain_topic(*args)
    assert len(raw_rows(spark, f"{work}/raw")) == 3
    write_topic(spark, topic, SECOND)
    drain.drain_topic(*args)
    rows = raw_rows(spark, f"{work}/raw")
    assert len(rows) == 4
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert sorted((r["partition"], r["offset"], r["reason"]) for r in rejects) == [
        (0, 1, "invalid_json"), (1, 2, "missing_keys")]
    # Every message is either loaded or rejected, never both.
    loaded = {(r["topic_partition"], r["topic_offset"]) for r in rows}
    assert loaded.isdisjoint({(r["partition"], r["offset"]) for r in rejects})
    assert all(r["ingested_at"] > dt.datetime(2026, 8, 2) for r in rows)


def test_fail_mode_commits_nothing(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, FIRST)
    with pytest.raises(Exception, match="holds invalid messages"):
        drain.drain_topic(spark, topic, f"{work}/raw", f"{work}/ckpt", on_error="fail")
    assert raw_rows(spark, f"{work}/raw") == []


def test_resume_from_committed(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, FIRST + SECOND)
    offsets = spark.createDataFrame(
        [("g", "weather-readings", 0, 2, dt.datetime(2026, 8, 1))],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    drain.drain_topic(spark, topic, f"{work}/raw", f"{work}/ckpt", f"{work}/rejects",
                      start_from=offsets, group_id="g")
    got = sorted((r["topic_partition"], r["topic_offset"]) for r in raw_rows(spark, f"{work}/raw"))
    assert got == [(0, 2), (1, 0), (1, 1)]


def test_stream_equals_batch_decoding(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, FIRST + SECOND)
    drain.drain_topic(spark, topic, f"{work}/raw", f"{work}/ckpt")
    streamed = sorted((r["topic_partition"], r["topic_offset"], r["city"], r["observed_at"],
                       r["temperature_c"]) for r in raw_rows(spark, f"{work}/raw"))
    batch = msg.decoded(spark.read.schema(TOPIC).parquet(topic))
    want = sorted((r["partition"], r["offset"], r["city"], r["observed_at"], r["temperature_c"])
                  for r in batch.collect())
    assert streamed == want


def test_committed_positions_start_the_next_run(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, FIRST)
    run = drain.drain_topic(spark, topic, f"{work}/raw", f"{work}/ckpt", offsets_path=f"{work}/positions", group_id="g")
    assert (run.loaded, run.rejected, run.next_offsets) == (3, 1, {0: 2, 1: 2})
    write_topic(spark, topic, SECOND)
    for expected in ({0: 3, 1: 3}, {}):
        # Each run has a checkpoint of its own, so only the positions tell it where to start.
        again = drain.drain_topic(spark, topic, f"{work}/raw", f"{work}/ckpt{len(expected)}", group_id="g",
                                  start_from=positions.read(spark, f"{work}/positions"), offsets_path=f"{work}/positions")
        assert again.next_offsets == expected
    assert len(raw_rows(spark, f"{work}/raw")) == 4
    committed = positions.read(spark, f"{work}/positions")
    assert {r["partition"]: r["committed_offset"] for r in positions.current(committed).collect()} == {0: 3, 1: 3}
    assert json.loads(positions.starting_offsets(committed, "g", "weather-readings", 3)) == {
        "weather-readings": {"0": 3, "1": 3, "2": -2}}


def test_only_what_the_tables_need_is_kept_of_a_message(spark):
    # Made-up messages: a good one and one whose code is no 32-bit number.
    good, bad = message("A", "2026-08-01T10:00", 20.0), message("A", "2026-08-01T11:00", 20.0, 10**15)
    topic = spark.createDataFrame([("weather-readings", 0, i, None, v, dt.datetime(2026, 8, 1)) for i, v in enumerate([good, bad])], TOPIC)
    found = drain.outcomes(msg.checked(topic)).orderBy("offset")
    assert found.columns == ["partition", "offset", "reason", "value", *msg.DECODED]
    first, second = found.collect()
    assert first["reason"] is None and first["value"] is None and first["temperature_c"] == 20.0
    assert second["reason"] is not None and second["value"] == bad and second["weather_code"] is None


def test_messages_of_one_file_are_spread_over_tasks(spark, tmp_path):
    # Made-up messages without a place, as published to a stored topic.
    values = F.concat(F.lit('{"city": "Made-up City", "observed_at": "2025-01-01T00:00", "temperature_c": '), F.col("id").cast("string"),
                      F.lit(', "humidity_pct": 1, "wind_speed_kmh": 1, "weather_code": 1}'))
    spark.range(0, 400, 1, 1).select(values.alias("value")).write.parquet(str(tmp_path / "topic"))
    # Tasks as small as these would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        drain.drain_topic(spark, str(tmp_path / "topic"), str(tmp_path / "raw"), str(tmp_path / "checkpoint"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(str(tmp_path / "raw")).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and sum(f["count"] for f in files) == 400 and max(f["count"] for f in files) < 200
