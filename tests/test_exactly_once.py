"""Crashes while loading a topic neither lose messages nor load them twice. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from obsflow.schemas import OFFSETS, TOPIC
from obsflow.sources import commits
from obsflow.streaming import exactly_once


@pytest.fixture()
def places(spark, tmp_path):
    """A topic of three files with two partitions; every fifth message is broken."""
    for part in range(3):
        rows = []
        for offset in range(part * 10, part * 10 + 10):
            for partition in (0, 1):
                value = json.dumps({"city": "A", "observed_at": f"2026-01-{offset + 1:02}T10:00", "temperature_c": 1.5, "humidity_pct": 60,
                                    "wind_speed_kmh": 2.0, "weather_code": 3})
                rows.append(("weather-readings", partition, offset, None, value[:9] if offset % 5 == 0 else value, dt.datetime(2026, 2, 1)))
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    start = spark.createDataFrame([("weather-consumer-group", "weather-readings", 0, 4, dt.datetime(2026, 1, 1))], OFFSETS)
    return str(tmp_path / "topic"), str(tmp_path / "raw"), str(tmp_path), start


def wanted():
    return {(p, o) for p in (0, 1) for o in range(30) if p or o >= 4}


def check(spark, table):
    rows = [(r["topic_partition"], r["topic_offset"]) for r in commits.read_rows(spark, table).collect()]
    rejects = [(r["partition"], r["offset"]) for r in commits.read_rejects(spark, table).collect()]
    assert len(rows) == len(set(rows)) and len(rejects) == len(set(rejects))
    assert set(rows) == {w for w in wanted() if w[1] % 5} and set(rejects) == {w for w in wanted() if not w[1] % 5}
    assert {r["partition"]: r["committed_offset"] for r in commits.read_positions(spark, table).collect()} == {0: 30, 1: 30}


@pytest.mark.parametrize("again", ["the same checkpoint", "a new checkpoint"])
@pytest.mark.parametrize("stopped", ["before the commit", "in the second batch", "between rejects and rows"])
def test_a_crash_leaves_no_copies(spark, places, monkeypatch, stopped, again):
    topic, table, base, start = places
    load = lambda checkpoint: exactly_once.load(spark, topic, table, f"{base}/{checkpoint}", start, max_per_trigger=1)

    def crash(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as broken:
        if stopped == "before the commit":
            broken.setattr(commits, "commit", crash)
        elif stopped == "in the second batch":
            real = exactly_once.checked
            calls = iter([real, crash])
            broken.setattr(exactly_once, "checked", lambda batch: next(calls)(batch))
        else:
            broken.setattr(exactly_once, "raw_rows", crash)
        with pytest.raises(Exception, match="power cut"):
            load("first")
    assert commits.read_rows(spark, table).count() == commits.read_rejects(spark, table).count() == 0
    load("first" if "same" in again else "second")
    check(spark, table)
    assert load("third") in (0, 3)
    check(spark, table)


def test_a_crash_after_the_commit_adds_nothing(spark, places):
    topic, table, base, start = places
    exactly_once.load(spark, topic, table, f"{base}/first", start)
    # The batch is staged and committed, but its query is asked to publish again.
    assert exactly_once.publish(spark, table, f"{base}/first", "weather-consumer-group", "weather-readings") == 0
    check(spark, table)
