"""Previews, schema reports, service requests and topic reports, compared with plain Python over the stored rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from obsflow import catalog, workflows
from obsflow.schemas import FOLLOWER_GROUP, READINGS_TOPIC
from obsflow.sources import service, tables

from .conftest import assert_same_rows, folder, normalise

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])


def messages(spark, data_dir):
    """Valid messages as dictionaries, with the wall clock (UTC) of their publication."""
    published = {(r["partition"], r["offset"]): r["published_at"] for r in
                 tables.read_table(spark, data_dir, "topic_messages").selectExpr("partition", "offset", "cast(published_at as timestamp_ntz) published_at").collect()}
    return [r.asDict() | {"published_at": published[r["partition"], r["offset"]]} for r in catalog.decode_messages(spark, data_dir).collect()]


@FOLDERS
def test_preview_shows_stored_rows(spark, folder_name):
    stored = Counter(map(tuple, tables.read_raw(spark, folder(folder_name)).collect()))
    shown = Counter(map(tuple, catalog.preview_any(spark, folder(folder_name)).collect()))
    assert shown.total() == 5 and shown <= stored


def test_description_is_that_of_the_files(spark):
    names = {"string": "STRING", "double": "DOUBLE", "int32": "INT", "int64": "BIGINT", "bool": "BOOLEAN",
             "timestamp[us]": "TIMESTAMP_NTZ", "timestamp[us, tz=UTC]": "TIMESTAMP"}
    got = defaultdict(list)
    for r in catalog.describe_table(spark, folder("sf0.001")).orderBy("table_name", "ordinal").collect():
        got[r["table_name"]].append((r["ordinal"], r["column_name"], r["data_type"]))
    assert len(got) == 5
    for name, columns in got.items():
        schema = pq.read_schema(f"{folder('sf0.001')}/{name}.parquet")
        assert columns == [(i, f.name, names[str(f.type)]) for i, f in enumerate(schema, 1)]


def test_each_place_is_asked_once(spark):
    """The service and its answers are made up for the test; one place gets an error and one no answer."""
    def answer(url, timeout):
        assert timeout == 10.0 and "current=temperature_2m" in url
        if "latitude=3.5" in url:
            raise TimeoutError("no answer")
        return (500, "busy") if "latitude=2.5" in url else (200, url)

    places = spark.createDataFrame([(i, f"c{i}", i + 0.5, -10.0) for i in range(1, 8)], "location_id long, city string, latitude double, longitude double")
    got = {r["location_id"]: r for r in service.fetch_current(places, answer, partitions=3).collect()}
    assert {i: (r["city"], r["status_code"]) for i, r in got.items()} == {
        i: (f"c{i}", {2: 500, 3: None}.get(i, 200)) for i in range(1, 8)}
    assert got[3]["error"] == "TimeoutError: no answer" and got[3]["body"] is None and got[2]["body"] == "busy"
    assert "latitude=7.5&longitude=-10.0" in got[7]["body"] and got[7]["error"] is None


@FOLDERS
def test_follower_reads_from_its_own_position(spark, folder_name):
    data_dir = folder(folder_name)
    start = {r["partition"]: r["committed_offset"] for r in tables.read_table(spark, data_dir, "consumer_offsets").collect()
             if r["group_id"] == FOLLOWER_GROUP and r["topic"] == READINGS_TOPIC}
    decoded = catalog.decode_messages(spark, data_dir)
    want = [tuple(r) for r in decoded.collect() if r["offset"] >= (start.get(r["partition"]) or 0)]
    got = workflows.stream_follow(spark, data_dir)
    assert got.columns == decoded.columns
    assert_same_rows(normalise(map(tuple, got.collect())), normalise(want))


@FOLDERS
def test_lags_and_hourly_counts(spark, folder_name):
    data_dir = folder(folder_name)
    lags, hours = defaultdict(list), defaultdict(list)
    for m in messages(spark, data_dir):
        if m["city"] is not None and m["observed_at"] is not None:
            lags[m["city"]].append((m["published_at"] - m["observed_at"]) // dt.timedelta(seconds=1))
            hours[m["city"], m["observed_at"].replace(minute=0, second=0, microsecond=0)].append(m["temperature_c"])
    want = [(c, len(x), min(x), max(x), sum(x) / len(x), sum(s > 3600 for s in x)) for c, x in lags.items()]
    assert_same_rows(normalise(map(tuple, catalog.message_lag_stats(spark, data_dir).collect())), normalise(want))
    known = {k: [t for t in x if t is not None] for k, x in hours.items()}
    want = [(*k, len(x), sum(known[k]) / len(known[k]) if known[k] else None) for k, x in hours.items()]
    got = workflows.stream_hourly_counts(spark, data_dir).select("city", "hour_start", "messages", "avg_temp_c")
    assert_same_rows(normalise(map(tuple, got.collect())), normalise(want))


@FOLDERS
def test_city_variants(spark, folder_name):
    data_dir = folder(folder_name)
    norm = lambda x: "".join(c.lower() for c in unicodedata.normalize("NFC", x).strip())
    registered = {r["city"] for r in tables.read_table(spark, data_dir, "locations").collect()} - {None}
    raw = Counter(r["city"] for r in tables.read_raw(spark, data_dir).select("city").collect())
    want = [(x, y, n) for x, n in raw.items() if x is not None and x not in registered for y in registered if norm(x) == norm(y)]
    assert_same_rows(normalise(map(tuple, catalog.city_name_variants(spark, data_dir).collect())), normalise(want))
