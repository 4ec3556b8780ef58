"""A small hand-checked series: cleaning, rolling mean, targets and both splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsflow.plans import cleaning, features
from obsflow.schemas import RAW


def t(day: int, hh: int, mm: int = 0) -> dt.datetime:
    return dt.datetime(2026, 8, day, hh, mm)


# (city, observed_at, ingested_at, temperature, code); humidity 70, wind 5.
# Invented readings for the test.
READINGS = [
    ("A", t(1, 22), t(1, 22, 5), 30.0, 0),
    ("A", t(1, 22), t(1, 22, 10), 99.0, 3),
    ("A", t(1, 23), t(1, 23, 5), 29.0, 61),
    ("A", t(2, 0), t(2, 0, 5), 27.5, 4),
    ("A", t(2, 6), t(2, 6, 5), None, None),
    ("A", t(2, 7), t(2, 7, 5), 26.0, 95),
    ("B", t(1, 12), t(1, 12, 5), 10.0, 71),
    ("B", t(1, 13), t(1, 13, 5), 11.5, 45),
    ("B", t(1, 14), t(1, 14, 5), 12.0, 99),
    ("C", t(1, 12, 15), t(1, 12, 20), 18.9, 2),
]

# key -> (description, rolling mean, target)
EXPECTED = {
    ("A", t(1, 22)): ("Clear sky", 30.0, 29.0),
    ("A", t(1, 23)): ("Slight rain", 29.5, 27.5),
    ("A", t(2, 0)): ("Unknown", 28.83, None),
    ("A", t(2, 6)): ("Unknown", 28.25, 26.0),
    ("A", t(2, 7)): ("Thunderstorm", 26.75, None),
    ("B", t(1, 12)): ("Slight snow fall", 10.0, 11.5),
    ("B", t(1, 13)): ("Fog", 10.75, 12.0),
    ("B", t(1, 14)): ("Thunderstorm with heavy hail", 11.17, None),
    ("C", t(1, 12, 15)): ("Partly cloudy", 18.9, None),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(c, o, temp, 70.0, 5.0, code, i, None, None) for c, o, i, temp, code in READINGS]
    return spark.createDataFrame(rows, RAW)


def test_cleaned(raw):
    got = {(r["city"], r["observed_at"]): (r["weather_description"], r["temp_rolling_avg_c"])
           for r in cleaning.cleaned_frame(raw).collect()}
    assert got == {k: v[:2] for k, v in EXPECTED.items()}


def test_targets_and_hours(raw):
    got = {(r["city"], r["observed_at"]): r["target_next_temp"]
           for r in features.with_targets(raw).collect()}
    assert got == {k: v[2] for k, v in EXPECTED.items()}
    f = features.engineer(raw)
    assert f.count() == 5
    hours = {r["observed_at"].hour: (round(r["hour_sin"], 6), round(r["hour_cos"], 6))
             for r in f.collect()}
    assert hours[22] == (-0.5, 0.866025) and hours[6] == (1.0, 0.0) and hours[12] == (0.0, -1.0)


def test_series_split(raw):
    s = features.split(features.engineer(raw), "series")
    test = s.where(F.col("split") == "test").collect()
    assert [(r["city"], r["observed_at"]) for r in test] == [("B", t(1, 13))]
    assert abs(test[0]["target_next_temp"] - test[0]["temperature_c"]) == 0.5


def test_time_split(raw):
    s = features.split(features.engineer(raw), "time")
    test = s.where(F.col("split") == "test").collect()
    assert [(r["city"], r["observed_at"], r["complete"]) for r in test] == [("A", t(2, 6), False)]


def test_repeats_and_order_do_not_matter(raw):
    base = sorted(map(tuple, cleaning.cleaned_frame(raw).collect()), key=str)
    shuffled = raw.unionAll(raw).repartition(3).orderBy(F.rand(5))
    again = sorted(map(tuple, cleaning.cleaned_frame(shuffled).collect()), key=str)
    assert again == base
