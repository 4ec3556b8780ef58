"""Day-ahead targets against a search in each city's sorted times."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest

from obsflow import catalog, workflows
from obsflow.plans import day_ahead

from .conftest import folder

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_targets_equal_a_search_in_sorted_times(spark, name):
    cleaned = catalog.clean_observations(spark, folder(name))
    series = {}
    for r in cleaned.where("city is not null and observed_at is not null").collect():
        series.setdefault(r["city"], {})[r["observed_at"]] = r["temperature_c"]
    rows = day_ahead.with_day_ahead(cleaned).collect()
    assert len(rows) == sum(map(len, series.values()))
    times = {city: sorted(own) for city, own in series.items()}
    for city, at, ahead in ((r["city"], r["observed_at"], r["ahead"]) for r in rows):
        place = bisect.bisect_left(times[city], at + DAY)
        later = [t for t in times[city][place:place + 1] if t < at + DAY + HOUR]
        assert (tuple(ahead) if ahead else None) == ((later[0], series[city][later[0]]) if later else None)


def test_target_at_the_ends_of_its_hour(spark):
    start = dt.datetime(2024, 1, 1, 23, 30)
    times = [start, start + DAY + HOUR, start + 2 * DAY + HOUR, start + 3 * DAY + HOUR + dt.timedelta(minutes=59)]
    rows = spark.createDataFrame([("Here", at, float(i)) for i, at in enumerate(times)], "city string, observed_at timestamp_ntz, temperature_c double")
    got = {r["temperature_c"]: r["ahead"] and r["ahead"]["temperature_c"] for r in day_ahead.with_day_ahead(rows).collect()}
    assert got == {0.0: None, 1.0: 2.0, 2.0: 3.0, 3.0: None}


def test_day_ahead_forecasts(spark):
    rows = workflows.day_ahead_forecast(spark, folder("sf0.001")).collect()
    assert len(rows) > 100
    assert all(DAY <= r["target_observed_at"] - r["observed_at"] < DAY + HOUR for r in rows)
    assert all(r["model_pred"] is not None and r["baseline_pred"] is not None for r in rows)
