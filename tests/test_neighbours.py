"""Neighbouring places and their readings against comparing all pairs."""

from __future__ import annotations

import bisect
import math
import random

import pytest

from obsflow import catalog, workflows
from obsflow.operators import nearby

from .conftest import folder


def all_pairs(places, k):
    """By haversine over every two places."""
    def km(a, b):
        (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    return {city: sorted((km(at, other), name) for name, other in places.items() if name != city)[:k] for city, at in places.items()}


def check(rows, places, k):
    got: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["city"], r["neighbour_rank"])):
        got.setdefault(r["city"], []).append((r["distance_km"], r["neighbour_city"]))
        assert r["neighbour_rank"] == len(got[r["city"]])
    wanted = {c: n for c, n in all_pairs(places, k).items() if n}
    assert got.keys() == wanted.keys()
    for city, near in wanted.items():
        assert [n for _, n in got[city]] == [n for _, n in near]
        assert [d for d, _ in got[city]] == pytest.approx([d for d, _ in near], rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1", "odd"])
def test_stored_places(spark, name):
    rows = spark.read.parquet(folder(name) + "/locations.parquet").collect()
    places = {}
    for r in sorted(rows, key=lambda r: -r["location_id"]):
        if abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            places[r["city"]] = (r["latitude"], r["longitude"])
    check(catalog.nearest_places(spark, folder(name)).collect(), places, 3)


def test_odd_places(spark):
    # Made-up places: a crowd, many at one point, both poles, both sides of the 180th meridian, and lonely ones.
    rng = random.Random(2)
    places = {f"crowd {i}": (50 + rng.random() / 100, 8 + rng.random() / 100) for i in range(200)}
    places |= {f"same {i:02}": (10.0, 20.0) for i in range(30)}
    places |= {"north a": (89.9, 0.0), "north b": (89.9, 170.0), "south": (-90.0, 0.0), "east": (1.0, 179.9), "west": (1.0, -179.9), "alone": (-45.0, -120.0)}
    rows = [(i, c, *at) for i, (c, at) in enumerate(places.items())]
    rows += [(900, "east", 5.0, 5.0), (901, "nowhere", 91.0, 0.0), (902, "nowhere", 0.0, float("nan")), (903, "void", None, 1.0)]
    frame = spark.createDataFrame(rows, "location_id long, city string, latitude double, longitude double")
    check(nearby.nearest_places(nearby.registered_places(frame), 4).collect(), places, 4)
    few = nearby.registered_places(frame.where("city in ('alone', 'south')"))
    check(nearby.nearest_places(few, 3).collect(), {c: places[c] for c in ("alone", "south")}, 3)
    assert nearby.nearest_places(few.where("false"), 3).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_readings_of_the_nearest_place(spark, name):
    series: dict[str, list] = {}
    cleaned = [r for r in catalog.clean_observations(spark, folder(name)).collect() if r["city"] is not None and r["observed_at"] is not None]
    for r in cleaned:
        series.setdefault(r["city"], []).append((r["observed_at"], r["temperature_c"]))
    for rows in series.values():
        rows.sort(key=lambda x: x[0])
    nearest = {r["city"]: r["neighbour_city"] for r in catalog.nearest_places(spark, folder(name), 1).collect()}
    wanted = {}
    for r in cleaned:
        other = series.get(nearest.get(r["city"]), [])
        i = bisect.bisect_right(other, r["observed_at"], key=lambda x: x[0])
        wanted[r["city"], r["observed_at"]] = (r["temperature_c"], nearest.get(r["city"]), *(other[i - 1] if i else (None, None)))
    got = workflows.neighbour_readings(spark, folder(name)).collect()
    assert len(got) == len(cleaned)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == wanted
