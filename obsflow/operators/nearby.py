"""The nearest places of each place on the globe, found through a grid.

Places are points in space, so neither the poles nor the 180th meridian need
special care.  Each place is compared only with those in its own cell and the
cells around it.  If its neighbours lie closer than a cell is wide, no others
can; the places that still lack some are looked at again with larger cells.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import shared_dir

EARTH_KM = 6371.0
AXES = ["x", "y", "z"]


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two structs of ``latitude`` and ``longitude`` in degrees."""
    lat = [F.radians(f"{p}.latitude") for p in (a, b)]
    lon = [F.radians(f"{p}.longitude") for p in (a, b)]
    half = F.pow(F.sin((lat[0] - lat[1]) / 2), 2) + F.cos(lat[0]) * F.cos(lat[1]) * F.pow(F.sin((lon[0] - lon[1]) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def registered_places(locations: DataFrame) -> DataFrame:
    """(city, at): one point per city, that of its lowest location id with possible coordinates."""
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return (locations.where(possible & F.col("city").isNotNull())
            .groupBy("city").agg(F.min_by(F.struct("latitude", "longitude"), "location_id").alias("at")))


def nearest_places(places: DataFrame, neighbours: int = 3) -> DataFrame:
    """(city, neighbour_rank, neighbour_city, distance_km) of the nearest other places, ties by city.

    ``places`` has one row per ``city`` with its point ``at``.  Of places at
    the very same point only the first few can be a neighbour of anything, so
    only those are offered, however many share it.
    """
    shared_dir(places.sparkSession)
    lat, lon = F.radians("at.latitude"), F.radians("at.longitude")
    points = (places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})).checkpoint()
    same_point = Window.partitionBy("at").orderBy("city")
    offered = points.withColumn("_copy", F.row_number().over(same_point)).where(F.col("_copy") <= neighbours + 1).drop("_copy")
    best = Window.partitionBy("city").orderBy("distance_km", "neighbour_city")
    cell = lambda size, step=(0, 0, 0): [(F.floor(F.col(axis) / size) + n).alias(f"_{axis}") for axis, n in zip(AXES, step)]

    # Cells start well below the usual spacing, so that crowded regions are done before cells grow.
    size = math.sqrt(4 * neighbours / max(points.count(), 1)) / 4
    waiting, found = points, []
    while True:
        everything = size >= 2
        around = F.explode(F.array(*[F.struct(*cell(size, step)) for step in product((-1, 0, 1), repeat=3)])).alias("_cell")
        asking = waiting.select("city", "at", around).select("city", "at", "_cell.*")
        near = (asking.join(offered.select(F.col("city").alias("neighbour_city"), F.col("at").alias("there"), *cell(size)), [f"_{a}" for a in AXES])
                .where(F.col("city") != F.col("neighbour_city")).withColumn("distance_km", distance_km("at", "there"))
                .withColumn("neighbour_rank", F.row_number().over(best)).where(F.col("neighbour_rank") <= neighbours)
                .groupBy("city").agg(F.collect_list(F.struct("neighbour_rank", "neighbour_city", "distance_km")).alias("near"),
                                     F.max("distance_km").alias("reach")))
        if not everything:
            # A point outside the searched cells is more than one cell away.
            near = near.where((F.size("near") == neighbours) & (F.col("reach") < 2 * EARTH_KM * math.asin(size / 2)))
        near = near.checkpoint()
        found.append(near)
        if everything:
            break
        waiting = waiting.join(near, "city", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        size *= 4
    return reduce(DataFrame.unionByName, found).select("city", F.inline("near"))
