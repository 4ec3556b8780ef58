"""The raw and the cleaned layer: one folder each, with one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import RAW
from obsflow.session import make_folder
from obsflow.sources import cleaned, tables


@dataclass(frozen=True)
class Layers:
    raw: str
    cleaned: str


def create(spark: SparkSession, base: str) -> Layers:
    """Create both layers and the raw table where absent; what exists stays as it is.

    The cleaned table comes with its first write.
    """
    places = Layers(f"{base}/raw/weather_observations", f"{base}/cleaned/weather_observations_cleaned")
    for layer in ("raw", "cleaned"):
        make_folder(spark, f"{base}/{layer}")
    tables.create_raw_table(spark, places.raw)
    return places


def describe(spark: SparkSession, base: str) -> DataFrame:
    """One row per filled table: its layer, name, columns in order and row count."""
    places = create(spark, base)
    found = [("raw", places.raw, tables.read_table_at(spark, places.raw, RAW)),
             ("cleaned", places.cleaned, cleaned.read(spark, places.cleaned))]
    counts = [rows.agg(F.lit(layer).alias("layer"), F.lit(path.rsplit("/", 1)[1]).alias("table_name"),
                       F.array(*map(F.lit, rows.columns)).alias("column_names"),
                       F.count(F.lit(1)).alias("row_count")) for layer, path, rows in found]
    return counts[0].unionByName(counts[1])
