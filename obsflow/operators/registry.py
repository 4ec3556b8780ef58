"""Reports that compare readings with the location registry.

Raw rows are first reduced to one row per distinct city value (a map-side
combined aggregation), so joins with the registry touch only small tables.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.session import ship_package


def registry_duplicates(locations: DataFrame) -> DataFrame:
    return (locations.groupBy("city")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.sort_array(F.collect_list("location_id")).alias("location_ids"),
                 (F.max("latitude") - F.min("latitude")).alias("lat_spread"),
                 (F.max("longitude") - F.min("longitude")).alias("lon_spread"))
            .where(F.col("registrations") >= 2))


def _per_city(raw: DataFrame) -> DataFrame:
    return raw.groupBy("city").agg(F.count(F.lit(1)).alias("raw_rows"),
                                   F.min("observed_at").alias("first_observed_at"),
                                   F.max("observed_at").alias("last_observed_at"))


def location_activity(locations: DataFrame, raw: DataFrame) -> DataFrame:
    per_city = _per_city(raw.where(F.col("city").isNotNull()))
    return (locations.select("location_id", "city", "active")
            .join(per_city, "city", "left")
            .select("location_id", "city", "active",
                    F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
                    "last_observed_at"))


def unknown_city_readings(raw: DataFrame, locations: DataFrame) -> DataFrame:
    registered = locations.select("city").distinct()
    return _per_city(raw).join(registered, "city", "left_anti")


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFC form, outer white space stripped, each character in its default lower case."""
    return names.map(lambda s: None if s is None else
                     "".join(c.lower() for c in unicodedata.normalize("NFC", s).strip()))


def city_name_variants(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Raw city values that miss the registry only by spacing, case or Unicode form.

    The normalisation runs on distinct names only - one row per city value
    of raw and per registered name - never per raw row.
    """
    ship_package(raw.sparkSession)
    registered = locations.select(F.col("city").alias("registered_city")).distinct()
    raw_cities = (raw.where(F.col("city").isNotNull()).groupBy("city")
                  .agg(F.count(F.lit(1)).alias("raw_rows"))
                  .join(registered, F.col("city") == F.col("registered_city"), "left_anti"))
    reg_norm = registered.withColumn("_norm", normalise_name("registered_city"))
    return (raw_cities.withColumn("_norm", normalise_name("city"))
            .join(reg_norm, "_norm")
            .select(F.col("city").alias("raw_city"), "registered_city", "raw_rows"))


def with_registered_names(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Raw rows with misspelt cities replaced by the registered city they can only mean.

    A city that would match several registered ones stays as it is.
    """
    repairs = (city_name_variants(raw, locations).groupBy("raw_city")
               .agg(F.min("registered_city").alias("_repaired"), F.count(F.lit(1)).alias("_matches"))
               .where("_matches = 1").select(F.col("raw_city").alias("city"), "_repaired"))
    return (raw.join(repairs, "city", "left")
            .withColumn("city", F.coalesce("_repaired", "city")).select(*raw.columns))
