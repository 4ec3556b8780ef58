"""Forecasts of the temperature a day ahead, whatever the spacing of the readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.series import DAY_SECONDS, segment_of
from obsflow.plans import features as feat
from obsflow.plans import forecasting as fc
from obsflow.schemas import FEATURES, LABEL

AHEAD, WITHIN = dt.timedelta(hours=24), dt.timedelta(hours=1)


def with_day_ahead(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with the struct ``ahead``: time and temperature of the city's first reading 24 to under 25 hours later.

    Readings meet by city and day.  Those of a day's first hour also go to the
    day before, so no longer stretch of a city is sorted in one task.  ``ahead``
    is NULL where that hour has no reading; rows without city or time drop out.
    """
    keyed = cleaned.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull())
    at, segment = F.col("observed_at"), lambda when: segment_of(when, DAY_SECONDS)
    offers = keyed.select("city", at.alias("_at"), F.struct("observed_at", "temperature_c").alias("_offer"),
                          F.explode(F.array_distinct(F.array(segment(at), segment(at - F.lit(WITHIN))))).alias("_seg"))
    asks = keyed.select("city", (at + F.lit(AHEAD)).alias("_at"), segment(at + F.lit(AHEAD)).alias("_seg"), F.struct("*").alias("_row"))
    # From the latest to the earliest; at the same time the offered reading comes first.
    later = Window.partitionBy("city", "_seg").orderBy(F.col("_at").desc(), F.col("_row").isNotNull())
    found = (asks.unionByName(offers, allowMissingColumns=True)
             .withColumn("_next", F.last("_offer", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("_row").isNotNull()))
    return found.select("_row.*", F.when(F.col("_next.observed_at") < F.col("_at") + F.lit(WITHIN), F.col("_next")).alias("ahead"))


def forecast_day_ahead(cleaned: DataFrame, path: str, params: fc.ForestParams = fc.ForestParams()) -> DataFrame:
    """Forest and persistence forecasts for the latest fifth of the readings that have a temperature a day later.

    The forest learns from the earlier rows whose target was known before the
    first forecast is made.  It is saved to ``forest`` under ``path``, beside the
    rows with their targets, which are found once.
    """
    rows = (feat.add_hour_features(with_day_ahead(cleaned))
            .withColumn(LABEL, F.col("ahead.temperature_c")).withColumn("target_observed_at", F.col("ahead.observed_at"))
            .where(F.col(LABEL).isNotNull() & feat.complete_flag())
            .select("city", "observed_at", "target_observed_at", *FEATURES, LABEL))
    rows.write.parquet(f"{path}/rows")
    parts = feat.split_stored(cleaned.sparkSession.read.parquet(f"{path}/rows"), "time")
    test = parts.where("split = 'test'")
    start = test.agg(F.min("observed_at").cast("string")).first()[0]
    model = fc.fit_forest(parts.where((F.col("split") == "train") & (F.col("target_observed_at") < F.lit(start).cast("timestamp_ntz"))), params)
    fc.save_model(model, f"{path}/forest")
    return fc.predict(model, test).select("city", "observed_at", "target_observed_at", F.col(LABEL).alias("target_temp_c"),
                                          F.col("temperature_c").alias("baseline_pred"), "model_pred")
