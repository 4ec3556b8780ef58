"""Exponentially smoothed forecasts, a stronger baseline than persistence.

A city's level follows its temperatures: each moves it by a share ``w`` of the
difference.  Over any stretch of readings this is a linear map of the level
before it, so days are folded apart, their maps are chained per city, and each
day is then gone through once more from its true starting level.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.series import DAY_SECONDS, segment_of
from obsflow.plans import features as feat
from obsflow.schemas import LABEL

PERCENTS = list(range(10, 101, 10))


def _moved(level: Column, temperature: Column) -> Column:
    """The levels, one for each weight, after a temperature; a NULL leaves them."""
    weights = F.array(*[F.lit(p / 100) for p in PERCENTS])
    return F.when(temperature.isNull(), level).otherwise(F.zip_with(level, weights, lambda x, w: w * temperature + (1 - w) * x))


def _starting_levels(days: pd.DataFrame) -> pd.DataFrame:
    """The levels at the start of each of a city's days; they begin at its first temperature."""
    days = days.sort_values("_seg")
    known = days["first"].dropna()
    level = [known.iloc[0] if len(known) else None] * len(PERCENTS)
    starts = []
    for readings, gained in zip(days["readings"], days["gained"]):
        starts.append(level)
        if readings:
            level = [(1 - p / 100) ** readings * x + g for p, x, g in zip(PERCENTS, level, gained)]
    return pd.DataFrame({"city": days["city"], "_seg": days["_seg"], "level": starts})


def scored_weights(cleaned: DataFrame, segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """(weight_pct, train_mae, test_mae, chosen) for each weight, 100 percent being persistence.

    The level runs through all keyed rows of the cleaned table.  Scored are the
    complete labelled rows, of which the earlier four fifths train, that is
    choose the weight with the least error; ties go to the greatest weight.
    """
    rows = feat.add_hour_features(feat.with_targets(cleaned))
    early = feat.in_training_part(rows.where(F.col(LABEL).isNotNull()), "time")

    reading = F.struct("observed_at", F.col("temperature_c").alias("t"), F.when(feat.complete_flag(), F.col(LABEL)).alias("target"), early.alias("early"))
    days = (rows.withColumn("_seg", segment_of(F.col("observed_at"), segment_seconds))
            .groupBy("city", "_seg").agg(F.array_sort(F.collect_list(reading)).alias("rows")))
    zeros = F.array_repeat(F.lit(0.0), len(PERCENTS))
    known = F.filter("rows", lambda r: r["t"].isNotNull())
    maps = days.select("city", "_seg", F.try_element_at(known, F.lit(1))["t"].alias("first"), F.size(known).alias("readings"),
                       F.aggregate("rows", zeros, lambda level, r: _moved(level, r["t"])).alias("gained"))
    starts = maps.groupBy("city").applyInPandas(_starting_levels, "city string, _seg long, level array<double>")

    def step(state: Column, r: Column) -> Column:
        level = _moved(state["level"], r["t"])
        add = lambda errors, counts: F.when(counts, F.zip_with(errors, level, lambda e, x: e + F.abs(r["target"] - x))).otherwise(errors)
        scored = r["target"].isNotNull()
        return F.struct(level.alias("level"), add(state["train"], scored & r["early"]).alias("train"), add(state["test"], scored & ~r["early"]).alias("test"))

    count = lambda early_: F.size(F.filter("rows", lambda r: r["target"].isNotNull() & (r["early"] == early_)))
    errors = (days.join(starts, ["city", "_seg"])
              .select(F.aggregate("rows", F.struct(F.col("level"), zeros.alias("train"), zeros.alias("test")), step).alias("sums"),
                      count(True).alias("trained"), count(False).alias("tested"))
              .select("trained", "tested", F.posexplode(F.arrays_zip("sums.train", "sums.test")).alias("place", "sums"))
              .groupBy("place").agg(F.try_divide(F.sum("sums.train"), F.sum("trained")).alias("train_mae"),
                                    F.try_divide(F.sum("sums.test"), F.sum("tested")).alias("test_mae")).collect())
    found = {PERCENTS[r["place"]]: (r["train_mae"], r["test_mae"]) for r in errors}
    known_ = [(mae, -p) for p, (mae, _) in found.items() if mae is not None]
    best = -min(known_)[1] if known_ else None
    return cleaned.sparkSession.createDataFrame([(p, *found.get(p, (None, None)), p == best) for p in PERCENTS],
                                                "weight_pct int, train_mae double, test_mae double, chosen boolean")
