"""Cleaned readings to labelled model features and the 80/20 splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timefeatures import hour_cos, hour_sin
from obsflow.operators.positions import row_at, split_by_position
from obsflow.operators.series import with_neighbours
from obsflow.plans.cleaning import cleaned_frame, with_next_reading
from obsflow.schemas import FEATURES, LABEL, NEXT_TIME

FEATURE_TABLE = ["city", "observed_at", "temperature_c", "humidity_pct", "wind_speed_kmh",
                 "temp_rolling_avg_c", "hour_sin", "hour_cos", LABEL]


def with_targets(readings: DataFrame) -> DataFrame:
    """Cleaned rows with a key, each with the next reading's temperature (maybe NULL) and time.

    ``readings`` is the raw table, cleaned in the same pass, or the stored
    cleaned table, which may have both columns already.
    """
    keyed = F.col("city").isNotNull() & F.col("observed_at").isNotNull()
    if LABEL in readings.columns:
        return readings.where(keyed)
    if "temp_rolling_avg_c" in readings.columns:
        c = with_neighbours(readings, ["city"], "observed_at", ["temperature_c", "observed_at"], lags=0, leads=1)
    else:
        c = cleaned_frame(readings, keep_context=True)
    return with_next_reading(c.where(keyed))


def add_hour_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("hour_sin", hour_sin(F.col("observed_at")))
            .withColumn("hour_cos", hour_cos(F.col("observed_at"))))


def engineer(readings: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Labelled features of raw or cleaned readings: rows whose next reading has a temperature.

    The target is the next row however far away; a NULL next temperature is
    not skipped, so the row drops out.  Rows with NULL features stay.
    ``also`` names further columns of ``with_targets`` to keep.
    """
    t = with_targets(readings).where(F.col(LABEL).isNotNull())
    return add_hour_features(t).select(*FEATURE_TABLE, *also)


def complete_flag():
    """True when none of the six model features is NULL."""
    cond = None
    for c in FEATURES:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return cond


SERIES_ORDER = ["city", "observed_at"]
TIME_ORDER = ["observed_at", "city"]


def split(features: DataFrame, order: str = "series", fraction: float = 0.8,
          columns: Sequence[str] | None = None) -> DataFrame:
    """Label feature rows 'train' / 'test' by position and flag complete rows.

    Only ``columns``, by default all, are sorted and returned beside the two.

    ``order="series"`` sorts by city, then time - what a positional cut of a
    city-sorted frame does, holding out the last cities.  ``order="time"``
    sorts by time, then city, so every test row is at or after every train
    row: the fair chronological test for many cities.
    """
    by = SERIES_ORDER if order == "series" else TIME_ORDER
    flagged = features.withColumn("complete", complete_flag()).select(*(columns or features.columns), "complete")
    return split_by_position(flagged, [F.col(c).asc() for c in by], fraction)


def in_training_part(stored: DataFrame, order: str = "series", fraction: float = 0.8) -> Column:
    """Whether a row comes no later than the last training row of ``split``, whose rows are those of ``stored``.

    Only the keys are sorted, to find that one row.  This suits rows that are
    read from storage, since they can be read again instead of being kept.
    """
    by = SERIES_ORDER if order == "series" else TIME_ORDER
    last = row_at(stored.select(*by), [F.col(c).asc() for c in by], fraction)
    if last is None:
        return F.lit(False)
    types = dict(stored.select(*by).dtypes)
    return F.struct(*by) <= F.struct(*[F.lit(str(last[c])).cast(types[c]).alias(c) for c in by])


def split_stored(stored: DataFrame, order: str = "series", fraction: float = 0.8) -> DataFrame:
    """As ``split``, for rows with unique keys that are read from storage."""
    early = in_training_part(stored, order, fraction)
    return stored.withColumn("complete", complete_flag()).withColumn("split", F.when(early, "train").otherwise("test"))
