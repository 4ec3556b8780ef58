"""Keep the earliest copy of every reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.schemas import KEY

# Order that picks the kept copy: earliest load, then topic position, then the
# payload, so that copies loaded in one batch are still resolved the same way.
EARLIEST_FIRST = ["ingested_at", "topic_partition", "topic_offset", "temperature_c",
                  "humidity_pct", "wind_speed_kmh", "weather_code"]


def earliest_first() -> list[Column]:
    """NULL sorts first in every column; NaN sorts after all numbers."""
    return [F.col(c).asc_nulls_first() for c in EARLIEST_FIRST]


def keep_earliest(raw: DataFrame, keys: Sequence[str | Column] = KEY,
                  order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first row under ``order``.

    NULL key values form groups of their own.  ``row_number() == 1`` lets
    Spark plan a group limit, so each task keeps one row per key before the
    rows are combined.  Ties under the full order are identical in every
    ordered column, so the choice among them cannot change the result.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or earliest_first()))
    return (raw.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1)
            .drop("_copy"))
