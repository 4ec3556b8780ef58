"""The latest earlier row of another series, without sorting a series in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.series import DAY_SECONDS, segment_of


def with_latest_before(asking: DataFrame, offered: DataFrame, key: str, order: str, values: Sequence[str], out: str,
                       segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """``asking`` with the struct ``out``: ``values`` of the ``offered`` row of the same ``key`` that is latest, but not later.

    ``order`` is a timestamp in both, never NULL, and unique per key among the
    offered rows.  Rows of one key meet in segments of time.  A segment also
    learns the last offered row before it, one row per segment, so a long
    series spreads over tasks.  Without an earlier row, or with a NULL key,
    ``out`` is NULL; NULL values of the latest row stay NULL.
    """
    segment = segment_of(F.col(order), segment_seconds)
    offers = offered.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), segment.alias("_seg"), F.col(order).alias("_at"),
                                                          F.struct(*values).alias("_offer"))
    asks = asking.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), segment.alias("_seg"), F.col(order).alias("_at"),
                                                       F.struct("*").alias("_row"))
    # At the same time the offered row comes first.
    so_far = Window.partitionBy("_key", "_seg").orderBy("_at", F.col("_row").isNotNull())
    inside = (asks.unionByName(offers, allowMissingColumns=True)
              .withColumn("_inside", F.last("_offer", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("_row").isNotNull()))
    ends = (offers.groupBy("_key", "_seg").agg(F.max_by("_offer", "_at").alias("_offer"))
            .unionByName(asks.select("_key", "_seg").distinct(), allowMissingColumns=True)
            .groupBy("_key", "_seg").agg(F.first("_offer", ignorenulls=True).alias("_offer")))
    earlier = Window.partitionBy("_key").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("_key", "_seg", F.last("_offer", ignorenulls=True).over(earlier).alias("_before"))
    found = inside.join(before, ["_key", "_seg"], "left").select("_row.*", F.coalesce("_inside", "_before").alias(out))
    return found.unionByName(asking.where(F.col(key).isNull()), allowMissingColumns=True)
