"""Raw readings to the cleaned table.

Keep each reading's earliest copy, decode its condition code and add the
three-reading rolling mean temperature.  The raw rows are hash-partitioned
once on (city, day of observation); the deduplication window, the series
windows and the join with the edge rows of each day all run on that
partitioning, so the rebuild shuffles the data once (see ``operators.series``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from obsflow.functions.codes import describe_code
from obsflow.operators.dedupe import keep_earliest
from obsflow.operators.series import DAY_SECONDS, with_neighbours, with_segments_in_reach
from obsflow.schemas import CLEANED_COLUMNS, LABEL, NEXT_TIME
from obsflow.sources import cleaned


def deduplicate(raw: DataFrame, series: Sequence[str] = ("city",)) -> DataFrame:
    """Earliest copy per (series, observed_at), NaN temperatures read as NULL, code decoded."""
    kept = keep_earliest(raw, [*series, "observed_at"])
    return (kept.withColumn("temperature_c",
                            F.when(~F.isnan("temperature_c"), F.col("temperature_c")))
            .withColumn("weather_code", F.col("weather_code").cast("int"))
            .withColumn("weather_description", describe_code(F.col("weather_code"))))


def rolling_expr(lags: int = 2, digits: int = 2) -> Column:
    """Mean of the non-NULL temperatures of this row and ``_prev1.._prev{lags}``.

    Added oldest first, the order in which a window average adds its frame;
    NULL when every slot is NULL; rounded half up.
    """
    parts = [F.col(f"_prev{j}.temperature_c") for j in range(lags, 0, -1)] + [F.col("temperature_c")]
    total = F.coalesce(parts[0], F.lit(0.0))
    count = F.when(parts[0].isNotNull(), 1).otherwise(0)
    for p in parts[1:]:
        total = total + F.coalesce(p, F.lit(0.0))
        count = count + F.when(p.isNotNull(), 1).otherwise(0)
    return F.round(F.when(count > 0, total / count), digits)


CONTEXT_VALUES = ["temperature_c", "weather_description", "observed_at"]


def cleaned_frame(raw: DataFrame, keep_context: bool = False, rows: int = 3,
                  digits: int = 2, segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """The cleaned table as a lazy DataFrame.

    With ``keep_context`` the neighbour structs ``_prev1``, ``_prev2`` and
    ``_next1`` (temperature, label and time of the readings before and after)
    stay, for the feature and series steps built on the same single pass.
    ``segment_seconds`` bounds the work of one task to one city's readings
    in that span; shorten it for very dense series.
    """
    n = with_neighbours(raw, ["city"], "observed_at", CONTEXT_VALUES, lags=rows - 1,
                        leads=1 if keep_context else 0, prepare=deduplicate,
                        segment_seconds=segment_seconds)
    n = n.withColumn("temp_rolling_avg_c", rolling_expr(rows - 1, digits))
    if keep_context:
        return n
    return n.select(*CLEANED_COLUMNS)


def rolling_mean_by_time(raw: DataFrame, hours: int = 3) -> DataFrame:
    """Mean temperature of each city's readings in the ``hours`` up to each reading, itself included.

    One exactly ``hours`` older is outside.  Days are computed apart, with the
    last hours of the day before at hand, so a busy city spreads over tasks.
    """
    keyed = raw.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull())
    spread = with_segments_in_reach(keyed, "observed_at", hours * 3600).repartition("city", "_seg")
    micros = F.unix_micros(F.col("observed_at").cast("timestamp"))
    recent = Window.partitionBy("city", "_seg").orderBy("_at").rangeBetween(1 - hours * 3_600_000_000, 0)
    return (deduplicate(spread, ["city", "_seg"]).withColumn("_at", micros)
            .withColumn("window_readings", F.count(F.lit(1)).over(recent))
            .withColumn("temp_window_avg_c", F.avg("temperature_c").over(recent))
            .where("_own").select("city", "observed_at", "temperature_c", "window_readings", "temp_window_avg_c"))


def with_next_reading(rows: DataFrame) -> DataFrame:
    """Rows that have ``_next1`` with the next reading's temperature and time as columns."""
    return rows.withColumn(LABEL, F.col("_next1.temperature_c")).withColumn(NEXT_TIME, F.col("_next1.observed_at"))


@dataclass
class CleanResult:
    path: str
    raw_rows: int
    deduplicated_rows: int


def run_clean(raw: DataFrame, cleaned_path: str, with_next: bool = False) -> CleanResult:
    """Rebuild the cleaned table at ``cleaned_path`` from the whole raw table.

    Raw is only read, and readers see the previous cleaned table until the new
    one is complete.  The raw and deduplicated row counts are gathered with
    ``observe`` during the single write, not by extra passes.  ``with_next``
    stores each row's next temperature and its time too, for models: they are
    at hand here, and would cost another shuffle later.
    """
    raw_obs, kept_obs = Observation("raw"), Observation("deduplicated")
    out = cleaned_frame(raw.observe(raw_obs, F.count(F.lit(1)).alias("rows")), keep_context=with_next)
    if with_next:
        out = with_next_reading(out)
    out = out.observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    cleaned.write_rebuild(out, cleaned_path, [LABEL, NEXT_TIME] if with_next else [])
    return CleanResult(cleaned_path, raw_obs.get["rows"], kept_obs.get["rows"])
