"""Time expressions: hour of day on the unit circle and whole-second lags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_sin(ts: Column, period: int = 24) -> Column:
    return F.sin(F.lit(2 * math.pi) * F.hour(ts) / F.lit(period))


def hour_cos(ts: Column, period: int = 24) -> Column:
    return F.cos(F.lit(2 * math.pi) * F.hour(ts) / F.lit(period))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds for two wall-clock timestamps."""
    return F.timestamp_diff("SECOND", start, end)


def utc_wall_clock(ts: Column) -> Column:
    """A zoned TIMESTAMP as UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def load_time() -> Column:
    """The current time as a UTC wall-clock TIMESTAMP_NTZ.

    Spark evaluates it once per query, so every row of one write shares it.
    """
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
