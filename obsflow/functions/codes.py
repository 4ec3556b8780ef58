"""WMO weather interpretation codes and their labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 28 WMO weather interpretation codes with their labels, in code order.
WMO_CODES = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast",
    45: "Fog", 48: "Depositing rime fog",
    51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle",
    56: "Light freezing drizzle", 57: "Dense freezing drizzle",
    61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain",
    66: "Light freezing rain", 67: "Heavy freezing rain",
    71: "Slight snow fall", 73: "Moderate snow fall", 75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers", 81: "Moderate rain showers", 82: "Violent rain showers",
    85: "Slight snow showers", 86: "Heavy snow showers",
    95: "Thunderstorm", 96: "Thunderstorm with slight hail", 99: "Thunderstorm with heavy hail",
}

UNKNOWN = "Unknown"


def code_map() -> Column:
    """The dictionary as a literal map; Catalyst folds it into the plan."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(WMO_CODES.items())])


def describe_code(code: Column) -> Column:
    """Label of a weather code; unlisted codes and NULL give 'Unknown'.

    A map lookup that misses yields NULL (also under ANSI mode), which the
    coalesce turns into the default label.
    """
    return F.coalesce(code_map()[code.cast("int")], F.lit(UNKNOWN))
