"""Fetch current conditions from the weather service, one request per location.

Requests run inside ``mapInPandas`` tasks, so concurrency is bounded by the
number of partitions of the locations table; each request has its own
timeout.  The transport is injectable: tests pass a stub, production uses
HTTP.  Fetching is not repeatable (a retried task calls the service again),
so callers should write the responses once before using them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from obsflow.session import ship_package

CURRENT_VARIABLES = "temperature_2m,relative_humidity_2m,wind_speed_10m,weather_code"
DEFAULT_ENDPOINT = "https://api.open-meteo.com/v1/forecast"
TIMEOUT_SECONDS = 10.0

# A transport takes (url, timeout) and returns (status_code, body) or raises.
Transport = Callable[[str, float], tuple[int, str]]

FETCH_SCHEMA = ("location_id long, city string, requested_at timestamp_ntz, "
                "status_code int, body string, elapsed_ms int, error string")


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def request_url(endpoint: str, latitude: float, longitude: float) -> str:
    query = urllib.parse.urlencode({"latitude": latitude, "longitude": longitude,
                                    "current": CURRENT_VARIABLES, "timezone": "UTC"})
    return f"{endpoint}?{query}"


def fetch_current(locations: DataFrame, transport: Transport = http_transport,
                  endpoint: str = DEFAULT_ENDPOINT, timeout: float = TIMEOUT_SECONDS,
                  partitions: int | None = None) -> DataFrame:
    """One response row per location: status and body, or NULL status on failure."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for loc_id, city, lat, lon in zip(pdf["location_id"], pdf["city"],
                                              pdf["latitude"], pdf["longitude"]):
                started = time.time()
                requested = pd.Timestamp.utcnow().tz_localize(None)
                status, body, error = None, None, None
                try:
                    status, body = transport(request_url(endpoint, lat, lon), timeout)
                except Exception as e:  # network failures become rows, not task failures
                    error = f"{type(e).__name__}: {e}"
                elapsed = int((time.time() - started) * 1000)
                out.append((loc_id, city, requested, status, body, elapsed, error))
            yield pd.DataFrame(out, columns=["location_id", "city", "requested_at", "status_code",
                                             "body", "elapsed_ms", "error"])

    ship_package(locations.sparkSession)
    locs = locations.select("location_id", "city", "latitude", "longitude")
    if partitions:
        locs = locs.repartition(partitions)
    return locs.mapInPandas(fetch, FETCH_SCHEMA)
