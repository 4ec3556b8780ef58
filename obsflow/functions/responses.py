"""Weather-service responses: validation and flattening of ``current``.

A usable response has status 200 and a JSON object body whose ``current``
object holds ``time``, ``temperature_2m``, ``relative_humidity_2m``,
``wind_speed_10m`` and ``weather_code`` (explicit null allowed, other keys
ignored).  Measures must be numbers, the code an integer value (3.0 is 3)
and the time ``YYYY-MM-DDTHH:MM`` with optional seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions import messages as M

CURRENT_FIELDS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
}
RESPONSE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"

HTTP_ERROR = "http_error"
TIMEOUT = "timeout"
UNUSABLE = "unusable_body"


def current_of(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.current", "variant")


def body_reason(status: Column, body: Column) -> Column:
    """Why a response cannot be loaded, or NULL when it can."""
    parsed = M.parse_lenient(body)
    cur = current_of(parsed)
    keys = ["time", "weather_code"] + list(CURRENT_FIELDS)
    present = None
    for k in keys:
        c = M._present(cur, k)
        present = c if present is None else present & c
    numbers_ok = None
    for k in CURRENT_FIELDS:
        v = M._field(cur, k)
        c = M._is_null(v) | M._is_number(v)
        numbers_ok = c if numbers_ok is None else numbers_ok & c
    code = M._field(cur, "weather_code")
    code_ok = M._is_null(code) | M._is_integral(code)
    t = M._field(cur, "time")
    t_text = F.try_variant_get(t, "$", "string")
    time_ok = M._is_null(t) | ((M._kind(t) == F.lit("STRING")) & t_text.rlike(RESPONSE_TIME)
                               & F.regexp_replace(t_text, " ", "T").try_cast("timestamp_ntz").isNotNull())
    usable = (M.is_json(body, parsed)
              & F.coalesce(M._kind(parsed).startswith("OBJECT"), F.lit(False))
              & F.coalesce(M._kind(cur).startswith("OBJECT"), F.lit(False))
              & present & numbers_ok & code_ok & time_ok)
    return (F.when(status.isNull(), F.lit(TIMEOUT))
            .when(status != 200, F.lit(HTTP_ERROR))
            .when(~F.coalesce(usable, F.lit(False)), F.lit(UNUSABLE)))


def flattened_columns(body: Column) -> dict[str, Column]:
    """Reading columns from a usable body; ``time_text`` is the time as sent."""
    cur = current_of(M.parse_lenient(body))
    t_text = F.try_variant_get(cur, "$.time", "string")
    out = {"time_text": t_text,
           "observed_at": F.regexp_replace(t_text, " ", "T").try_cast("timestamp_ntz")}
    for src, dst in CURRENT_FIELDS.items():
        d = F.try_variant_get(cur, f"$.{src}", "double")
        out[dst] = F.when(~F.isnan(d), d)
    out["weather_code"] = F.try_variant_get(cur, "$.weather_code", "double").cast("int")
    return out
