"""Reading messages: validation, decoding and encoding of JSON text.

A reading message is a UTF-8 JSON object with six keys: city, observed_at,
temperature_c, humidity_pct, wind_speed_kmh and weather_code.  JSON null is
allowed for every key and extra keys are ignored.  Checks run on the JVM:
the text is parsed once into a VARIANT value, whose per-row type drives the
checks, and a second strict parse rejects the leniencies of the first.  Text in
the plain form that publishers write needs only a look at its time, so its
values are read at once, at a fraction of the cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import prepare

READING_KEYS = ["city", "observed_at", "temperature_c", "humidity_pct",
                "wind_speed_kmh", "weather_code"]
NUMBER_KEYS = ["temperature_c", "humidity_pct", "wind_speed_kmh"]

# Reasons, in the order they are checked.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
MISSING_KEYS = "missing_keys"
BAD_VALUE = "bad_value"
BAD_TIME = "bad_time"

# Time text: a date, then T or one space, then hours and minutes, optional seconds.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"

# The plain form: the six keys alone and in order, with values that can be read in one way only.  Anything else,
# such as surrogates, long names, exponents or minus zero, may be right too and is checked in full.
_CHARACTER = r'(?:[^"\\\x00-\x1f\ufffd]|\\u[0-9a-cA-C][0-9a-fA-F]{3})'
_INTEGER = r"(?:0|-?[1-9][0-9]{0,8})"
_NUMBER = rf"(?:null|(?!-[0.]+[,}}])-?(?:0|[1-9][0-9]{{0,8}})(?:\.[0-9]{{1,6}})?)"
PLAIN_PATTERN = (rf'^\{{"city": ?(?:null|"{_CHARACTER}{{0,200}}+"), ?"observed_at": ?(?:null|"[0-9T: -]{{0,30}}+"), ?'
                 + "".join(rf'"{k}": ?{_NUMBER}, ?' for k in NUMBER_KEYS) + rf'"weather_code": ?(?:null|{_INTEGER})\}}\z')
PLAIN_VALUES = "city string, observed_at string, temperature_c double, humidity_pct double, wind_speed_kmh double, weather_code int"

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_lenient(text: Column) -> Column:
    """Parse JSON text to VARIANT, accepting NaN and Infinity as numbers."""
    return F.from_json(text, "variant", {"allowSingleQuotes": "false"})


def is_json(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one complete JSON value.

    The lenient parse accepts NaN and Infinity; the strict one rejects
    single quotes and other leniencies but also NaN, so non-finite number
    words are replaced by 0 for it (a replacement inside a string keeps the
    string valid).
    """
    strict = F.regexp_replace(text, r"(-?Infinity|NaN)", "0")
    # The parser stops after the first complete value. Only a text that is one
    # value stays well-formed both as the item of an array and of an object.
    item = F.try_parse_json(F.concat(F.lit("["), strict, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), strict, F.lit("}")))
    return parsed.isNotNull() & item.isNotNull() & member.isNotNull()


def _field(parsed: Column, key: str) -> Column:
    return F.try_variant_get(parsed, f"$.{key}", "variant")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _present(parsed: Column, key: str) -> Column:
    # A missing key is SQL NULL; an explicit JSON null is a variant null.
    return _field(parsed, key).isNotNull()


def _is_null(value: Column) -> Column:
    return _kind(value) == F.lit("VOID")


def _is_number(value: Column) -> Column:
    return _kind(value).rlike(_NUMERIC_TYPE)


def _code_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def _is_integral(value: Column) -> Column:
    d = _code_double(value)
    return (_is_number(value) & ~F.isnan(d) & (d == F.floor(d))
            & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX)))


def with_checks(df: DataFrame, text: str = "value", parsed: str = "_parsed") -> DataFrame:
    """Add ``reason``: the first failed check of each message, or NULL when loadable.

    Per-key values and their types are computed once into helper columns
    (Spark keeps them as separate projections because they are reused), so
    each message is parsed and inspected once.
    """
    t = F.col(text)
    prepare(df.sparkSession)
    plain = F.col("_plain").isNotNull()
    out = (df.withColumn("_plain", F.when(t.rlike(PLAIN_PATTERN), F.from_json(t, PLAIN_VALUES)))
           .withColumn(parsed, F.when(~plain, parse_lenient(t)))
           .withColumn("_json_ok", is_json(t, F.col(parsed)))
           .withColumn("_kind", _kind(F.col(parsed))))
    for k in READING_KEYS:
        out = out.withColumn(f"_f_{k}", _field(F.col(parsed), k))
        out = out.withColumn(f"_t_{k}", _kind(F.col(f"_f_{k}")))
    void = F.lit("VOID")
    all_present = None
    for k in READING_KEYS:
        cond = F.col(f"_f_{k}").isNotNull()
        all_present = cond if all_present is None else (all_present & cond)
    city_t = F.col("_t_city")
    city_ok = (city_t == void) | (city_t == F.lit("STRING"))
    numbers_ok = None
    for k in NUMBER_KEYS:
        kt = F.col(f"_t_{k}")
        cond = (kt == void) | kt.rlike(_NUMERIC_TYPE)
        numbers_ok = cond if numbers_ok is None else (numbers_ok & cond)
    code = F.col("_f_weather_code")
    d = F.try_variant_get(code, "$", "double")
    integral = (F.col("_t_weather_code").rlike(_NUMERIC_TYPE) & ~F.isnan(d) & (d == F.floor(d))
                & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX)))
    code_ok = (F.col("_t_weather_code") == void) | integral
    tt = F.col("_t_observed_at")
    out = out.withColumn("_at", time_text_value(_value("observed_at", "string")))
    time_ok = (tt == void) | ((tt == F.lit("STRING")) & F.col("_at").isNotNull())
    reason = (F.when(plain, F.when(F.col("_plain.observed_at").isNotNull() & F.col("_at").isNull(), F.lit(BAD_TIME)))
              .when(~F.col("_json_ok"), F.lit(INVALID_JSON))
              .when(~F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False)), F.lit(NOT_OBJECT))
              .when(~all_present, F.lit(MISSING_KEYS))
              .when(~(city_ok & numbers_ok & code_ok), F.lit(BAD_VALUE))
              .when(~time_ok, F.lit(BAD_TIME)))
    helpers = ["_json_ok", "_kind"] + [f"_t_{k}" for k in READING_KEYS]
    return out.withColumn("reason", reason).drop(*helpers)


def time_text_value(text: Column) -> Column:
    """Parse reading time text; NULL when it is not of the accepted form."""
    normalised = F.regexp_replace(text, " ", "T")
    return F.when(text.rlike(TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def _finite_or_null(d: Column) -> Column:
    return F.when(~F.isnan(d), d)


def _value(key: str, type_name: str) -> Column:
    """The value of ``key`` in a message checked by ``with_checks``, whichever way it was read."""
    return F.coalesce(F.col(f"_plain.{key}"), F.try_variant_get(F.col(f"_f_{key}"), "$", type_name))


def decoded_columns(parsed: Column | None = None) -> dict[str, Column]:
    """Typed reading columns of a valid message checked by ``with_checks``."""
    out = {"city": _value("city", "string"), "observed_at": F.col("_at")}
    for k in NUMBER_KEYS:
        out[k] = _finite_or_null(_value(k, "double"))
    out["weather_code"] = _value("weather_code", "double").cast("int")
    return out


def drop_checks(df: DataFrame) -> DataFrame:
    return df.drop("_parsed", "_plain", "_at", *[f"_f_{k}" for k in READING_KEYS])


def encode_reading(city: Column, observed_at: Column, temperature_c: Column,
                   humidity_pct: Column, wind_speed_kmh: Column, weather_code: Column,
                   time_text: Column | None = None) -> Column:
    """One reading as JSON text with all six keys; NULL (and NaN) become JSON null."""
    if time_text is None:
        time_text = F.date_format(observed_at, "yyyy-MM-dd'T'HH:mm:ss")
    return F.to_json(
        F.struct(
            city.alias("city"),
            time_text.alias("observed_at"),
            F.when(~F.isnan(temperature_c), temperature_c).alias("temperature_c"),
            F.when(~F.isnan(humidity_pct), humidity_pct).alias("humidity_pct"),
            F.when(~F.isnan(wind_speed_kmh), wind_speed_kmh).alias("wind_speed_kmh"),
            weather_code.alias("weather_code"),
        ),
        {"ignoreNullFields": "false"},
    )
