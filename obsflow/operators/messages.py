"""Topic message and service response reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import messages as M
from obsflow.functions import responses as R
from obsflow.functions.timefeatures import seconds_between, utc_wall_clock
from obsflow.session import prepare

DECODED = ["city", "observed_at", "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_code"]


def checked(topic: DataFrame) -> DataFrame:
    """Topic records with ``reason`` (NULL when loadable) and the parsed fields."""
    return M.with_checks(topic)


def validate(topic: DataFrame) -> DataFrame:
    return (checked(topic)
            .select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason"))


def decoded(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed readings of the valid messages, with the record columns in ``keep``."""
    c = checked(topic).where(F.col("reason").isNull())
    cols = M.decoded_columns()
    return c.select(*keep, *[cols[k].alias(k) for k in DECODED])


def message_lag_stats(topic: DataFrame) -> DataFrame:
    d = decoded(topic, ("published_at",)).where(
        F.col("city").isNotNull() & F.col("observed_at").isNotNull())
    lag = seconds_between(F.col("observed_at"), utc_wall_clock(F.col("published_at")))
    return (d.withColumn("_lag", lag).groupBy("city")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("_lag").alias("min_lag_s"),
                 F.max("_lag").alias("max_lag_s"), F.avg("_lag").alias("avg_lag_s"),
                 F.count(F.when(F.col("_lag") > 3600, 1)).alias("late_messages")))


def duplicate_messages(topic: DataFrame) -> DataFrame:
    first = F.min(F.struct("published_at", "partition", "offset"))
    return (topic.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 F.max("published_at").alias("last_published_at"))
            .where(F.col("copies") >= 2)
            .select("value", "copies", F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "last_published_at"))


def response_checks(responses: DataFrame) -> DataFrame:
    prepare(responses.sparkSession)
    return responses.withColumn("reason", R.body_reason(F.col("status_code"), F.col("body")))


def flatten(responses: DataFrame, keep_time_text: bool = False) -> DataFrame:
    """One typed reading per usable response."""
    ok = response_checks(responses).where(F.col("reason").isNull())
    cols = R.flattened_columns(F.col("body"))
    extra = [cols["time_text"].alias("time_text")] if keep_time_text else []
    return ok.select("response_id", "city", cols["observed_at"].alias("observed_at"),
                     cols["temperature_c"].alias("temperature_c"),
                     cols["humidity_pct"].alias("humidity_pct"),
                     cols["wind_speed_kmh"].alias("wind_speed_kmh"),
                     cols["weather_code"].alias("weather_code"), *extra)


def fetch_failures(responses: DataFrame) -> DataFrame:
    r = response_checks(responses)
    failed = F.col("reason").isNotNull()
    return (r.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("reason") == R.TIMEOUT, 1)).alias("timeouts"),
                 F.count(F.when(F.col("reason") == R.HTTP_ERROR, 1)).alias("http_errors"),
                 F.count(F.when(F.col("reason") == R.UNUSABLE, 1)).alias("unusable"),
                 F.max(F.when(failed, F.col("requested_at"))).alias("last_failure_at")))


def response_latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return (responses.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("location_id", "requests", F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p95_ms")))


def encode(raw: DataFrame) -> DataFrame:
    """Each raw row as a reading message value."""
    return raw.select(M.encode_reading(*[F.col(c) for c in DECODED]).alias("value"))
