"""Named jobs over a folder of tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name (``weather_observations``,
``topic_messages``, ``api_responses``, ``locations``, ``consumer_offsets``).
Every job reads whole tables and returns a DataFrame; jobs that write
(cleaned tables, raw appends, models) write under a fresh folder in the
shared folder of the session (see ``obsflow.session``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import session
from obsflow.operators import messages as msg
from obsflow.operators import nearby, registry, reports
from obsflow.operators.dedupe import keep_earliest
from obsflow.plans import cleaning, features
from obsflow.schemas import RAW_COLUMNS
from obsflow.sources import cleaned as stored
from obsflow.sources import positions, tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_raw(spark, data_dir)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_table(spark, data_dir, name)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaned_frame(_raw(spark, data_dir))


# Raw table ---------------------------------------------------------------

def preview_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five raw rows, a quick look after loading."""
    return _raw(spark, data_dir).limit(5)


def dedupe_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole earliest-loaded copy of every reading, all nine columns unchanged."""
    return keep_earliest(_raw(spark, data_dir)).select(*RAW_COLUMNS)


def decode_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather code in raw with its label and row count."""
    return reports.decode_conditions(_raw(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: extra copies of readings and readings whose copies disagree."""
    return reports.duplicate_report(_raw(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose copies disagree, with the temperature spread and the kept value."""
    return reports.conflicting_readings(_raw(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded after a newer reading of their city (they force rebuilds)."""
    return reports.late_readings(_raw(spark, data_dir))


def ingestion_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: count, min, max and mean delay from observation to load."""
    return reports.ingestion_lag_stats(_raw(spark, data_dir))


def ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: approximate median, 90th and 99th percentile load delay."""
    return reports.ingestion_lag_quantiles(_raw(spark, data_dir))


def approx_distinct_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: rows and an estimate of distinct city values (HyperLogLog++)."""
    return reports.approx_distinct_cities_daily(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts per raw column."""
    return reports.null_profile(_raw(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row as a reading message, for replaying history into the topic."""
    return msg.encode(_raw(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the five tables, from their schemas only."""
    session.prepare(spark)
    names = ["weather_observations", "topic_messages", "api_responses", "locations",
             "consumer_offsets"]
    return tables.describe(spark, {n: tables.read_table(spark, data_dir, n) for n in names})


# Cleaned table -----------------------------------------------------------

def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table from the whole raw table and return it.

    The cleaned table is overwritten in full; raw is only read.  Raw and
    deduplicated row counts are gathered during the write and attached to
    the returned DataFrame's ``clean_result`` attribute.
    """
    raw = _raw(spark, data_dir)
    path = session.run_dir(spark, "cleaned") + "/weather_observations_cleaned"
    result = cleaning.run_clean(raw, path)
    out = stored.read(spark, path)
    out.clean_result = result
    return out


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the three-reading mean temperature of each deduplicated reading."""
    return _cleaned(spark, data_dir).select("city", "observed_at", "temperature_c",
                                            "temp_rolling_avg_c")


def preview_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten cleaned readings by city, then time."""
    return _cleaned(spark, data_dir).orderBy(F.col("city").asc_nulls_first(),
                                             F.col("observed_at").asc_nulls_first()).limit(10)


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's latest cleaned reading: the one with no next reading."""
    c = features.with_targets(_raw(spark, data_dir))
    return (c.where(F.col("_next1").isNull())
            .select("city", "observed_at", "temperature_c", "humidity_pct", "wind_speed_kmh",
                    "weather_description", "temp_rolling_avg_c"))


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day: counts, hours covered, temperature, humidity, wind, unknowns."""
    return reports.daily_city_summary(_cleaned(spark, data_dir))


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each decoded condition occurs per city, with its share."""
    return reports.condition_counts(_cleaned(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings averaged onto whole hours per city."""
    return reports.hourly_resample(_cleaned(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city and UTC hour of day."""
    return reports.diurnal_profile(_cleaned(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: first and last reading, count, missing temperatures, span."""
    return reports.series_extent(_cleaned(spark, data_dir))


def monthly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: approximate 10th, 50th and 90th temperature percentiles."""
    return reports.monthly_temperature_quantiles(_cleaned(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str, max_gap_hours: float = 3.0) -> DataFrame:
    """Consecutive readings of a city more than ``max_gap_hours`` apart."""
    c = features.with_targets(_raw(spark, data_dir))
    nxt = F.col("_next1.observed_at")
    secs = F.timestamp_diff("SECOND", F.col("observed_at"), nxt)
    return (c.where(nxt.isNotNull() & (secs > F.lit(max_gap_hours * 3600)))
            .select("city", F.col("observed_at").alias("gap_start"), nxt.alias("gap_end"),
                    (secs / F.lit(3600.0)).alias("gap_hours")))


def condition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the condition label changes between consecutive readings of a city."""
    c = features.with_targets(_raw(spark, data_dir))
    prev = F.col("_prev1")
    changed = c.where(prev["observed_at"].isNotNull()
                      & (prev["weather_description"] != F.col("weather_description")))
    return (changed.groupBy(prev["weather_description"].alias("from_description"),
                            F.col("weather_description").alias("to_description"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("city").alias("cities")))


# Features ----------------------------------------------------------------

def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model features: hour on the unit circle and the next temperature."""
    return features.engineer(_raw(spark, data_dir))


def next_value_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed cleaned reading with its city's next temperature (unlabelled rows too)."""
    return features.with_targets(_raw(spark, data_dir)).select(
        "city", "observed_at", "temperature_c", "target_next_temp")


def hour_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each cleaned reading, placed on the unit circle."""
    c = _cleaned(spark, data_dir).where(F.col("observed_at").isNotNull())
    return features.add_hour_features(c).select(
        "city", "observed_at", F.hour("observed_at").alias("hour"), "hour_sin", "hour_cos")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by position in city-then-time order."""
    f = features.engineer(_raw(spark, data_dir))
    return features.split(f, "series", columns=["city", "observed_at"]).select("city", "observed_at", "split", "complete")


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by position in time-then-city order."""
    f = features.engineer(_raw(spark, data_dir))
    return features.split(f, "time", columns=["city", "observed_at"]).select("city", "observed_at", "split", "complete")


def _scored_test(spark: SparkSession, data_dir: str, order: str = "series") -> DataFrame:
    f = features.engineer(_raw(spark, data_dir))
    s = features.split(f, order)
    return s.where((F.col("split") == "test") & F.col("complete"))


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast errors on the complete held-out rows."""
    t = _scored_test(spark, data_dir)
    err = F.col("target_next_temp") - F.col("temperature_c")
    return t.agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.avg(F.abs(err)).alias("baseline_mae"),
                 F.sqrt(F.avg(err * err)).alias("baseline_rmse"))


def persistence_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, persistence forecast errors on the complete held-out rows."""
    t = _scored_test(spark, data_dir)
    err = F.abs(F.col("target_next_temp") - F.col("temperature_c"))
    return t.groupBy("city").agg(F.count(F.lit(1)).alias("scored_rows"),
                                 F.avg(err).alias("baseline_mae"),
                                 F.max(err).alias("max_abs_error"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage from raw to model input."""
    raw = _raw(spark, data_dir)
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    cleaned = cleaning.cleaned_frame(raw).agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count(F.when(F.col("weather_description") == "Unknown", 1)).alias("unknown_rows"))
    s = features.split(features.engineer(raw), "series").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when(~F.col("complete"), 1)).alias("incomplete_rows"),
        F.count(F.when((F.col("split") == "test") & F.col("complete"), 1)).alias("scored_test_rows"))
    # Three one-row aggregates merged by a union and a max, not a join.
    cols = ["raw_rows", "cleaned_rows", "unknown_rows", "labelled_rows", "train_rows",
            "test_rows", "incomplete_rows", "scored_test_rows"]
    parts = [raw_rows, cleaned, s]
    return (parts[0].unionByName(parts[1], allowMissingColumns=True)
            .unionByName(parts[2], allowMissingColumns=True)
            .agg(*[F.max(c).cast("long").alias(c) for c in cols]))


def rolling_mean_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the mean temperature of the last three hours at each reading."""
    return cleaning.rolling_mean_by_time(_raw(spark, data_dir))


# Registry ----------------------------------------------------------------

def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities registered under more than one location id."""
    return registry.registry_duplicates(_table(spark, data_dir, "locations"))


def nearest_places(spark: SparkSession, data_dir: str, neighbours: int = 3) -> DataFrame:
    """For each registered city, the nearest other ones with their distance."""
    return nearby.nearest_places(nearby.registered_places(_table(spark, data_dir, "locations")), neighbours)


def location_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered location: raw rows naming it and its last reading."""
    return registry.location_activity(_table(spark, data_dir, "locations"), _raw(spark, data_dir))


def unknown_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose city, as written, is not registered."""
    return registry.unknown_city_readings(_raw(spark, data_dir), _table(spark, data_dir, "locations"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city values that match a registered name only after normalisation."""
    return registry.city_name_variants(_raw(spark, data_dir), _table(spark, data_dir, "locations"))


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with misspelt cities repaired first, so that each place has one series."""
    raw = registry.with_registered_names(_raw(spark, data_dir), _table(spark, data_dir, "locations"))
    return cleaning.cleaned_frame(raw)


# Topic and service -------------------------------------------------------

def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic message: loadable or not, and the first reason why not."""
    return msg.validate(_table(spark, data_dir, "topic_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the valid topic messages."""
    return msg.decoded(_table(spark, data_dir, "topic_messages"))


def message_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: delay from observation to publication of topic messages."""
    return msg.message_lag_stats(_table(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader group and partition: unread messages and since when."""
    return positions.lag(_table(spark, data_dir, "consumer_offsets"), _table(spark, data_dir, "topic_messages"))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values published at more than one topic position."""
    return msg.duplicate_messages(_table(spark, data_dir, "topic_messages"))


def flatten_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed reading per usable service response."""
    return msg.flatten(_table(spark, data_dir, "api_responses"))


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: failed, timed-out and unusable requests and the last failure."""
    return msg.fetch_failures(_table(spark, data_dir, "api_responses"))


def response_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: approximate median and 95th percentile request duration."""
    return msg.response_latency_quantiles(_table(spark, data_dir, "api_responses"))
