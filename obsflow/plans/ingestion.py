"""Ingestion and incremental maintenance of the raw and cleaned tables.

Tables are Parquet folders.  The raw table may span several locations (for
example a stored history plus the folder new appends go to); readers union
them.  An incremental merge writes only the cities that a batch touches (see
``sources.cleaned``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions import messages as M
from obsflow.operators import messages as msg
from obsflow.plans import cleaning
from obsflow.schemas import RAW, RAW_COLUMNS, READINGS_TOPIC
from obsflow.sources import cleaned, tables, topic
from obsflow.streaming import drain

def read_raw_sources(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The raw table as the union of its locations, in table column order."""
    return spark.read.schema(RAW).parquet(*paths).select(*RAW_COLUMNS)


def accepted_readings(responses: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Usable responses as raw rows stamped with their load time."""
    flat = msg.flatten(responses)
    return flat.select(*[F.col(c) for c in ["city", "observed_at", "temperature_c", "humidity_pct",
                                            "wind_speed_kmh", "weather_code"]],
                       F.lit(str(loaded_at)).cast("timestamp_ntz").alias("ingested_at"),
                       F.lit(None).cast("int").alias("topic_partition"),
                       F.lit(None).cast("long").alias("topic_offset"))


def ingest_direct(spark: SparkSession, responses: DataFrame, raw_path: str,
                  reject_path: str) -> dt.datetime:
    """Append usable responses to raw (created if absent); write the rest as rejects.

    The responses are read once: checked rows are cached so the append and
    the reject write see the same evaluation.  Rows are appended beside those
    of the stream drain, so one read of ``raw_path`` has both.  Returns the
    load time of this run, by which ``directly_loaded`` finds its rows.
    """
    tables.create_raw_table(spark, raw_path)
    checked = msg.response_checks(responses).persist()
    try:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = accepted_readings(checked.where(F.col("reason").isNull()).drop("reason"), loaded_at)
        tables.append_raw(rows, raw_path)
        (checked.where(F.col("reason").isNotNull())
         .select("response_id", "location_id", "city", "requested_at", "status_code", "reason")
         .write.mode("append").parquet(reject_path))
    finally:
        checked.unpersist()
    return loaded_at


def directly_loaded(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The rows that one run of ``ingest_direct`` appended."""
    return raw.where((F.col("ingested_at") == F.lit(str(loaded_at)).cast("timestamp_ntz")) & F.col("topic_partition").isNull())


def reading_messages(responses: DataFrame) -> DataFrame:
    """Unkeyed reading messages for the usable responses; the time text is sent unchanged."""
    flat = msg.flatten(responses, keep_time_text=True)
    value = M.encode_reading(F.col("city"), F.col("observed_at"), F.col("temperature_c"),
                             F.col("humidity_pct"), F.col("wind_speed_kmh"), F.col("weather_code"),
                             time_text=F.col("time_text"))
    return flat.select(F.lit(READINGS_TOPIC).alias("topic"), value.alias("value"))


def publish_readings(responses: DataFrame, topic_location: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> int:
    """Publish one message per usable response and count them; raises when any publish fails."""
    return topic.publish(reading_messages(responses), topic_location, READINGS_TOPIC, fmt, options)


def touched_cities(batch: DataFrame) -> DataFrame:
    return batch.select("city").distinct()


def upsert_cleaned(spark: SparkSession, raw_paths: list[str], batch_path: str, cleaned_path: str) -> None:
    """Merge a drained batch into the cleaned table, writing only the cities it names.

    Those cities are recomputed from their whole raw history plus the batch;
    files of the table that exist already stay as they are.
    """
    history = read_raw_sources(spark, [*raw_paths, batch_path])
    touched = touched_cities(spark.read.schema(RAW).parquet(batch_path))
    # NULL city is a series of its own, so the semi-join compares NULL-safely.
    scope = history.join(F.broadcast(touched), history["city"].eqNullSafe(touched["city"]), "left_semi")
    cleaned.write_merge(cleaning.cleaned_frame(scope), cleaned_path)


@dataclass(frozen=True)
class Places:
    """Where the tables of a scheduled refresh live.

    The topic and the raw table may span several folders; new messages and
    rows go to the last one, the others are only read.
    """

    topic: list[str]
    raw: list[str]
    cleaned: str
    rejects: str
    positions: str
    checkpoint: str


@dataclass(frozen=True)
class Refreshed:
    published: int
    loaded: int
    rejected: int
    raw_rows: int
    cleaned_rows: int


def refresh(spark: SparkSession, responses: DataFrame, places: Places,
            start_from: DataFrame | None = None) -> Refreshed:
    """One scheduled pass: publish fetched readings, drain the topic into raw, rebuild the cleaned table.

    A pass goes on from the checkpoint of the one before; the first one starts
    at the positions in ``start_from``, or at the earliest message.  The first
    stage that fails ends the pass, and readers keep the previous cleaned table.
    """
    tables.create_raw_table(spark, places.raw[-1])
    published = publish_readings(responses, places.topic[-1])
    run = drain.drain_topic(spark, places.topic, places.raw[-1], places.checkpoint, reject_path=places.rejects,
                            offsets_path=places.positions, start_from=start_from)
    counts = cleaning.run_clean(read_raw_sources(spark, places.raw), places.cleaned)
    return Refreshed(published, run.loaded, run.rejected, counts.raw_rows, counts.deduplicated_rows)


def affected_cities(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Cities whose cleaned rows a batch changes, and the earliest time affected.

    A batch key changes the cleaned table only when raw lacks it (an
    existing copy always wins).  A new NULL time sorts first, so it affects
    the whole city (``rebuild_from`` NULL).
    """
    new_keys = batch.where(F.col("city").isNotNull()).select("city", "observed_at").distinct()
    old_keys = raw.where(F.col("city").isNotNull()).select("city", "observed_at").distinct()
    fresh = new_keys.join(old_keys, (new_keys["city"] == old_keys["city"])
                          & new_keys["observed_at"].eqNullSafe(old_keys["observed_at"]), "left_anti")
    return (fresh.groupBy("city")
            .agg(F.count(F.lit(1)).alias("new_readings"),
                 F.min("observed_at").alias("_min"),
                 F.max(F.col("observed_at").isNull().cast("int")).alias("_null"))
            .select("city", "new_readings",
                    F.when(F.col("_null") == 0, F.col("_min")).alias("rebuild_from")))


CHANGE_COLUMNS = ["temperature_c", "humidity_pct", "wind_speed_kmh", "weather_code",
                  "weather_description", "temp_rolling_avg_c"]


def change_feed(before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` (NULL equal to NULL).

    Only cities the batch touched can change, so both sides are cut to them
    before the join.
    """
    def scope(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(touched), df["city"].eqNullSafe(touched["city"]), "left_semi")

    a, b = scope(after).alias("a"), scope(before).alias("b")
    cond = F.col("a.city").eqNullSafe(F.col("b.city")) & F.col("a.observed_at").eqNullSafe(
        F.col("b.observed_at"))
    joined = a.join(b, cond, "left")
    missing = F.col("b.ingested_at").isNull() & F.col("b.weather_description").isNull()
    differs = None
    for c in CHANGE_COLUMNS:
        d = ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        differs = d if differs is None else differs | d
    kind = F.when(missing, F.lit("added")).when(differs, F.lit("changed"))
    return (joined.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
            .select("a.city", "a.observed_at", "a.temperature_c", "a.weather_code",
                    "a.weather_description", "a.temp_rolling_avg_c", "change_type"))


def compact_by_day(raw: DataFrame, target: str, partitions: int | None = None) -> str:
    """Rewrite raw into folders by observation date; returns the new version's folder.

    The rows are range-partitioned on (date, city, time), so tasks stay
    balanced even when one day or one city is hot, and each task writes a
    few large sorted files.  Each run writes a complete new version folder
    under ``target`` and only then records it in ``target/_LATEST``;
    readers that follow the pointer never see a half-written version.
    """
    spark = raw.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = f"{target}/version={uuid.uuid4().hex}"
    (raw.withColumn("obs_date", F.to_date("observed_at"))
     .repartitionByRange(n, "obs_date", "city", "observed_at")
     .sortWithinPartitions("obs_date", "city", "observed_at")
     .write.partitionBy("obs_date").parquet(version))
    spark.createDataFrame([(version,)], "path string").coalesce(1) \
        .write.mode("overwrite").text(f"{target}/_LATEST")
    return version


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    version = spark.read.text(f"{target}/_LATEST").first()[0]
    schema = T.StructType(RAW.fields + [T.StructField("obs_date", T.DateType())])
    return spark.read.schema(schema).parquet(version).select(*RAW_COLUMNS, "obs_date")
