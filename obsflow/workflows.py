"""Named jobs that write: ingestion, streaming drains, incremental merges, models.

Each is a function of ``(spark, data_dir)`` like those in ``obsflow.catalog``.
The stored tables in ``data_dir`` are only read: appends, checkpoints,
published messages and models go to a fresh folder of this run under the
session's shared folder, and each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import session
from obsflow.operators import messages as msg
from obsflow.operators import nearby
from obsflow.operators.asof import with_latest_before
from obsflow.plans import cleaning, day_ahead, forecasting, ingestion, modelling, smoothing
from obsflow.schemas import FOLLOWER_GROUP, RAW, RAW_COLUMNS, READING, READINGS_TOPIC
from obsflow.sources import cleaned as stored
from obsflow.sources import commits, layers, positions, queries, service, tables, warehouse
from obsflow.sources.topic import read_topic_stream
from obsflow.streaming import drain, exactly_once, live_cleaned, views

_TRAINED: dict[tuple, modelling.Trained] = {}


def _path(data_dir: str, name: str) -> str:
    return tables.table_path(data_dir, name)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_table(spark, data_dir, name)


# Service and topic -------------------------------------------------------

def fetch_current(spark: SparkSession, data_dir: str, parallel: int | None = None) -> DataFrame:
    """Request current conditions for every registered location and land the answers.

    One request per location with a 10-second timeout, spread over ``parallel``
    tasks, by default as many as the session has shuffle partitions;
    failures are rows with a NULL status.  The answers are written once and
    returned read back, so later steps never call the service again.
    """
    locations = _read(spark, data_dir, "locations")
    n = parallel or int(spark.conf.get("spark.sql.shuffle.partitions"))
    landed = session.run_dir(spark, "fetch") + "/responses"
    service.fetch_current(locations, partitions=n).write.parquet(landed)
    return spark.read.parquet(landed)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable landed responses as reading messages; return what the topic holds."""
    responses = _read(spark, data_dir, "api_responses")
    topic_dir = session.run_dir(spark, "publish") + "/topic"
    ingestion.publish_readings(responses, topic_dir)
    return spark.read.parquet(topic_dir).select("topic", "value")


def ingest_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append usable landed responses to a raw table, bypassing the topic."""
    responses = _read(spark, data_dir, "api_responses")
    base = session.run_dir(spark, "ingest_direct")
    loaded_at = ingestion.ingest_direct(spark, responses, f"{base}/raw", f"{base}/rejects")
    return ingestion.directly_loaded(ingestion.read_raw_sources(spark, [f"{base}/raw"]), loaded_at)


def _drain(spark: SparkSession, data_dir: str, name: str, **kw) -> tuple[str, drain.DrainRun]:
    session.prepare(spark)
    base = session.run_dir(spark, name)
    run = drain.drain_topic(spark, _path(data_dir, "topic_messages"), f"{base}/raw",
                            f"{base}/checkpoint", reject_path=f"{base}/rejects",
                            offsets_path=f"{base}/offsets", **kw)
    return base, run


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if session.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic from its earliest record into raw, quarantining bad messages."""
    base, _ = _drain(spark, data_dir, "ingest_stream")
    return _read_or_empty(spark, f"{base}/raw", RAW).select(*RAW_COLUMNS)


REJECTS = "partition int, offset long, value string, reason string"


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject table a drain of the whole topic fills, with each message's reason."""
    base, _ = _drain(spark, data_dir, "stream_quarantine")
    return _read_or_empty(spark, f"{base}/rejects", REJECTS)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain from the loading group's committed offsets; return the rows appended."""
    offsets = _read(spark, data_dir, "consumer_offsets")
    base, _ = _drain(spark, data_dir, "stream_resume", start_from=offsets)
    return _read_or_empty(spark, f"{base}/raw", RAW).select(*RAW_COLUMNS)


def commit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain from the loading group's positions; return all positions as the next run finds them."""
    offsets = _read(spark, data_dir, "consumer_offsets")
    base, _ = _drain(spark, data_dir, "commit_positions", start_from=offsets)
    return positions.current(offsets.unionByName(positions.read(spark, f"{base}/offsets")))


def stream_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode new messages for the follower group, with its own checkpoint, until stopped."""
    session.prepare(spark)
    base = session.run_dir(spark, "stream_follow")
    offsets = _read(spark, data_dir, "consumer_offsets")
    stream = drain.from_committed(read_topic_stream(spark, _path(data_dir, "topic_messages")),
                                  offsets, FOLLOWER_GROUP, READINGS_TOPIC)
    decoded = views.decoded_stream(stream).drop("published_at")
    q = (decoded.writeStream.format("parquet").option("path", f"{base}/decoded")
         .option("checkpointLocation", f"{base}/checkpoint")
         .trigger(processingTime="1 second").start())
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{base}/decoded")


def _stream_view(spark: SparkSession, data_dir: str, name: str, build, keys: list[str],
                 mode: str = "update") -> DataFrame:
    session.prepare(spark)
    base = session.run_dir(spark, name)
    stream = read_topic_stream(spark, _path(data_dir, "topic_messages"))
    views.run_update_log(build(stream), f"{base}/log", f"{base}/checkpoint", mode)
    return views.latest_from_log(spark, f"{base}/log", keys)


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: messages processed (and valid) with first and last offsets."""
    return _stream_view(spark, data_dir, "stream_progress", views.partition_progress,
                        ["partition"])


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and reason: messages that a drain of the topic quarantines."""
    return _stream_view(spark, data_dir, "stream_rejects", views.rejects_by_reason, ["partition", "reason"])


def stream_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest streamed reading of every city; late readings never replace newer ones."""
    return _stream_view(spark, data_dir, "stream_latest", views.latest_per_city, ["city"])


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed readings and mean temperature per city and observation hour."""
    return _stream_view(spark, data_dir, "stream_hourly", views.hourly_counts,
                        ["city", "hour_start"])


def stream_clean(spark: SparkSession, data_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """A cleaned table fed by the topic alone, in which late readings correct the means after them."""
    session.prepare(spark)
    base = session.run_dir(spark, "stream_clean")
    stream = read_topic_stream(spark, _path(data_dir, "topic_messages"), max_per_trigger=max_per_trigger)
    live_cleaned.follow(spark, stream, f"{base}/cleaned", f"{base}/checkpoint")
    return live_cleaned.read(spark, f"{base}/cleaned")


def crash_safe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic although a first run stops between writing and committing; return the rows gained.

    The first run only stages its rows.  The second one starts from the same
    committed positions, and the third one, from those it reached, adds nothing.
    """
    session.prepare(spark)
    base = session.run_dir(spark, "crash_safe")
    topic, offsets, table = _path(data_dir, "topic_messages"), _read(spark, data_dir, "consumer_offsets"), f"{base}/raw"
    exactly_once.stage(spark, exactly_once.topic_from(spark, topic, offsets), table, f"{base}/stopped")
    for run in ("second", "third"):
        exactly_once.load(spark, topic, table, f"{base}/{run}", offsets)
    return commits.read_rows(spark, table)


# Incremental maintenance -------------------------------------------------

def _batch_from_topic(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base, _ = _drain(spark, data_dir, name)
    return base, f"{base}/raw"


def affected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities a newly drained topic batch changes, and from which time."""
    raw = tables.read_raw(spark, data_dir)
    batch = msg.decoded(_read(spark, data_dir, "topic_messages"))
    return ingestion.affected_cities(raw, batch)


def _upserted(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base, batch_path = _batch_from_topic(spark, data_dir, name)
    cleaning.run_clean(tables.read_raw(spark, data_dir), f"{base}/cleaned")
    return base, batch_path


def upsert_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a drained topic batch into the cleaned table; only touched cities are written."""
    base, batch_path = _upserted(spark, data_dir, "upsert_cleaned")
    ingestion.upsert_cleaned(spark, [_path(data_dir, "weather_observations")], batch_path, f"{base}/cleaned")
    return stored.read(spark, f"{base}/cleaned")


def cleaned_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows a drained topic batch adds or changes."""
    base, batch_path = _upserted(spark, data_dir, "change_feed")
    before = stored.read(spark, f"{base}/cleaned")
    ingestion.upsert_cleaned(spark, [_path(data_dir, "weather_observations")], batch_path, f"{base}/cleaned")
    touched = ingestion.touched_cities(spark.read.schema(RAW).parquet(batch_path))
    return ingestion.change_feed(before, stored.read_last_merge(spark, f"{base}/cleaned"), touched)


def _places(spark: SparkSession, data_dir: str, name: str) -> ingestion.Places:
    base = session.run_dir(spark, name)
    return ingestion.Places(topic=[_path(data_dir, "topic_messages"), f"{base}/topic"],
                            raw=[_path(data_dir, "weather_observations"), f"{base}/raw"],
                            cleaned=f"{base}/cleaned", rejects=f"{base}/rejects",
                            positions=f"{base}/positions", checkpoint=f"{base}/checkpoint")


def refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fetched readings, drain the topic into raw, rebuild the cleaned table."""
    places = _places(spark, data_dir, "refresh_cycle")
    ingestion.refresh(spark, _read(spark, data_dir, "api_responses"), places)
    return stored.read(spark, places.cleaned)


def continued_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three refresh passes in a row, of which the second has newly fetched readings.

    The first starts at the loading group's committed positions, each other
    where the one before ended.  One row per pass says what it added.
    """
    responses = _read(spark, data_dir, "api_responses")
    offsets = _read(spark, data_dir, "consumer_offsets")
    places = _places(spark, data_dir, "continued_refresh")
    passes = []
    for number, fetched in enumerate([responses.limit(0), responses, responses.limit(0)], start=1):
        done = ingestion.refresh(spark, fetched, places, start_from=offsets)
        passes.append((number, done.published, done.loaded + done.rejected, done.loaded, done.rejected,
                       done.raw_rows, done.cleaned_rows))
    return spark.createDataFrame(passes, "pass_no int, published long, drained long, loaded long, rejected long, "
                                         "raw_rows long, cleaned_rows long")


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the raw and cleaned layers, fill both, repeat the setup; one row per table as it then stands."""
    readings = _read(spark, data_dir, "weather_observations")
    base = session.run_dir(spark, "layers")
    made = layers.create(spark, base)
    tables.append_raw(readings, made.raw)
    cleaning.run_clean(tables.read_table_at(spark, made.raw, RAW), made.cleaned)
    layers.create(spark, base)
    return layers.describe(spark, base)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct path on catalog tables: responses without a load time into raw, then the cleaned table from it.

    Both schemas are new ones of this run, so they start empty.
    """
    readings = msg.flatten(_read(spark, data_dir, "api_responses"))
    base = session.run_dir(spark, "warehouse")
    run = base.rsplit("/", 1)[1]
    places = warehouse.Warehouse(base, f"raw_{run}", f"cleaned_{run}")
    warehouse.create(spark, places)
    warehouse.insert_readings(readings.select(*READING), places)
    warehouse.rebuild_cleaned(spark, places)
    warehouse.create(spark, places)
    return spark.table(places.cleaned)


def _stored_cleaned(spark: SparkSession, data_dir: str, name: str, with_next: bool = False) -> DataFrame:
    """The cleaned table, built once in a folder of this run and read from there."""
    path = session.run_dir(spark, name) + "/weather_observations_cleaned"
    cleaning.run_clean(tables.read_raw(spark, data_dir), path, with_next)
    return stored.read_rebuild(spark, path)


def neighbour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beside each cleaned reading, the latest one of the nearest registered city that is not later."""
    locations = _read(spark, data_dir, "locations")
    readings = _stored_cleaned(spark, data_dir, "neighbours").where("city is not null and observed_at is not null")
    readings = readings.select("city", "observed_at", "temperature_c")
    nearest = nearby.nearest_places(nearby.registered_places(locations), 1).select("city", "neighbour_city")
    found = with_latest_before(readings.join(nearest, "city", "left"), readings.withColumn("neighbour_city", F.col("city")), "neighbour_city",
                               "observed_at", ["observed_at", "temperature_c"], "neighbour")
    return found.select("city", "observed_at", "temperature_c", "neighbour_city", F.col("neighbour.observed_at").alias("neighbour_observed_at"),
                        F.col("neighbour.temperature_c").alias("neighbour_temp_c"))


def query_scan(spark: SparkSession, data_dir: str, text: str = queries.MODEL_COLUMNS, parameters: dict | None = None) -> DataFrame:
    """Run a query text over the cleaned table, by default the one that loads the model's columns."""
    session.prepare(spark)
    return queries.query_table(_stored_cleaned(spark, data_dir, "query_scan"), "weather_observations_cleaned", text, parameters)


def compact_raw_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw into folders by observation date; return the new version read back."""
    raw = tables.read_raw(spark, data_dir)
    target = session.run_dir(spark, "compact") + "/weather_observations"
    ingestion.compact_by_day(raw, target)
    return ingestion.read_compacted(spark, target)


# Forecasting -------------------------------------------------------------

def _trained(spark: SparkSession, data_dir: str, order: str = "series") -> modelling.Trained:
    session.prepare(spark)
    raw = tables.read_raw(spark, data_dir)
    key = (spark.sparkContext.applicationId, session.files_state(spark, raw.inputFiles()), order)
    if key not in _TRAINED:
        base = session.run_dir(spark, "model")
        cleaning.run_clean(raw, f"{base}/cleaned", with_next=True)
        _TRAINED[key] = modelling.train(stored.read_rebuild(spark, f"{base}/cleaned"), f"{base}/forest", order)
    return _TRAINED[key]


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 in city-then-time order, fit the forest, compare with persistence."""
    return modelling.evaluation(spark, _trained(spark, data_dir, "series"))


def time_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_and_evaluate, with the chronological split across cities."""
    return modelling.evaluation(spark, _trained(spark, data_dir, "time"))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest on the training rows; one summary row per tree."""
    return modelling.tree_summary(_trained(spark, data_dir, "series"))


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and persistence predictions for the complete held-out rows."""
    s = _trained(spark, data_dir, "series").scored_test()
    return s.select("city", "observed_at", "target_next_temp", "baseline_pred", "model_pred")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forest with its feature order, reload it, compare predictions."""
    return modelling.roundtrip(_trained(spark, data_dir, "series"))


def model_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: forest and persistence errors on the held-out rows."""
    return modelling.metrics_by_city(_trained(spark, data_dir, "series"))


def forecast_horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and persistence errors by hours to the next reading."""
    return modelling.metrics_by_horizon(_trained(spark, data_dir, "series"))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quarter but the first, a forest fitted on all earlier ones against persistence."""
    session.prepare(spark)
    base = session.run_dir(spark, "walk_forward")
    cleaning.run_clean(tables.read_raw(spark, data_dir), f"{base}/cleaned")
    return modelling.walk_forward(stored.read(spark, f"{base}/cleaned"), f"{base}/features")


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's forecasts for the latest fifth of the readings, each with a range that should hold 80 % of targets."""
    t = _trained(spark, data_dir, "time")
    part = lambda name: t.split.where((F.col("split") == name) & F.col("complete"))
    scored = forecasting.predict_ranges(t.model, part("train"), part("test"))
    return scored.select("city", "observed_at", "target_next_temp", "model_pred", "low_temp", "high_temp")


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and persistence forecasts of the temperature 24 hours later, for the latest fifth of the readings."""
    cleaned = _stored_cleaned(spark, data_dir, "day_ahead")
    return day_ahead.forecast_day_ahead(cleaned, session.run_dir(spark, "day_ahead_model"))


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of exponentially smoothed forecasts for ten weights, the best of which is chosen on earlier readings."""
    session.prepare(spark)
    session.ship_package(spark)
    return smoothing.scored_weights(_stored_cleaned(spark, data_dir, "smoothed", with_next=True))


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's next temperature, forecast from its latest complete reading."""
    t = _trained(spark, data_dir, "series")
    return modelling.forecast_latest(t.readings, t)
