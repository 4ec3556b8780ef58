"""Write-side jobs: incremental merge equals a rebuild; compaction keeps every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obsflow import catalog, workflows
from obsflow.operators import messages as msg
from obsflow.plans import cleaning, ingestion
from obsflow.schemas import CLEANED_COLUMNS, LOADER_GROUP, RAW_COLUMNS
from obsflow.sources import cleaned as stored
from obsflow.sources import tables, topic
from obsflow.streaming import drain

from .conftest import assert_same_rows, folder, normalise


def rows(df, cols):
    return normalise(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def data_dir():
    return folder("sf0.001")


def test_upsert_equals_full_rebuild(spark, data_dir):
    merged = workflows.upsert_cleaned(spark, data_dir)
    raw = tables.read_raw(spark, data_dir)
    # The drained batch shares one load time later than every stored row.
    batch = (msg.decoded(tables.read_table(spark, data_dir, "topic_messages"))
             .select(*[c for c in RAW_COLUMNS if c not in ("ingested_at", "topic_partition",
                                                           "topic_offset")],
                     F.lit("2100-01-01 00:00:00").cast("timestamp_ntz").alias("ingested_at"),
                     F.col("partition").alias("topic_partition"),
                     F.col("offset").alias("topic_offset")))
    rebuilt = cleaning.cleaned_frame(raw.unionByName(batch))
    cols = [c for c in CLEANED_COLUMNS if c != "ingested_at"]
    assert_same_rows(rows(merged, cols), rows(rebuilt, cols))


def test_compaction_keeps_rows(spark, data_dir):
    out = workflows.compact_raw_by_day(spark, data_dir)
    raw = tables.read_raw(spark, data_dir)
    assert_same_rows(rows(out, RAW_COLUMNS), rows(raw, RAW_COLUMNS))
    bad = out.where(~F.col("obs_date").eqNullSafe(F.to_date("observed_at"))).count()
    assert bad == 0


def test_affected_cities_brute_force(spark, data_dir):
    got = {r["city"]: (r["new_readings"], r["rebuild_from"])
           for r in workflows.affected_cities(spark, data_dir).collect()}
    raw_keys = {(r[0], r[1]) for r in tables.read_raw(spark, data_dir)
                .select("city", "observed_at").collect()}
    new = {}
    for r in catalog.decode_messages(spark, data_dir).collect():
        key = (r["city"], r["observed_at"])
        if r["city"] is not None and key not in raw_keys:
            new.setdefault(r["city"], set()).add(r["observed_at"])
    want = {c: (len(ts), None if None in ts else min(ts)) for c, ts in new.items()}
    assert got == want


def test_ingest_direct_rows(spark, data_dir):
    out = workflows.ingest_direct(spark, data_dir)
    flat = catalog.flatten_response(spark, data_dir)
    assert out.count() == flat.count()
    r = out.agg(F.countDistinct("ingested_at").alias("n"),
                F.count(F.when(F.col("topic_partition").isNotNull(), 1)).alias("p")).first()
    assert (r["n"], r["p"]) == (1, 0)


def test_refresh_cycle_keeps_existing_copies(spark, data_dir):
    cleaned = workflows.refresh_cycle(spark, data_dir)
    before = catalog.clean_observations(spark, data_dir)
    assert cleaned.select("city", "observed_at").distinct().count() == cleaned.count()
    # Keys present before keep their existing (earliest) copy.
    joined = before.alias("b").join(cleaned.alias("a"), ["city", "observed_at"])
    assert joined.where(~F.col("a.ingested_at").eqNullSafe(F.col("b.ingested_at"))).count() == 0


def test_direct_and_streamed_rows_share_the_raw_table(spark, data_dir, tmp_path):
    responses = spark.read.parquet(f"{data_dir}/api_responses.parquet")
    for order in ("direct first", "stream first"):
        raw = str(tmp_path / order.replace(" ", "_"))
        steps = [lambda: ingestion.ingest_direct(spark, responses, raw, f"{raw}_rejects"),
                 lambda: drain.drain_topic(spark, f"{data_dir}/topic_messages.parquet", raw, f"{raw}_checkpoint",
                                           reject_path=f"{raw}_topic_rejects")]
        results = [step() for step in (steps if order == "direct first" else steps[::-1])]
        loaded_at = results[0 if order == "direct first" else 1]
        rows = ingestion.read_raw_sources(spark, [raw])
        direct, streamed = rows.where("topic_partition is null").count(), rows.where("topic_partition is not null").count()
        assert direct == ingestion.directly_loaded(rows, loaded_at).count() > 0
        assert streamed > 0


def test_published_values_follow_the_stored_topic(spark, data_dir, tmp_path):
    responses = spark.read.parquet(f"{data_dir}/api_responses.parquet")
    expected = sorted(r["value"] for r in ingestion.reading_messages(responses).collect())
    location = str(tmp_path / "topic")
    for times in (1, 2):
        ingestion.publish_readings(responses, location)
        stored = topic.read_topic(spark, location)
        assert sorted(r["value"] for r in stored.collect()) == sorted(expected * times)
        assert stored.where("topic = 'weather-readings' and key is null and partition is null and published_at is not null").count() == len(expected) * times


def files_below(path):
    return {p: p.read_bytes() for p in path.rglob("*.parquet")}


def test_merge_writes_only_touched_cities(spark, data_dir, tmp_path):
    raw = tables.read_raw(spark, data_dir)
    city = raw.where("city is not null").first()["city"]
    # A made-up batch: one new reading of a single city.
    batch = raw.where(F.col("city") == city).limit(1).withColumn("observed_at", F.lit("2031-01-01 00:00:00").cast("timestamp_ntz"))
    batch.write.parquet(str(tmp_path / "batch"))
    path = tmp_path / "cleaned"
    cleaning.run_clean(raw, str(path))
    before = files_below(path)
    ingestion.upsert_cleaned(spark, [f"{data_dir}/weather_observations.parquet"], str(tmp_path / "batch"), str(path))
    after = files_below(path)
    assert {p: after[p] for p in before} == before
    new = spark.read.parquet(*[str(p) for p in after.keys() - before.keys()])
    assert [r["city"] for r in new.select("city").distinct().collect()] == [city]
    rebuilt = cleaning.cleaned_frame(raw.unionByName(batch))
    assert_same_rows(rows(stored.read(spark, str(path)), CLEANED_COLUMNS), rows(rebuilt, CLEANED_COLUMNS))


def test_passes_continue_and_a_failed_one_keeps_the_table(spark, data_dir, tmp_path):
    first, second, third = workflows.continued_refresh(spark, data_dir).orderBy("pass_no").collect()
    assert first["published"] == 0 < first["drained"]
    assert second["published"] == second["drained"] == second["loaded"] > 0
    assert third["drained"] == 0
    assert (third["raw_rows"], third["cleaned_rows"]) == (second["raw_rows"], second["cleaned_rows"])

    path = str(tmp_path / "cleaned")
    raw = tables.read_raw(spark, data_dir)
    cleaning.run_clean(raw, path)
    kept = stored.read(spark, path).count()
    failing = raw.withColumn("temperature_c", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        cleaning.run_clean(failing, path)
    assert stored.read(spark, path).count() == kept


def test_layers_survive_a_second_setup(spark, data_dir):
    counts = {r["layer"]: r["row_count"] for r in workflows.create_layers(spark, data_dir).collect()}
    raw = tables.read_raw(spark, data_dir)
    assert counts == {"raw": raw.count(), "cleaned": raw.select("city", "observed_at").distinct().count()}


def test_stream_views_agree_with_the_batch_checks(spark, data_dir):
    data_dir = folder("sf0.01")
    checks = catalog.validate_messages(spark, data_dir)
    want = checks.where("not valid").groupBy("partition", "reason").count()
    got = workflows.stream_rejects_by_reason(spark, data_dir)
    assert rows(got, got.columns) == rows(want, want.columns)
    want = checks.groupBy("partition").agg(F.count("*"), F.count_if("valid"), F.min("offset"), F.max("offset"))
    assert rows(workflows.stream_progress(spark, data_dir), ["partition", "messages", "valid_messages", "first_offset",
                                                             "last_offset"]) == rows(want, want.columns)


def test_positions_after_the_drain(spark, data_dir):
    ends = {r[0]: r[1] for r in tables.read_table(spark, data_dir, "topic_messages")
            .groupBy("partition").agg(F.max("offset") + 1).collect()}
    before = {(r["group_id"], r["partition"]): r["committed_offset"]
              for r in tables.read_table(spark, data_dir, "consumer_offsets").collect()}
    after = {(r["group_id"], r["partition"]): r["committed_offset"]
             for r in workflows.commit_positions(spark, data_dir).collect()}
    loader = {(LOADER_GROUP, p): max(end, before.get((LOADER_GROUP, p), 0)) for p, end in ends.items()}
    assert after == before | loader


def test_merges_replace_cities_and_the_last_one_can_be_read_alone(spark, tmp_path):
    # Made-up rows: a rebuild and two merges, of which the second replaces cities of both.
    def rows(**found):
        made = [(None if city == "unnamed" else city, float(temperature)) for city, temperature in found.items()]
        typed = spark.createDataFrame(made, "city string, temperature_c double")
        return typed.select("*", *[F.lit(None).cast("string").alias(c) for c in CLEANED_COLUMNS if c not in typed.columns])

    def found(table):
        return sorted((r["city"] or "", r["temperature_c"]) for r in table.collect())

    path = str(tmp_path / "cleaned")
    stored.write_rebuild(rows(a=1, b=1, c=1, unnamed=1), path)
    stored.write_merge(rows(b=2, c=2), path)
    stored.write_merge(rows(c=3, unnamed=3), path)
    assert found(stored.read(spark, path)) == [("", 3.0), ("a", 1.0), ("b", 2.0), ("c", 3.0)]
    assert found(stored.read_last_merge(spark, path)) == [("", 3.0), ("c", 3.0)]
