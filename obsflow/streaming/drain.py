"""Drain the readings topic into the raw table.

A checkpointed query reads the topic from its earliest record (or from a
reader group's committed offsets) and, per micro-batch, appends the valid
readings to raw, diverts invalid messages to a reject table with their
reason (or fails the batch uncommitted).  Progress is committed by the
checkpoint only after the writes, so a rerun with nothing new adds nothing,
and a crash between write and commit replays at most that batch - the copies
are left for the rebuild's deduplication.  When all is read, the group's
positions are committed for runs that start without the checkpoint.  Late
readings are appended like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import messages as M
from obsflow.functions.timefeatures import load_time
from obsflow.operators.messages import DECODED, checked
from obsflow.schemas import LOADER_GROUP, RAW, READINGS_TOPIC
from obsflow.sources import positions
from obsflow.sources.topic import read_topic_stream


class InvalidMessages(ValueError):
    """A micro-batch held messages that cannot be loaded and quarantine is off."""


@dataclass
class DrainRun:
    """What one run read; ``next_offsets`` is the position it reached per partition."""

    loaded: int = 0
    rejected: int = 0
    next_offsets: dict[int, int] = field(default_factory=dict)


def from_committed(stream: DataFrame, offsets: DataFrame, group_id: str,
                   topic: str) -> DataFrame:
    """Keep records at or after the group's committed offset of their partition.

    Partitions the group never committed start at their earliest record, and
    records of a stored topic that have no partition are all kept.
    That side has one row per partition, so it is joined by broadcast.
    """
    committed = (offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
                 .groupBy("partition").agg(F.max("committed_offset").alias("_from")))
    return (stream.join(F.broadcast(committed), "partition", "left")
            .where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
            .drop("_from"))


def outcomes(checked_messages: DataFrame) -> DataFrame:
    """Of each checked message its place, why it can't be loaded, and its reading or, for the quarantine, its text.

    This is all that the tables need, and a fraction of what the checks look at.
    """
    loadable, cols = F.col("reason").isNull(), M.decoded_columns()
    return checked_messages.select("partition", "offset", "reason", F.when(~loadable, F.col("value")).alias("value"),
                                   *[F.when(loadable, cols[k]).alias(k) for k in DECODED])


def raw_rows(found: DataFrame) -> DataFrame:
    """Raw-table rows for the valid messages among ``outcomes``."""
    return found.where(F.col("reason").isNull()).select(
        *DECODED, load_time().alias("ingested_at"), F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"))


def drain(spark: SparkSession, topic_stream: DataFrame, raw_path: str, checkpoint: str,
          reject_path: str | None = None, on_error: str = "quarantine",
          available_now: bool = True) -> DrainRun:
    """Process everything available, then stop (or keep polling with ``available_now=False``)."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    run = DrainRun()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        c = outcomes(checked(batch)).persist()
        try:
            bad = c.where(F.col("reason").isNotNull())
            if on_error == "fail" and not bad.isEmpty():
                raise InvalidMessages(f"batch {batch_id} holds invalid messages")
            rows = raw_rows(c)
            rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW.fields]) \
                .write.mode("append").parquet(raw_path)
            if reject_path is not None:
                (bad.select("partition", "offset", "value", "reason")
                 .write.mode("append").parquet(reject_path))
            read = c.groupBy("partition").agg((F.max("offset") + 1).alias("next"), F.count("reason").alias("rejected"),
                                              F.count(F.lit(1)).alias("messages"))
            for r in read.collect():
                run.loaded += r["messages"] - r["rejected"]
                run.rejected += r["rejected"]
                if r["partition"] is not None:
                    run.next_offsets[r["partition"]] = max(r["next"], run.next_offsets.get(r["partition"], 0))
        finally:
            c.unpersist()

    writer = (topic_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    return run


def drain_topic(spark: SparkSession, topic_locations: str | list[str], raw_path: str, checkpoint: str,
                reject_path: str | None = None, offsets_path: str | None = None,
                on_error: str = "quarantine", start_from: DataFrame | None = None,
                group_id: str = LOADER_GROUP, topic: str = READINGS_TOPIC, fmt: str = "parquet",
                options: dict[str, str] | None = None, max_per_trigger: int | None = None) -> DrainRun:
    """Drain a topic, stored in one or more places, into ``raw_path``.

    ``start_from`` holds committed positions; the positions reached are
    appended to ``offsets_path``.  ``options`` go to the source, such as
    Kafka's ``kafka.bootstrap.servers`` and ``startingOffsets`` (see
    ``positions.starting_offsets``).  ``max_per_trigger`` bounds a micro-batch,
    in files of a stored topic or records of Kafka.
    """
    places = [topic_locations] if isinstance(topic_locations, str) else topic_locations
    streams = [read_topic_stream(spark, place, fmt, options, max_per_trigger) for place in places]
    stream = reduce(DataFrame.unionByName, streams)
    if start_from is not None:
        stream = from_committed(stream, start_from, group_id, topic)
    run = drain(spark, stream, raw_path, checkpoint, reject_path, on_error)
    if offsets_path is not None:
        positions.commit(spark, offsets_path, group_id, topic, run.next_offsets)
    return run
