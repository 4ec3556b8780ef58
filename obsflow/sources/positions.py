"""Where each reader group stands in a topic.

A table of positions has one row per group, topic and partition with the next
offset to read.  Runs append the positions they reached; where several rows
name one partition, the greatest offset holds, with the time it was first
committed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import OFFSETS
from obsflow.session import path_exists

PARTITION = ["group_id", "topic", "partition"]
_EARLIEST = -2


def current(committed: DataFrame) -> DataFrame:
    """One row per group, topic and partition."""
    reached = committed.groupBy(*PARTITION, "committed_offset").agg(F.min("committed_at").alias("committed_at"))
    return (reached.groupBy(*PARTITION).agg(F.max(F.struct("committed_offset", "committed_at")).alias("_last"))
            .select(*PARTITION, "_last.committed_offset", "_last.committed_at"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """All committed positions at ``path``; none if nothing was committed yet."""
    return spark.read.schema(OFFSETS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], OFFSETS)


def commit(spark: SparkSession, path: str, group_id: str, topic: str, next_offsets: dict[int, int]) -> None:
    """Append the next offset of each partition that a run has read."""
    if next_offsets:
        rows = spark.createDataFrame(sorted(next_offsets.items()), "partition int, committed_offset long")
        (rows.select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "committed_offset",
                     F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(path))


def starting_offsets(committed: DataFrame, group_id: str, topic: str, partitions: int) -> str:
    """The positions as Kafka's ``startingOffsets`` option; other partitions start at the earliest offset."""
    rows = current(committed).where((F.col("group_id") == group_id) & (F.col("topic") == topic)).collect()
    known = {r["partition"]: r["committed_offset"] for r in rows}
    return json.dumps({topic: {str(p): known.get(p, _EARLIEST) for p in range(partitions)}})


def lag(committed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group, topic and partition: the messages still unread and the oldest one's time.

    A group that never committed a partition has all its messages unread.
    """
    committed = current(committed)
    partitions = messages.select("topic", "partition").distinct()
    readers = (committed.select("group_id", "topic").distinct().join(partitions, "topic").select(*PARTITION)
               .union(committed.select(*PARTITION)).distinct()
               .join(committed.select(*PARTITION, "committed_offset"), PARTITION, "left"))
    unread = (messages.select("topic", "partition", "offset", "published_at").join(readers, ["topic", "partition"])
              .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
              .groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("unread_messages"),
                                       F.min("published_at").alias("oldest_unread_at")))
    return (readers.join(unread, PARTITION, "left")
            .select(*PARTITION, "committed_offset",
                    F.coalesce("unread_messages", F.lit(0)).cast("long").alias("unread_messages"), "oldest_unread_at"))
