"""Load a topic so that no crash loses a message or loads it twice.

A run reads from the group's committed positions.  Each micro-batch is staged
in folders named by the query and the batch; when all is read, one commit makes
them visible and moves the positions (see ``sources.commits``).  A run that was
stopped can be repeated in two ways.  With its checkpoint it continues, and a
batch that was already staged is not written again.  With a new checkpoint it
reads again from the committed positions, and what the stopped run staged never counts.
Messages without a partition have no position, so for them only the checkpoint counts.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.messages import checked
from obsflow.schemas import LOADER_GROUP, RAW, READINGS_TOPIC, REJECTS
from obsflow.session import folder_names, path_exists
from obsflow.sources import commits
from obsflow.sources.topic import read_topic_stream
from obsflow.streaming.drain import from_committed, outcomes, raw_rows


def _query_folder(spark: SparkSession, table: str, checkpoint: str) -> str:
    """Where the query that owns ``checkpoint`` stages its batches."""
    return f"{table}/staged/{json.loads(spark.read.text(f'{checkpoint}/metadata').first()[0])['id']}"


def staged(spark: SparkSession, table: str, checkpoint: str) -> dict[int, str]:
    """The complete folder of each micro-batch that the query has written."""
    base, found = _query_folder(spark, table, checkpoint), {}
    for batch in folder_names(spark, base):
        for attempt in folder_names(spark, f"{base}/{batch}"):
            # The rows are written last.
            if path_exists(spark, f"{base}/{batch}/{attempt}/rows/_SUCCESS"):
                found[int(batch)] = f"{base}/{batch}/{attempt}"
    return found


def stage(spark: SparkSession, topic_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Write everything available, without making it visible."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in staged(spark, table, checkpoint):
            return
        target = f"{_query_folder(spark, table, checkpoint)}/{batch_id}/{uuid.uuid4().hex}"
        messages = outcomes(checked(batch)).persist()
        try:
            (messages.where(F.col("reason").isNotNull()).select(*REJECTS.names).write.parquet(f"{target}/rejects"))
            raw_rows(messages).select(*[F.col(f.name).cast(f.dataType) for f in RAW.fields]).write.parquet(f"{target}/rows")
        finally:
            messages.unpersist()

    query = topic_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def publish(spark: SparkSession, table: str, checkpoint: str, group_id: str, topic: str) -> int:
    """Commit the staged batches that aren't committed yet; returns how many."""
    known = set(commits.folders(spark, table))
    new = [folder for _, folder in sorted(staged(spark, table, checkpoint).items()) if folder not in known]
    if new:
        rows = spark.read.schema(RAW).parquet(*[f"{f}/rows" for f in new]).select(F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"))
        rejects = spark.read.schema(REJECTS).parquet(*[f"{f}/rejects" for f in new]).select("partition", "offset")
        reached = rows.unionByName(rejects).where("partition is not null").groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()
        commits.commit(spark, table, group_id, topic, {r["partition"]: r["next"] for r in reached}, new)
    return len(new)


def topic_from(spark: SparkSession, places: str | list[str], committed: DataFrame, group_id: str = LOADER_GROUP, topic: str = READINGS_TOPIC,
               max_per_trigger: int | None = None) -> DataFrame:
    """The messages of a stored topic from a group's committed positions on."""
    streams = [read_topic_stream(spark, place, max_per_trigger=max_per_trigger) for place in ([places] if isinstance(places, str) else places)]
    return from_committed(reduce(DataFrame.unionByName, streams), committed, group_id, topic)


def load(spark: SparkSession, places: str | list[str], table: str, checkpoint: str, start_from: DataFrame, group_id: str = LOADER_GROUP,
         topic: str = READINGS_TOPIC, max_per_trigger: int | None = None) -> int:
    """Load all messages after the committed positions into ``table``; returns the number of micro-batches.

    ``start_from`` holds earlier positions; those committed with ``table`` go
    on from them.  One run of a group may load a table at a time.
    """
    committed = start_from.unionByName(commits.read_positions(spark, table))
    stage(spark, topic_from(spark, places, committed, group_id, topic, max_per_trigger), table, checkpoint)
    return publish(spark, table, checkpoint, group_id, topic)
