"""Appends that become visible together with the topic positions they reach.

Writers put rows in folders that no reader looks at.  One small record then
names these folders and the next offset of each partition.  Rows and positions
are thus committed at once: after a crash before that record the rows don't
count, and the next run starts from the positions before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.schemas import OFFSETS, RAW, REJECTS
from obsflow.session import folder_names, path_exists

RECORD = "group_id string, topic string, next_offsets map<int, bigint>, folders array<string>, committed_at timestamp"


def _complete(spark: SparkSession, table: str) -> list[str]:
    """Folders of the complete records, oldest first."""
    numbers = sorted(int(n) for n in folder_names(spark, f"{table}/commits") if n.isdigit())
    return [f for f in (f"{table}/commits/{n}" for n in numbers) if path_exists(spark, f"{f}/_SUCCESS")]


def records(spark: SparkSession, table: str) -> DataFrame:
    """One row per commit."""
    found = _complete(spark, table)
    return spark.read.schema(RECORD).parquet(*found) if found else spark.createDataFrame([], RECORD)


def folders(spark: SparkSession, table: str) -> list[str]:
    """Committed folders, one per micro-batch that was loaded."""
    return [f for r in records(spark, table).select("folders").collect() for f in r["folders"]]


def commit(spark: SparkSession, table: str, group_id: str, topic: str, next_offsets: dict[int, int], loaded: list[str]) -> None:
    """Make the rows in ``loaded`` visible and ``next_offsets`` the group's positions; fails if another commit came first."""
    number = 1 + max((int(n) for n in folder_names(spark, f"{table}/commits") if n.isdigit()), default=0)
    row = spark.createDataFrame([(group_id, topic, next_offsets, loaded)], RECORD.rsplit(",", 1)[0])
    row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.parquet(f"{table}/commits/{number}")


def _read(spark: SparkSession, table: str, part: str, schema: T.StructType) -> DataFrame:
    found = [f"{f}/{part}" for f in folders(spark, table)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows of the raw table."""
    return _read(spark, table, "rows", RAW)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Committed messages that could not be loaded, with their reason."""
    return _read(spark, table, "rejects", REJECTS)


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    """Positions that the commits reached, in the form of committed offsets."""
    return (records(spark, table).select("group_id", "topic", F.explode("next_offsets").alias("partition", "committed_offset"), "committed_at")
            .select(*OFFSETS.names))
