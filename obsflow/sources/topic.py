"""The readings topic: publish, read as a batch, read as a stream.

Offline, a topic is a folder of Parquet files with Kafka's record columns
(``topic, partition, offset, key, value, published_at``), of which those that
a file lacks are NULL; a single stored Parquet file works too.  With ``fmt="kafka"`` the same functions use Spark's
Kafka source and sink (the connector must be on the classpath) and decode
``key``/``value`` from bytes to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import READINGS_TOPIC, TOPIC
from obsflow.session import is_file


def _stream_path(spark: SparkSession, location: str) -> str:
    """File streams read folders or globs; a single file becomes a one-file glob."""
    if location.endswith(".parquet") and is_file(spark, location):
        return location[:-1] + "[" + location[-1] + "]"
    return location


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset",
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     F.col("timestamp").alias("published_at"))


def read_topic(spark: SparkSession, location: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """All records of the topic as a batch DataFrame."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        return _from_kafka(reader.option("subscribe", location)
                           .option("startingOffsets", "earliest").load())
    return spark.read.schema(TOPIC).parquet(location)


def read_topic_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, from its earliest record unless ``options`` say otherwise.

    ``max_per_trigger`` bounds a micro-batch, in files or in Kafka's records.
    A stored file may be readable by one task only, so its messages are spread
    over all tasks before anything looks into them.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**(options or {}))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return _from_kafka(reader.option("subscribe", location).load())
    reader = spark.readStream.schema(TOPIC)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    # Published messages have no place in a stored topic; their text spreads them.
    return reader.parquet(_stream_path(spark, location)).repartition("partition", "offset", "value")


def publish(messages: DataFrame, location: str, topic: str = READINGS_TOPIC,
            fmt: str = "parquet", options: dict[str, str] | None = None) -> int:
    """Append unkeyed messages (a ``value`` column) to the topic and wait for delivery.

    The write is synchronous: it returns once every record is stored and
    raises if any write fails.  Kafka gives its records a partition and an
    offset; in a stored topic they have none, and readers keep track of the
    files they have read in their checkpoint.  Returns how many messages were
    published.
    """
    sent = Observation("published")
    messages = messages.observe(sent, F.count(F.lit(1)).alias("messages"))
    if fmt == "kafka":
        (messages.select(F.col("value").cast("string"))
         .write.format("kafka").options(**(options or {})).option("topic", topic).save())
    else:
        (messages.select(F.lit(topic).alias("topic"), "value", F.current_timestamp().alias("published_at"))
         .write.mode("append").parquet(location))
    return sent.get["messages"]
