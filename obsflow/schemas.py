"""Table schemas and column groups shared by all jobs."""

from pyspark.sql import types as T

KEY = ["city", "observed_at"]
MEASURES = ["temperature_c", "humidity_pct", "wind_speed_kmh"]
READING = ["city", "observed_at", "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_code"]
RAW_COLUMNS = READING + ["ingested_at", "topic_partition", "topic_offset"]
CLEANED_COLUMNS = READING + ["ingested_at", "weather_description", "temp_rolling_avg_c"]
FEATURES = ["temperature_c", "humidity_pct", "wind_speed_kmh", "temp_rolling_avg_c",
            "hour_sin", "hour_cos"]
LABEL = "target_next_temp"
NEXT_TIME = "next_observed_at"

RAW = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("wind_speed_kmh", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
])

TOPIC = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

READINGS_TOPIC = "weather-readings"
LOADER_GROUP = "weather-consumer-group"
FOLLOWER_GROUP = "readings-follower"
