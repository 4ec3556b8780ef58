"""The cleaned table kept current while messages stream in.

Spark keeps each city's readings as state, in one entry per ``SPAN`` of time, so a
message costs the same however long the city's history is.  A new reading, also a late
one, is put in its place in time; it and the two readings after it, whose
rolling means it enters, are written again.  Every micro-batch appends the rows
it changed, and the table is the last version of each reading.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from obsflow.functions import messages as M
from obsflow.functions.codes import describe_code
from obsflow.operators.messages import DECODED, checked
from obsflow.plans.cleaning import rolling_expr
from obsflow.schemas import READING
from obsflow.session import prepare, ship_package
from obsflow.streaming.views import latest_from_log

#: Every entry costs a trip to the state store and back, every late reading rewrites one.
SPAN = 30 * 86_400_000_000
#: Stands for a missing time, which comes before all others.
NO_TIME = -(1 << 62)
LAGS = 2
#: What is kept of a reading: its time, then what decides between copies, then its values.
VALUES = ["at", "published", "partition", "offset", "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_code"]
ENTRY = ", ".join(f"{name} array<{kind}>" for name, kind in zip(VALUES, ["bigint", "bigint", "int", "bigint", "double", "double", "double", "int"]))
OUTPUT = ("city string, at bigint, published bigint, partition int, offset bigint, temperature_c double, humidity_pct double, wind_speed_kmh double, "
          "weather_code int, before1 double, before2 double, value string, reason string")
Changed = Row(*[column.split()[0] for column in OUTPUT.split(", ")])
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _published(reading: tuple) -> list[int]:
    """What decides between copies; a missing partition or offset comes first."""
    return [-1 if x is None else x for x in reading[1:4]]


class Series:
    """A city's readings in time order, loaded from the state a span at a time."""

    def __init__(self, spans: Any, readings: Any):
        self.state, self.readings = spans, readings
        self.spans: list[int] = list(spans.get()[0]) if spans.exists() else []
        self.stored = set(self.spans)
        self.loaded: dict[int, list[tuple]] = {}
        self.changed: set[int] = set()

    def span(self, number: int) -> list[tuple]:
        if number not in self.loaded:
            self.loaded[number] = [tuple(r) for r in zip(*self.readings.getValue((number,)))] if number in self.stored else []
        return self.loaded[number]

    def put(self, reading: tuple) -> bool:
        """Add a reading, or replace its copy if that was published later; says whether anything changed."""
        number = reading[0] // SPAN
        rows = self.span(number)
        i = bisect_left(rows, reading[0], key=lambda r: r[0])
        if i < len(rows) and rows[i][0] == reading[0]:
            if _published(rows[i]) <= _published(reading):
                return False
            rows[i] = reading
        else:
            rows.insert(i, reading)
            if len(rows) == 1:
                insort(self.spans, number)
        self.changed.add(number)
        return True

    def around(self, at: int, step: int, count: int) -> list[tuple]:
        """Up to ``count`` readings after (``step`` 1) or before (-1) the one at ``at``, nearest first."""
        place, found = bisect_left(self.spans, at // SPAN), []
        i = bisect_left(self.span(at // SPAN), at, key=lambda r: r[0]) + step
        while len(found) < count:
            rows = self.span(self.spans[place])
            if 0 <= i < len(rows):
                found.append(rows[i])
                i += step
                continue
            place += step
            if not 0 <= place < len(self.spans):
                break
            i = 0 if step > 0 else len(self.span(self.spans[place])) - 1
        return found

    def save(self) -> None:
        for number in self.changed:
            self.readings.updateValue((number,), tuple(list(column) for column in zip(*self.loaded[number])))
        if self.changed:
            self.state.update((self.spans,))


class CityReadings(StatefulProcessor):
    """Puts a micro-batch's readings of one city in place and returns the rows this changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spans = handle.getValueState("spans", "spans array<bigint>")
        self.readings = handle.getMapState("readings_by_span", "span bigint", ENTRY)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        series, touched, city = None, set(), None
        for row in rows:
            if row["reason"] is not None:
                # Messages that can't be loaded pass through to the quarantine.
                yield Changed(None, None, None, row["partition"], row["offset"], *[None] * 6, row["value"], row["reason"])
                continue
            series = series or Series(self.spans, self.readings)
            city = row["city"]
            if series.put(tuple(row[name] for name in VALUES)):
                touched.add(row["at"])
        if touched:
            changed = {at: None for at in touched}
            for at in touched:
                changed |= {later[0]: None for later in series.around(at, 1, LAGS)}
            for at in changed:
                near = series.span(at // SPAN)
                reading = near[bisect_left(near, at, key=lambda r: r[0])]
                before = [r[4] for r in series.around(at, -1, LAGS)]
                yield Changed(city, *reading, *before, *[None] * (LAGS - len(before)), None, None)
            series.save()

    def close(self) -> None:
        pass


def changes(topic_stream: DataFrame) -> DataFrame:
    """Stream of cleaned rows that are new or differ, and of messages that can't be loaded (with ``reason``)."""
    values = M.decoded_columns()
    rows = checked(topic_stream).select(
        "partition", "offset", F.unix_micros("published_at").alias("published"), *[values[c].alias(c) for c in DECODED],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason")
    at = F.coalesce(F.unix_micros(F.col("observed_at").cast("timestamp")), F.lit(NO_TIME))
    # Bad messages need no series; they are spread over keys of their own.
    spread = F.when(F.col("reason").isNotNull(), F.pmod(F.xxhash64("value"), F.lit(64))).otherwise(-1)
    found = (rows.withColumns({"at": at, "series": F.coalesce("city", F.lit("")), "unnamed": F.col("city").isNull(), "spread": spread})
             .groupBy("series", "unnamed", "spread").transformWithState(CityReadings(), OUTPUT, "Update", "None"))
    return (found.withColumn("observed_at", F.when(F.col("at") != NO_TIME, F.timestamp_micros("at").cast("timestamp_ntz")))
            .withColumn("weather_description", describe_code(F.col("weather_code")))
            .withColumns({f"_prev{n}": F.struct(F.col(f"before{n}").alias("temperature_c")) for n in range(1, LAGS + 1)})
            .withColumn("temp_rolling_avg_c", rolling_expr(LAGS)))


COLUMNS = [*READING, "weather_description", "temp_rolling_avg_c", "partition", "offset"]


def follow(spark: SparkSession, topic_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Bring the table at ``table`` up to date with everything the stream has, then stop; can be repeated."""
    prepare(spark)
    ship_package(spark)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where("reason is null").select(*COLUMNS, F.lit(batch_id).cast("long").alias("_batch")).write.mode("append").parquet(f"{table}/rows")
            batch.where("reason is not null").select("partition", "offset", "value", "reason").write.mode("append").parquet(f"{table}/rejects")
        finally:
            batch.unpersist()

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (changes(topic_stream).writeStream.outputMode("update").foreachBatch(append)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(PROVIDER, before)
    query.awaitTermination()


def read(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned table as the last micro-batch left it."""
    return latest_from_log(spark, f"{table}/rows", ["city", "observed_at"])


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Messages that couldn't be loaded, with their reason, once each."""
    return spark.read.parquet(f"{table}/rejects").dropDuplicates(["partition", "offset"])
