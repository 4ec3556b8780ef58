"""Message validation, decoding, encoding and response flattening on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from obsflow.functions import messages as M
from obsflow.operators import messages as msg
from obsflow.schemas import TOPIC

GOOD = ('{"city": "A", "observed_at": "2026-08-01T12:15", "temperature_c": 30.5, '
        '"humidity_pct": 70, "wind_speed_kmh": 3.2, "weather_code": 3}')

# Each case: message text made up for the test, expected reason (None = valid).
CASES = [
    (GOOD, None),
    (GOOD.replace("}", ', "source": "backfill"}'), None),
    (GOOD.replace("30.5", "null"), None),
    (GOOD.replace("30.5", "NaN"), None),
    (GOOD.replace('"weather_code": 3', '"weather_code": 3.0'), None),
    (GOOD.replace("2026-08-01T12:15", "2026-08-01 12:15:09"), None),
    (GOOD.replace('"A"', '"S\\u00e3o Paulo"'), None),
    ('{"city": "Taipei", "temperature_c": 30.5}', "missing_keys"),
    ("{oops", "invalid_json"),
    ("", "invalid_json"),
    ("null", "not_object"),
    ("[1, 2, 3]", "not_object"),
    (GOOD.replace('"weather_code": 3', '"weather_code": 3.5'), "bad_value"),
    (GOOD.replace("30.5", '"warm"'), "bad_value"),
    (GOOD.replace('"A"', "7"), "bad_value"),
    (GOOD.replace("2026-08-01T12:15", "01/08/2026 12:15"), "bad_time"),
    (GOOD.replace("2026-08-01T12:15", "2026-08-01"), "bad_time"),
    (GOOD.replace('"City"', '"city"').replace('"city"', '"City"'), "missing_keys"),
    (GOOD + " trailing", "invalid_json"),
    (GOOD + GOOD, "invalid_json"),
    (GOOD + " junk}", "invalid_json"),
    ("12 oops", "invalid_json"),
    (GOOD + "\n", None),
    (GOOD + "\t", None),
    (GOOD.replace("}", ', "city": "A"}'), None),
    (GOOD.replace("12:15", "12:15\\n"), "bad_time"),
]


def topic_frame(spark, values):
    rows = [("weather-readings", 0, i, None, v, dt.datetime(2026, 8, 1, 13, 0))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def test_reasons(spark):
    df = topic_frame(spark, [v for v, _ in CASES])
    got = {r["offset"]: (r["valid"], r["reason"]) for r in msg.validate(df).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i] == (reason is None, reason), CASES[i][0]


def test_decoding(spark):
    values = [GOOD, GOOD.replace("30.5", "NaN").replace('"weather_code": 3', '"weather_code": 3.0'),
              GOOD.replace('"A"', '"S\\u00e3o Paulo"').replace("12:15", "12:15:30"),
              GOOD.replace("30.5", "null")]
    rows = {r["offset"]: r for r in msg.decoded(topic_frame(spark, values)).collect()}
    assert rows[0]["city"] == "A" and rows[0]["observed_at"] == dt.datetime(2026, 8, 1, 12, 15)
    assert rows[0]["humidity_pct"] == 70.0 and rows[0]["weather_code"] == 3
    assert rows[1]["temperature_c"] is None and rows[1]["weather_code"] == 3
    assert rows[2]["city"] == "São Paulo" and rows[2]["observed_at"].second == 30
    assert rows[3]["temperature_c"] is None


def test_encode_round_trip(spark):
    raw = spark.createDataFrame(
        [("A", dt.datetime(2026, 8, 1, 12, 15), float("nan"), 70.0, None, 3,
          dt.datetime(2026, 8, 1, 12, 20), None, None),
         (None, None, None, None, None, None, None, None, None),
         ("Zürich ", dt.datetime(2026, 8, 1, 0, 0, 5), -1.5, 3.0, 4.5, 99,
          dt.datetime(2026, 8, 1, 0, 10), 1, 7)],
        "city string, observed_at timestamp_ntz, temperature_c double, humidity_pct double, "
        "wind_speed_kmh double, weather_code int, ingested_at timestamp_ntz, "
        "topic_partition int, topic_offset bigint")
    encoded = msg.encode(raw)
    for r in encoded.collect():
        assert set(json.loads(r["value"])) == set(M.READING_KEYS)
    back = msg.decoded(encoded.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(None).cast("string").alias("key"),
        "value", F.current_timestamp().alias("published_at")))
    got = sorted([tuple(r)[2:] for r in back.collect()], key=str)
    want = sorted([("A", dt.datetime(2026, 8, 1, 12, 15), None, 70.0, None, 3),
                   (None, None, None, None, None, None),
                   ("Zürich ", dt.datetime(2026, 8, 1, 0, 0, 5), -1.5, 3.0, 4.5, 99)], key=str)
    assert got == want


def test_flatten_response(spark):
    def body(current):
        return json.dumps({"latitude": 1.0, "longitude": 2.0, "current": current})

    cur = {"time": "2026-08-01T12:15", "interval": 900, "temperature_2m": 30.5,
           "relative_humidity_2m": 70, "wind_speed_10m": 3.2, "weather_code": 3}
    rows = [
        (1, 10, "A", dt.datetime(2026, 8, 1, 12, 16), 200, body(cur), 80),
        (2, 10, "A", dt.datetime(2026, 8, 1, 12, 17), 200, body({**cur, "weather_code": 3.0}), 80),
        (3, 10, "A", dt.datetime(2026, 8, 1, 12, 18), 200, body({**cur, "temperature_2m": None}), 80),
        (4, 10, "A", dt.datetime(2026, 8, 1, 12, 19), 200, body(cur)[:40], 80),
        (5, 10, "A", dt.datetime(2026, 8, 1, 12, 20), 500, '{"error": true}', 80),
        (6, 10, "A", dt.datetime(2026, 8, 1, 12, 21), None, None, 10000),
        (7, 10, "A", dt.datetime(2026, 8, 1, 12, 22), 200,
         body({k: v for k, v in cur.items() if k != "wind_speed_10m"}), 80),
        (8, 10, "A", dt.datetime(2026, 8, 1, 12, 23), 200, body({**cur, "time": "2026-08-01T12:15:30"}), 80),
        (9, 10, "A", dt.datetime(2026, 8, 1, 12, 24), 200, body({**cur, "weather_code": 2.5}), 80),
    ]
    df = spark.createDataFrame(rows, "response_id long, location_id long, city string, "
                                     "requested_at timestamp_ntz, status_code int, body string, "
                                     "elapsed_ms int")
    got = {r["response_id"]: r for r in msg.flatten(df).collect()}
    assert sorted(got) == [1, 2, 3, 8]
    assert got[2]["weather_code"] == 3 and got[3]["temperature_c"] is None
    assert got[8]["observed_at"] == dt.datetime(2026, 8, 1, 12, 15, 30)
    fails = msg.fetch_failures(df).first()
    assert (fails["requests"], fails["timeouts"], fails["http_errors"], fails["unusable"]) == (9, 1, 1, 3)


def test_plain_messages_are_read_directly_and_alike(spark):
    # Made-up messages: each once in the plain form, and once with a further key, which needs the full checks.
    plain = [GOOD, GOOD.replace(": ", ":").replace(", ", ","), GOOD.replace('"A"', "null"), GOOD.replace('"A"', '"S\\u00e3o Paulo"'),
             GOOD.replace("30.5", "-0.5"), GOOD.replace("70", "null"), GOOD.replace(": 3}", ": null}"), GOOD.replace("T12:15", "T25:15")]
    df = topic_frame(spark, [text for p in plain for text in (p, p.replace("}", ', "source": "backfill"}'))])
    columns = M.decoded_columns()
    rows = msg.checked(df).select("offset", F.col("_parsed").isNull().alias("direct"), "reason", *[columns[c].alias(c) for c in msg.DECODED]).orderBy("offset").collect()
    assert [r["direct"] for r in rows] == [True, False] * len(plain)
    assert [tuple(r)[2:] for r in rows[::2]] == [tuple(r)[2:] for r in rows[1::2]]
    assert [r["reason"] for r in rows[::2]] == [None] * 7 + ["bad_time"]


def test_minus_zero_and_surrogates_get_the_full_checks(spark):
    # Made-up messages that a direct reading could take differently.
    odd = [GOOD.replace("30.5", "-0.0"), GOOD.replace("30.5", "3e1"), GOOD.replace('"A"', '"\\ud83d\\ude00"'), GOOD.replace("30.5", "030.5"), GOOD.replace('"A"', f'"{"A" * 5000}"')]
    rows = msg.checked(topic_frame(spark, odd)).select("offset", F.col("_plain").isNull().alias("full"), "reason").orderBy("offset").collect()
    assert all(r["full"] for r in rows)
    assert [r["reason"] for r in rows] == [None, None, None, "invalid_json", None]
