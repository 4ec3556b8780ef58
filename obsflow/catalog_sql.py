"""Reference SQL for jobs in ``obsflow.catalog``, written for DuckDB.

Each constant states, in plain SQL over the stored tables (registered as
views under their own names), what one job returns; tests run both and
compare the rows.  They are checks, not an execution path: the jobs
themselves are planned by Spark.
"""

from __future__ import annotations

from obsflow.functions.codes import UNKNOWN, WMO_CODES

_LABEL = ("coalesce(CASE weather_code "
          + " ".join(f"WHEN {code} THEN '{label}'" for code, label in WMO_CODES.items())
          + f" END, '{UNKNOWN}')")

_EARLIEST = ("ingested_at ASC NULLS FIRST, topic_partition ASC NULLS FIRST, "
             "topic_offset ASC NULLS FIRST, temperature_c ASC NULLS FIRST, "
             "humidity_pct ASC NULLS FIRST, wind_speed_kmh ASC NULLS FIRST, "
             "weather_code ASC NULLS FIRST")

EARLIEST_COPIES = f"""
SELECT city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_code,
       ingested_at, topic_partition, topic_offset
FROM (SELECT *, row_number() OVER (PARTITION BY city, observed_at ORDER BY {_EARLIEST}) AS rn
      FROM weather_observations)
WHERE rn = 1
"""

CLEANED_READINGS = f"""
WITH kept AS ({EARLIEST_COPIES}),
c AS (SELECT city, observed_at,
             CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
             humidity_pct, wind_speed_kmh, weather_code, ingested_at
      FROM kept)
SELECT city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_code, ingested_at,
       {_LABEL} AS weather_description,
       round(avg(temperature_c) OVER (PARTITION BY city ORDER BY observed_at ASC NULLS FIRST
                                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) + 0.0
         AS temp_rolling_avg_c
FROM c
"""

ROLLING_MEANS = f"""
SELECT city, observed_at, temperature_c, temp_rolling_avg_c FROM ({CLEANED_READINGS})
"""

NEXT_TEMPERATURES = f"""
SELECT city, observed_at, temperature_c,
       lead(temperature_c) OVER (PARTITION BY city ORDER BY observed_at) AS target_next_temp
FROM ({CLEANED_READINGS})
WHERE city IS NOT NULL AND observed_at IS NOT NULL
"""

HOUR_CIRCLE = f"""
SELECT city, observed_at, hour(observed_at) AS hour,
       sin(2 * pi() * hour(observed_at) / 24) AS hour_sin,
       cos(2 * pi() * hour(observed_at) / 24) AS hour_cos
FROM ({CLEANED_READINGS})
WHERE observed_at IS NOT NULL
"""

LABELLED_FEATURES = f"""
SELECT city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, temp_rolling_avg_c,
       sin(2 * pi() * hour(observed_at) / 24) AS hour_sin,
       cos(2 * pi() * hour(observed_at) / 24) AS hour_cos, target_next_temp
FROM (SELECT *, lead(temperature_c) OVER (PARTITION BY city ORDER BY observed_at) AS target_next_temp
      FROM ({CLEANED_READINGS})
      WHERE city IS NOT NULL AND observed_at IS NOT NULL)
WHERE target_next_temp IS NOT NULL
"""

_COMPLETE = ("(temperature_c IS NOT NULL AND humidity_pct IS NOT NULL AND wind_speed_kmh IS NOT NULL"
             " AND temp_rolling_avg_c IS NOT NULL AND hour_sin IS NOT NULL AND hour_cos IS NOT NULL)")


def _split(order: str) -> str:
    return f"""
SELECT *, CASE WHEN pos <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split,
       {_COMPLETE} AS complete
FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS pos, count(*) OVER () AS n
      FROM ({LABELLED_FEATURES}))
"""


SERIES_SPLIT = _split("city, observed_at")
TIME_SPLIT = _split("observed_at, city")

SERIES_SPLIT_LABELS = f"SELECT city, observed_at, split, complete FROM ({SERIES_SPLIT})"
TIME_SPLIT_LABELS = f"SELECT city, observed_at, split, complete FROM ({TIME_SPLIT})"

PERSISTENCE_ERRORS = f"""
SELECT count(*) AS scored_rows,
       avg(abs(target_next_temp - temperature_c)) AS baseline_mae,
       sqrt(avg((target_next_temp - temperature_c) * (target_next_temp - temperature_c)))
         AS baseline_rmse
FROM ({SERIES_SPLIT}) WHERE split = 'test' AND complete
"""

PERSISTENCE_ERRORS_BY_CITY = f"""
SELECT city, count(*) AS scored_rows, avg(abs(target_next_temp - temperature_c)) AS baseline_mae,
       max(abs(target_next_temp - temperature_c)) AS max_abs_error
FROM ({SERIES_SPLIT}) WHERE split = 'test' AND complete
GROUP BY city
"""

STAGE_ROW_COUNTS = f"""
SELECT (SELECT count(*) FROM weather_observations) AS raw_rows,
       (SELECT count(*) FROM ({CLEANED_READINGS})) AS cleaned_rows,
       (SELECT count(*) FROM ({CLEANED_READINGS}) WHERE weather_description = 'Unknown') AS unknown_rows,
       (SELECT count(*) FROM ({SERIES_SPLIT})) AS labelled_rows,
       (SELECT count(*) FROM ({SERIES_SPLIT}) WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM ({SERIES_SPLIT}) WHERE split = 'test') AS test_rows,
       (SELECT count(*) FROM ({SERIES_SPLIT}) WHERE NOT complete) AS incomplete_rows,
       (SELECT count(*) FROM ({SERIES_SPLIT}) WHERE split = 'test' AND complete) AS scored_test_rows
"""

FIRST_TEN_CLEANED = f"""
SELECT * FROM ({CLEANED_READINGS})
ORDER BY city ASC NULLS FIRST, observed_at ASC NULLS FIRST LIMIT 10
"""

LATEST_PER_CITY = f"""
SELECT city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_description,
       temp_rolling_avg_c
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at DESC) AS r
      FROM ({CLEANED_READINGS}) WHERE city IS NOT NULL AND observed_at IS NOT NULL)
WHERE r = 1
"""

DAILY_SUMMARY = f"""
SELECT city, CAST(observed_at AS DATE) AS day, count(*) AS readings,
       CAST(count(DISTINCT hour(observed_at)) AS INTEGER) AS hours_covered,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       avg(temperature_c) AS avg_temp_c, avg(humidity_pct) AS avg_humidity_pct,
       max(wind_speed_kmh) AS max_wind_kmh,
       count(*) FILTER (WHERE weather_description = 'Unknown') AS unknown_readings
FROM ({CLEANED_READINGS}) WHERE city IS NOT NULL AND observed_at IS NOT NULL
GROUP BY city, CAST(observed_at AS DATE)
"""

CONDITION_SHARES = f"""
SELECT city, weather_description, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM ({CLEANED_READINGS})
GROUP BY city, weather_description
"""

_VERSIONS = """
SELECT city, observed_at, count(*) AS rows_n
FROM weather_observations
GROUP BY city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_code
"""

COPIES_PER_CITY = f"""
SELECT city, sum(rows_n) AS raw_rows, count(*) AS readings, sum(rows_n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE versions > 1) AS conflicting_readings
FROM (SELECT city, observed_at, sum(rows_n) AS rows_n, count(*) AS versions
      FROM ({_VERSIONS}) GROUP BY city, observed_at)
GROUP BY city
"""

DISAGREEING_COPIES = f"""
WITH v AS (SELECT city, observed_at, count(*) AS copies,
                  count(DISTINCT (temperature_c, humidity_pct, wind_speed_kmh, weather_code)) AS versions,
                  min(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS min_temp_c,
                  max(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS max_temp_c
           FROM weather_observations
           WHERE city IS NOT NULL AND observed_at IS NOT NULL
           GROUP BY city, observed_at)
SELECT v.city, v.observed_at, v.copies, v.versions, v.min_temp_c, v.max_temp_c,
       c.temperature_c AS kept_temp_c
FROM v JOIN ({CLEANED_READINGS}) c ON v.city = c.city AND v.observed_at = c.observed_at
WHERE v.versions >= 2
"""

LATE_ARRIVALS = """
WITH r AS (SELECT city, observed_at, ingested_at FROM weather_observations
           WHERE city IS NOT NULL AND observed_at IS NOT NULL AND ingested_at IS NOT NULL),
loads AS (SELECT city, ingested_at, max(observed_at) AS m FROM r GROUP BY city, ingested_at),
seen AS (SELECT city, ingested_at,
                max(m) OVER (PARTITION BY city ORDER BY ingested_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen_at
         FROM loads)
SELECT r.city, r.observed_at, r.ingested_at, s.newest_seen_at,
       CAST(epoch(s.newest_seen_at) - epoch(r.observed_at) AS BIGINT) AS behind_s
FROM r JOIN seen s ON r.city = s.city AND r.ingested_at = s.ingested_at
WHERE s.newest_seen_at > r.observed_at
"""

LOAD_DELAYS = """
SELECT city, count(*) AS readings,
       min(CAST(epoch(ingested_at) - epoch(observed_at) AS BIGINT)) AS min_lag_s,
       max(CAST(epoch(ingested_at) - epoch(observed_at) AS BIGINT)) AS max_lag_s,
       avg(epoch(ingested_at) - epoch(observed_at)) AS avg_lag_s,
       count(*) FILTER (WHERE epoch(ingested_at) - epoch(observed_at) > 3600) AS over_hour_rows
FROM weather_observations
WHERE city IS NOT NULL AND observed_at IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY city
"""

LONG_GAPS = f"""
SELECT city, observed_at AS gap_start, nxt AS gap_end,
       (epoch(nxt) - epoch(observed_at)) / 3600.0 AS gap_hours
FROM (SELECT city, observed_at,
             lead(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS nxt
      FROM ({CLEANED_READINGS}) WHERE city IS NOT NULL AND observed_at IS NOT NULL)
WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(observed_at) > 3 * 3600
"""

HOURLY_MEANS = f"""
SELECT city, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
       avg(temperature_c) AS avg_temp_c, avg(humidity_pct) AS avg_humidity_pct,
       avg(wind_speed_kmh) AS avg_wind_kmh
FROM ({CLEANED_READINGS}) WHERE city IS NOT NULL AND observed_at IS NOT NULL
GROUP BY city, date_trunc('hour', observed_at)
"""

HOUR_OF_DAY_MEANS = f"""
SELECT city, hour(observed_at) AS hour, count(*) AS readings, avg(temperature_c) AS avg_temp_c
FROM ({CLEANED_READINGS})
WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY city, hour(observed_at)
"""

CONDITION_TRANSITIONS = f"""
SELECT prev AS from_description, weather_description AS to_description, count(*) AS changes,
       count(DISTINCT city) AS cities
FROM (SELECT city, weather_description,
             lag(weather_description) OVER (PARTITION BY city ORDER BY observed_at) AS prev
      FROM ({CLEANED_READINGS}) WHERE city IS NOT NULL AND observed_at IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> weather_description
GROUP BY prev, weather_description
"""

SERIES_BOUNDS = f"""
SELECT city, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       count(*) AS readings, count(*) FILTER (WHERE temperature_c IS NULL) AS null_temp_readings,
       (epoch(max(observed_at)) - epoch(min(observed_at))) / 3600.0 AS span_hours
FROM ({CLEANED_READINGS}) WHERE city IS NOT NULL AND observed_at IS NOT NULL
GROUP BY city
"""

MISSING_VALUES = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE city IS NULL) AS n1,
  count(*) FILTER (WHERE observed_at IS NULL) AS n2,
  count(*) FILTER (WHERE temperature_c IS NULL) AS n3,
  count(*) FILTER (WHERE isnan(temperature_c)) AS x3,
  count(*) FILTER (WHERE humidity_pct IS NULL) AS n4,
  count(*) FILTER (WHERE isnan(humidity_pct)) AS x4,
  count(*) FILTER (WHERE wind_speed_kmh IS NULL) AS n5,
  count(*) FILTER (WHERE isnan(wind_speed_kmh)) AS x5,
  count(*) FILTER (WHERE weather_code IS NULL) AS n6,
  count(*) FILTER (WHERE ingested_at IS NULL) AS n7,
  count(*) FILTER (WHERE topic_partition IS NULL) AS n8,
  count(*) FILTER (WHERE topic_offset IS NULL) AS n9
  FROM weather_observations)
SELECT 1 AS ordinal, 'city' AS column_name, n1 AS null_rows, 0 AS nan_rows, n AS total_rows FROM t
UNION ALL SELECT 2, 'observed_at', n2, 0, n FROM t
UNION ALL SELECT 3, 'temperature_c', n3, x3, n FROM t
UNION ALL SELECT 4, 'humidity_pct', n4, x4, n FROM t
UNION ALL SELECT 5, 'wind_speed_kmh', n5, x5, n FROM t
UNION ALL SELECT 6, 'weather_code', n6, 0, n FROM t
UNION ALL SELECT 7, 'ingested_at', n7, 0, n FROM t
UNION ALL SELECT 8, 'topic_partition', n8, 0, n FROM t
UNION ALL SELECT 9, 'topic_offset', n9, 0, n FROM t
"""

CODE_LABELS = f"""
SELECT weather_code, {_LABEL} AS weather_description, count(*) AS raw_rows
FROM weather_observations GROUP BY weather_code
"""

REGISTERED_TWICE = """
SELECT city, count(*) AS registrations, list_sort(list(location_id)) AS location_ids,
       max(latitude) - min(latitude) AS lat_spread, max(longitude) - min(longitude) AS lon_spread
FROM locations GROUP BY city HAVING count(*) >= 2
"""

LOCATION_READINGS = """
SELECT l.location_id, l.city, l.active, coalesce(r.raw_rows, 0) AS raw_rows, r.last_observed_at
FROM locations l
LEFT JOIN (SELECT city, count(*) AS raw_rows, max(observed_at) AS last_observed_at
           FROM weather_observations WHERE city IS NOT NULL GROUP BY city) r
  ON l.city = r.city
"""

UNREGISTERED_CITIES = """
SELECT city, count(*) AS raw_rows, min(observed_at) AS first_observed_at,
       max(observed_at) AS last_observed_at
FROM weather_observations w
WHERE city IS NULL OR NOT EXISTS (SELECT 1 FROM locations l WHERE l.city = w.city)
GROUP BY city
"""

REPEATED_VALUES = """
SELECT value, count(*) AS copies,
       arg_min(partition, (published_at, partition, "offset")) AS first_partition,
       arg_min("offset", (published_at, partition, "offset")) AS first_offset,
       max(published_at) AS last_published_at
FROM topic_messages GROUP BY value HAVING count(*) >= 2
"""

UNREAD_MESSAGES = """
WITH readers AS (
  SELECT group_id, topic, partition FROM consumer_offsets
  UNION
  SELECT o.group_id, o.topic, m.partition FROM consumer_offsets o JOIN topic_messages m USING (topic)),
reached AS (SELECT group_id, topic, partition, max(committed_offset) AS committed_offset
       FROM readers LEFT JOIN consumer_offsets USING (group_id, topic, partition) GROUP BY ALL)
SELECT a.group_id, a.topic, a.partition, a.committed_offset, count(m.topic) AS unread_messages,
       min(m.published_at) AS oldest_unread_at
FROM reached a LEFT JOIN topic_messages m
  ON m.topic = a.topic AND m.partition = a.partition AND m."offset" >= coalesce(a.committed_offset, -1)
GROUP BY ALL
"""

MEANS_OF_THREE_HOURS = f"""
SELECT city, observed_at, temperature_c, count(*) OVER recent AS window_readings,
       avg(temperature_c) OVER recent AS temp_window_avg_c
FROM ({CLEANED_READINGS})
WHERE city IS NOT NULL AND observed_at IS NOT NULL
WINDOW recent AS (PARTITION BY city ORDER BY observed_at
                  RANGE BETWEEN INTERVAL '10799.999999 seconds' PRECEDING AND CURRENT ROW)
"""

CLEANED_WITH_REPAIRED_CITIES = f"""
WITH registered AS (SELECT lower(trim(nfc_normalize(city))) AS norm, min(city) AS repaired
                    FROM locations GROUP BY norm HAVING count(DISTINCT city) = 1),
repaired_readings AS (
  SELECT o.* REPLACE (CASE WHEN o.city IN (SELECT city FROM locations WHERE city IS NOT NULL) THEN o.city
                           ELSE coalesce(r.repaired, o.city) END AS city)
  FROM weather_observations o LEFT JOIN registered r ON lower(trim(nfc_normalize(o.city))) = r.norm)
{CLEANED_READINGS.replace("weather_observations", "repaired_readings").replace("WITH kept", ", kept", 1).strip()}
"""

# Job name -> reference SQL.
BY_JOB = {
    "dedupe_earliest": EARLIEST_COPIES,
    "clean_observations": CLEANED_READINGS,
    "rolling_mean": ROLLING_MEANS,
    "next_value_target": NEXT_TEMPERATURES,
    "hour_encoding": HOUR_CIRCLE,
    "engineer_features": LABELLED_FEATURES,
    "ordered_split": SERIES_SPLIT_LABELS,
    "time_ordered_split": TIME_SPLIT_LABELS,
    "persistence_metrics": PERSISTENCE_ERRORS,
    "persistence_metrics_by_city": PERSISTENCE_ERRORS_BY_CITY,
    "stage_counts": STAGE_ROW_COUNTS,
    "preview_top": FIRST_TEN_CLEANED,
    "current_conditions": LATEST_PER_CITY,
    "daily_city_summary": DAILY_SUMMARY,
    "condition_counts": CONDITION_SHARES,
    "duplicate_report": COPIES_PER_CITY,
    "conflicting_readings": DISAGREEING_COPIES,
    "late_readings": LATE_ARRIVALS,
    "ingestion_lag_stats": LOAD_DELAYS,
    "series_gaps": LONG_GAPS,
    "hourly_resample": HOURLY_MEANS,
    "diurnal_profile": HOUR_OF_DAY_MEANS,
    "condition_changes": CONDITION_TRANSITIONS,
    "series_extent": SERIES_BOUNDS,
    "null_profile": MISSING_VALUES,
    "decode_conditions": CODE_LABELS,
    "registry_duplicates": REGISTERED_TWICE,
    "location_activity": LOCATION_READINGS,
    "unknown_city_readings": UNREGISTERED_CITIES,
    "duplicate_messages": REPEATED_VALUES,
    "consumer_lag": UNREAD_MESSAGES,
    "rolling_mean_by_time": MEANS_OF_THREE_HOURS,
    "merge_city_spellings": CLEANED_WITH_REPAIRED_CITIES,
}
