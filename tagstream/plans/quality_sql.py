"""DuckDB reference queries for the ``quality`` jobs."""

from tagstream.plans.sql_parts import ARCHIVE_CTES, number

READINGS_DEDUP = f"""
WITH {ARCHIVE_CTES}
SELECT tagno, tagname, timestamp1, value, confidence, processed_timestamp,
    count(*) OVER same_reading AS copies
FROM typed
WINDOW same_reading AS (PARTITION BY tagname, timestamp1, value, confidence)
QUALIFY row_number() OVER (same_reading ORDER BY processed_at, processed_timestamp, tagno) = 1"""

TYPED_READINGS_QUARANTINE = f"""
WITH {ARCHIVE_CTES}
SELECT tagno, tagname, device_time, number AS value_number,
    {number("confidence")} AS confidence_number, processed_at,
    CASE WHEN tagname IS NULL THEN 'no_name'
        WHEN device_time IS NULL THEN 'bad_time'
        WHEN number IS NULL THEN 'bad_value' END AS reason
FROM typed"""

TAG_QUALITY_REPORT = f"""
WITH {ARCHIVE_CTES}
SELECT tagname, processed_at::DATE AS processed_date, count(*) AS row_count,
    count(*) - count(DISTINCT [timestamp1, value, confidence]) AS repeats,
    count(*) - count(number) AS bad_values,
    count(*) - count(device_time) AS bad_times,
    count(*) FILTER (device_time > processed_at) AS future_times,
    count(*) FILTER (coalesce({number("confidence")}, 0) < 100) AS low_confidence
FROM typed GROUP BY 1, 2"""

BATCH_THROUGHPUT = f"""
WITH {ARCHIVE_CTES},
news AS (SELECT processed_at, count(*) AS n FROM readings GROUP BY 1)
SELECT processed_at AS batch_time, count(*) AS row_count, count(DISTINCT tagname) AS tags,
    coalesce(max(n), 0) AS new_readings,
    epoch_ms(processed_at) - lag(epoch_ms(processed_at)) OVER (ORDER BY processed_at) AS gap_millis
FROM typed LEFT JOIN news USING (processed_at) GROUP BY processed_at"""

ARRIVAL_LAG_PROFILE = f"""
WITH {ARCHIVE_CTES},
lags AS (
    SELECT tagname, date_diff('second', device_time, date_trunc('second', processed_at)) AS lag,
        count(*) OVER (PARTITION BY tagname ORDER BY lag) AS so_far,
        count(*) OVER (PARTITION BY tagname) AS n
    FROM readings WHERE tagname IS NOT NULL AND device_time IS NOT NULL),
limits AS (
    SELECT tagname, 60 * min(windowsec)::BIGINT AS seconds
    FROM tag_description WHERE windowsec > 0 GROUP BY tagname)
SELECT tagname, n, min(lag) AS lag_min,
    min(lag) FILTER (so_far >= 0.5 * n) AS lag_p50, min(lag) FILTER (so_far >= 0.95 * n) AS lag_p95,
    max(lag) AS lag_max, sum((lag > seconds)::INT)::BIGINT AS too_late
FROM lags LEFT JOIN limits USING (tagname) GROUP BY tagname, n"""

CONFLICTING_READINGS = f"""
WITH {ARCHIVE_CTES}
SELECT tagname, device_time, count(*) AS readings, count(DISTINCT number) AS distinct_values,
    min(number) AS value_min, max(number) AS value_max,
    CASE WHEN distinct_values > 1 THEN 'value'
        WHEN count(DISTINCT [confidence]) > 1 THEN 'confidence'
        ELSE 'spelling' END AS kind
FROM measured GROUP BY tagname, device_time HAVING count(*) > 1"""

CLOCK_OFFSET_EPISODES = f"""
WITH {ARCHIVE_CTES},
firsts AS (
    SELECT tagno, device_time, min(processed_at) AS t
    FROM typed WHERE device_time IS NOT NULL GROUP BY ALL),
offsets AS (
    SELECT tagno, t, date_diff('second', date_trunc('second', t), max(device_time)) AS seconds,
        CASE WHEN max(device_time) < '1971-01-01' THEN 'reset'
            WHEN seconds > 60 THEN 'ahead'
            WHEN seconds < -600 THEN 'behind' END AS kind
    FROM firsts GROUP BY tagno, t),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY tagno ORDER BY t)
        - row_number() OVER (PARTITION BY tagno, kind ORDER BY t) AS run
    FROM offsets)
SELECT tagno, kind, min(t) AS episode_start, max(t) AS episode_end, count(*) AS batches,
    min(seconds) AS offset_min, max(seconds) AS offset_max
FROM runs WHERE kind IS NOT NULL
GROUP BY tagno, kind, run HAVING kind <> 'behind' OR count(*) >= 5"""

SILENT_TAGS = f"""
WITH {ARCHIVE_CTES},
heard AS (
    SELECT tagname, max(processed_at) AS last_seen,
        max(processed_at) FILTER (number IS NOT NULL) AS last_numeric
    FROM typed GROUP BY tagname)
SELECT DISTINCT tagname,
    CASE WHEN last_seen IS NULL THEN 'never'
        WHEN last_seen >= t - INTERVAL 240 MINUTES THEN 'not_numeric'
        ELSE 'stopped' END AS status,
    last_seen, last_numeric
FROM tag_mapping LEFT JOIN heard USING (tagname), latest
WHERE tagname IS NOT NULL AND (last_numeric IS NULL OR last_numeric < t - INTERVAL 240 MINUTES)"""
