"""DuckDB reference queries for the final output of the jobs in ``streams``."""

from tagstream.plans.sql_parts import (
    ARCHIVE_CTES,
    FILE_CTES,
    WANTED_TAGS_SQL,
    WIDE_ROWS_SELECT,
    build_average_ctes,
)

_EXTENDED_ARCHIVE_CTES = f"{ARCHIVE_CTES}, {FILE_CTES}, extended AS (FROM typed UNION ALL BY NAME FROM named)"
_LIVE_AVERAGE_CTES = f"""{_EXTENDED_ARCHIVE_CTES},
arrivals AS (SELECT DISTINCT batch_time AS t FROM landed), {build_average_ctes("arrivals", "extended")}"""

SNAPSHOT_STREAM_JOB = f"WITH {_LIVE_AVERAGE_CTES} {WIDE_ROWS_SELECT}"

# Feature vectors that the scoring stream uses for its predictions.
LIVE_MODEL_VECTORS = f"""
WITH {_LIVE_AVERAGE_CTES},
sums AS (SELECT t, tagname, sum(avg) AS feature FROM averages GROUP BY ALL),
active AS (SELECT DISTINCT model_id, t FROM model_tags JOIN sums USING (tagname))
SELECT model_id, t AS datetimeval, list(feature ORDER BY slot) AS features
FROM active JOIN model_tags USING (model_id) LEFT JOIN sums USING (t, tagname)
GROUP BY ALL"""

BACKLOG_CATCHUP_RUN = f"""
WITH {ARCHIVE_CTES}, {FILE_CTES},
clock AS (SELECT max(batch_time) AS t FROM files HAVING EXISTS (FROM landed)),
extended AS (
    FROM typed UNION ALL BY NAME
    SELECT * REPLACE ((SELECT t FROM clock) AS processed_at) FROM named),
{build_average_ctes("clock", "extended")}
{WIDE_ROWS_SELECT}"""

STREAM_PROCESSING_CLOCK = f"""
WITH {ARCHIVE_CTES}, {FILE_CTES},
stamps AS (
    SELECT file_name, TIMESTAMP '2025-01-01 02:57:30'
        + to_minutes(dense_rank() OVER (ORDER BY date_trunc('hour', arrived_at)) - 1) AS stamp
    FROM files),
stamped AS (SELECT * REPLACE (stamp AS processed_at) FROM named JOIN stamps USING (file_name)),
extended AS (FROM typed UNION ALL BY NAME FROM stamped),
clock AS (SELECT DISTINCT stamp AS t FROM landed JOIN stamps USING (file_name)),
{build_average_ctes("clock", "extended")}
SELECT *, (SELECT count(*) FROM stamped WHERE stamp = datetimeval) AS archived_rows
FROM ({WIDE_ROWS_SELECT})"""

SNAPSHOT_STREAM_RESTART = f"""
WITH {_LIVE_AVERAGE_CTES},
added AS (SELECT batch_time AS t, count(*) AS added FROM named GROUP BY 1),
counts AS (SELECT t, count(*) AS n FROM averages WHERE tagname IN ({WANTED_TAGS_SQL}) GROUP BY t)
SELECT t AS batch_time, coalesce(added, 0) AS archived_rows,
    (n IS NOT NULL)::BIGINT AS snapshot_rows, coalesce(n, 0) AS alltagsinperiod
FROM arrivals LEFT JOIN added USING (t) LEFT JOIN counts USING (t)"""

_ARCHIVED_ROW_COUNT = (
    "(SELECT count(*) FROM named WHERE named.file_name = files.file_name)"
)

STREAM_CONSUME_FILES = f"""
WITH {FILE_CTES},
lost AS (FROM landed ANTI JOIN tag_mapping ON tagno = tagid)
SELECT file_name, batch_time,
    (SELECT count(*) FROM landed WHERE landed.file_name = files.file_name) AS readings,
    (SELECT count(*) FROM lost WHERE lost.file_name = files.file_name) AS unmapped,
    {_ARCHIVED_ROW_COUNT} AS archived_rows
FROM files"""

STREAM_NEW_FILES_ONLY = f"""
WITH {FILE_CTES}, job AS (SELECT TIMESTAMP '2025-01-01 03:00:00' AS start)
SELECT file_name, arrived_at >= start - INTERVAL 40 SECONDS AS consumed,
    CASE WHEN consumed THEN greatest(batch_time, start) END AS batch_time,
    if(consumed, {_ARCHIVED_ROW_COUNT}, 0) AS archived_rows
FROM files, job"""

STREAM_INGEST_LIVE_MAPPING = f"""
WITH {FILE_CTES},
edited AS (
    SELECT tagno, batch_time, first(tagname ORDER BY edited_at DESC, edit_id DESC) AS tagname
    FROM landed JOIN mapping_edits ON tagno = tagid AND edited_at <= batch_time GROUP BY 1, 2)
SELECT tagno, tagname, timestamp1, value, confidence, batch_time
FROM landed JOIN edited USING (tagno, batch_time) WHERE tagname IS NOT NULL
UNION ALL
SELECT tagno, tagname, timestamp1, value, confidence, batch_time
FROM named ANTI JOIN edited USING (tagno, batch_time)"""

LATEST_VALUE_UPSERT = f"""
WITH {_EXTENDED_ARCHIVE_CTES}
SELECT DISTINCT ON (tagname) tagname, device_time, number AS value_number, processed_at
FROM extended WHERE tagname IS NOT NULL AND number IS NOT NULL AND device_time <= processed_at
ORDER BY tagname, device_time DESC, processed_at DESC, number DESC"""

STREAM_DEDUP_READINGS = f"""
WITH {ARCHIVE_CTES},
copies AS (SELECT DISTINCT tagname, timestamp1, value, confidence, processed_at FROM typed)
FROM copies
QUALIFY count(*) OVER (PARTITION BY tagname, timestamp1, value, confidence
    ORDER BY processed_at RANGE INTERVAL 240 MINUTES PRECEDING) = 1"""

STREAM_LATE_READINGS = f"""
WITH {ARCHIVE_CTES}
SELECT tagname, device_time, value, processed_at,
    max(device_time) OVER (PARTITION BY tagname ORDER BY processed_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS high_mark,
    date_diff('second', device_time, high_mark) AS behind_seconds
FROM typed WHERE tagname IS NOT NULL AND device_time <= processed_at
QUALIFY behind_seconds > 0"""

STREAM_SMOOTHED_VALUES = f"""
WITH {ARCHIVE_CTES},
copies AS (SELECT DISTINCT tagname, timestamp1, value, confidence, number, processed_at FROM typed),
means AS (
    SELECT tagname, processed_at, avg(number) AS batch_avg,
        row_number() OVER (PARTITION BY tagname ORDER BY processed_at) AS step
    FROM copies WHERE tagname IS NOT NULL AND number IS NOT NULL GROUP BY tagname, processed_at)
SELECT tagname, now.processed_at, now.batch_avg,
    sum(past.batch_avg * if(past.step = 1, 1, 0.2) * pow(0.8, now.step - past.step)) AS smoothed
FROM means AS now JOIN means AS past USING (tagname) WHERE past.step <= now.step
GROUP BY ALL"""

STREAM_SILENCE_ALERTS = f"""
WITH {ARCHIVE_CTES},
heard AS (SELECT DISTINCT tagname, processed_at AS last_heard FROM typed WHERE number IS NOT NULL),
limits AS (
    SELECT tagname, min(windowsec) AS windowsec
    FROM tag_description WHERE windowsec IN (1, 5, 10, 240) GROUP BY tagname)
SELECT tagname, last_heard,
    lead(last_heard) OVER (PARTITION BY tagname ORDER BY last_heard) AS resumed_at, windowsec
FROM heard JOIN limits USING (tagname), latest
QUALIFY coalesce(resumed_at, t) > last_heard + to_minutes(windowsec + 1)"""

STREAM_WINDOW_AVERAGES = f"""
WITH {ARCHIVE_CTES},
accepted AS (
    SELECT DISTINCT tagname, timestamp1, value, confidence, number, device_time, windowsec
    FROM typed JOIN tag_description USING (tagname)
    WHERE number IS NOT NULL AND windowsec IN (1, 5, 10, 240)
        AND abs(epoch_us(device_time) - epoch_us(processed_at)) <= 240 * 60e6)
SELECT tagname, windowsec, time_bucket(to_minutes(windowsec), device_time) AS window_start,
    count(*) AS n, avg(number) AS avg
FROM accepted GROUP BY ALL"""
