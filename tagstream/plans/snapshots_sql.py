"""DuckDB reference queries for the jobs in ``snapshots``."""

from tagstream.plans.sql_parts import (
    ARCHIVE_CTES,
    WANTED_TAGS_SQL,
    WIDE_ROWS_SELECT,
    build_average_ctes,
)

ARCHIVE_WIDE_SNAPSHOT = (
    f"WITH {ARCHIVE_CTES}, {build_average_ctes('latest')} {WIDE_ROWS_SELECT}"
)

FIXED_CLOCK_SNAPSHOT_CSV = f"""
WITH {ARCHIVE_CTES}, clock AS (SELECT TIMESTAMP '2024-12-31 12:30:00' AS t), {build_average_ctes("clock")}
{WIDE_ROWS_SELECT}"""

LOOKBACK_CSV_EXPORT = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("latest")}
SELECT tagno, tagname, timestamp1, value, confidence, processed_timestamp
FROM visible WHERE tagname IN ({WANTED_TAGS_SQL})"""

ARCHIVE_LOOKBACK_REACH = f"""
WITH {ARCHIVE_CTES},
counts AS (SELECT hour_start, count(*) AS n FROM typed GROUP BY 1),
every_hour AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS start
    FROM counts),
looked_at AS (
    SELECT start, age, coalesce(n, 0) AS n,
        coalesce(min(age) FILTER (n IS NULL) OVER (PARTITION BY start), 5)::INT AS hours_read
    FROM every_hour CROSS JOIN range(5) AS ages(age)
    LEFT JOIN counts ON hour_start = start - to_hours(age))
SELECT start AS hour_start, max(n) FILTER (age = 0) AS row_count, hours_read,
    sum(if(age < hours_read, n, 0))::BIGINT AS rows_read,
    sum(if(age < hours_read, 0, n))::BIGINT AS rows_hidden
FROM looked_at GROUP BY start, hours_read"""

TAG_TRAILING_AVERAGES = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("latest")}
SELECT tagname, windowsec, avg, n FROM averages"""

STRICT_WINDOW_AVERAGES = f"""
WITH {ARCHIVE_CTES}
SELECT tagname, windowsec, avg(number) AS avg, count(*) AS n,
    count(*) FILTER (device_time > t) AS future_n
FROM measured JOIN (SELECT DISTINCT * FROM tag_description) USING (tagname), latest
WHERE windowsec > 0 AND device_time >= date_trunc('second', t) - to_minutes(windowsec)
GROUP BY ALL"""

READINGS_WITH_WINDOW_AVERAGE = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("latest")}
SELECT tagname, timestamp1, value, confidence, windowsec, avg, counted
FROM windowed JOIN averages USING (tagname, windowsec)"""

EMPTY_INPUT_CAUSES = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("latest")},
inputs AS (
    SELECT tagname, count(DISTINCT model_id) AS models
    FROM model_tags ANTI JOIN averages USING (tagname) GROUP BY tagname),
heard AS (
    SELECT tagname, models, count(tagno) AS row_count, count(number) AS number_count,
        max(device_time) FILTER (number IS NOT NULL) AS newest
    FROM inputs LEFT JOIN visible USING (tagname) GROUP BY ALL),
described AS (SELECT tagname FROM tag_description WHERE windowsec IN (1, 5, 10, 240)),
mapped AS (SELECT tagname FROM tag_mapping WHERE tagid IS NOT NULL)
SELECT tagname,
    CASE WHEN row_count = 0 THEN if(tagname IN (FROM mapped), 'no_rows', 'unmapped')
        WHEN tagname IN (FROM described) IS NOT TRUE THEN 'no_window'
        WHEN number_count = 0 THEN 'not_numeric'
        WHEN newest IS NULL THEN 'unreadable_time'
        ELSE 'too_old' END AS cause,
    models, row_count, newest
FROM heard"""

SNAPSHOT_REPLAY = (
    f"WITH {ARCHIVE_CTES}, {build_average_ctes('batches')} {WIDE_ROWS_SELECT}"
)

TAG_AVERAGE_REPLAY = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("batches")}
SELECT t AS datetimeval, tagname, windowsec, avg, n FROM averages"""

MODEL_INPUT_VECTORS = f"""
WITH {ARCHIVE_CTES},
closing AS (SELECT max(processed_at) AS t FROM typed GROUP BY hour_start), {build_average_ctes("closing")},
sums AS (SELECT t, tagname, sum(avg) AS feature FROM averages GROUP BY ALL),
active AS (
    SELECT model_id, t, count(DISTINCT (tagname, windowsec)) AS alltagsinperiod
    FROM model_tags JOIN averages USING (tagname) GROUP BY ALL)
SELECT model_id, t AS datetimeval, list(feature ORDER BY slot) AS features, alltagsinperiod
FROM active JOIN model_tags USING (model_id) LEFT JOIN sums USING (t, tagname)
GROUP BY ALL"""

LAB_SAMPLE_FEATURES = f"""
WITH {ARCHIVE_CTES},
dated AS (SELECT *, (SELECT max(t) FROM batches WHERE t <= sampled_at) AS t FROM lab_samples),
sampled AS (SELECT DISTINCT t FROM dated), {build_average_ctes("sampled")},
sums AS (SELECT t, tagname, sum(avg) AS feature FROM averages GROUP BY ALL)
SELECT sample_id, model_id, t AS datetimeval, list(feature ORDER BY slot) AS features, assay
FROM dated JOIN model_tags USING (model_id) LEFT JOIN sums USING (t, tagname)
GROUP BY ALL"""

LATE_AVERAGE_CORRECTIONS = f"""
WITH {ARCHIVE_CTES},
described AS (
    SELECT *, device_time + to_minutes(windowsec) AS last_second
    FROM measured JOIN (SELECT DISTINCT * FROM tag_description) USING (tagname)
    WHERE windowsec IN (1, 5, 10))
SELECT t AS datetimeval, tagname, windowsec,
    avg(number) FILTER (processed_at <= t) AS on_time_avg, avg(number) AS final_avg,
    count(*) AS n, count(*) FILTER (processed_at > t) AS late_n
FROM described JOIN batches ON date_trunc('second', t) BETWEEN device_time AND last_second
GROUP BY ALL HAVING late_n > 0"""

SNAPSHOT_TAG_COVERAGE = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("batches")},
listed AS (SELECT DISTINCT tagname FROM model_tags),
grid AS (
    SELECT tagname, is_filled, count(is_filled) OVER (PARTITION BY tagname ORDER BY t) AS stretch
    FROM listed CROSS JOIN batches
    LEFT JOIN (SELECT DISTINCT t, tagname, true AS is_filled FROM averages) USING (t, tagname)),
stretches AS (
    SELECT tagname, count(is_filled) AS filled, count(*) - count(is_filled) AS gap
    FROM grid GROUP BY tagname, stretch)
SELECT tagname, (SELECT count(*) FROM batches) AS batches,
    coalesce(sum(filled), 0)::BIGINT AS filled, coalesce(max(gap), 0) AS longest_gap
FROM listed LEFT JOIN stretches USING (tagname) GROUP BY tagname"""

WINDOW_CLASS_FILL_RATES = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("batches")},
newest AS (
    SELECT t, tagname, max(device_time) AS device_time
    FROM visible WHERE number IS NOT NULL GROUP BY ALL),
classes AS (
    SELECT DISTINCT tagname, unnest([1, 5, 10, 240]) AS windowsec
    FROM typed WHERE tagname IS NOT NULL),
counts AS (
    SELECT tagname, windowsec, (SELECT count(*) FROM batches) AS batches, count(t) FILTER (
        windowsec = 240 OR device_time >= date_trunc('second', t) - to_minutes(windowsec)) AS filled
    FROM classes LEFT JOIN newest USING (tagname) GROUP BY tagname, windowsec)
SELECT *, filled / batches AS fill_rate FROM counts"""

SNAPSHOT_BACKFILL_AUDIT = f"""
WITH {ARCHIVE_CTES},
renamed AS (
    SELECT typed.* REPLACE (tag_mapping.tagname AS tagname)
    FROM typed LEFT JOIN tag_mapping ON tagno = tagid),
live AS (
    WITH {build_average_ctes("batches")}
    SELECT t, tagname, sum(avg) AS live_value FROM averages GROUP BY ALL),
backfill AS (
    WITH {build_average_ctes("batches", "renamed")}
    SELECT t, tagname, sum(avg) AS backfill_value FROM averages GROUP BY ALL)
SELECT t AS datetimeval, tagname, live_value, backfill_value
FROM live FULL JOIN backfill USING (t, tagname)
WHERE tagname IN (SELECT tagname FROM model_tags)
    AND coalesce(abs(backfill_value - live_value) > 1e-6 * greatest(abs(live_value), 1), true)"""

# Summarizes each model's wide table by tag, independently of its column names.
DISCOVERED_COLUMNS = f"""
WITH {ARCHIVE_CTES}, {build_average_ctes("batches")},
cells AS (
    SELECT model_id, tagname, t, sum(avg) AS feature
    FROM averages JOIN (SELECT DISTINCT model_id, tagname FROM model_tags) USING (tagname)
    GROUP BY ALL),
sizes AS (SELECT model_id, count(DISTINCT t) AS snapshots FROM cells GROUP BY model_id)
SELECT model_id, tagname, min(t) AS first_seen, snapshots, count(*) AS filled, avg(feature) AS avg
FROM cells JOIN sizes USING (model_id) GROUP BY ALL"""
