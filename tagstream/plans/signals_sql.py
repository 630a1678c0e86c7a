"""Exact DuckDB reference queries for the ``signals`` jobs."""

from tagstream.plans.sql_parts import ARCHIVE_CTES, number

TAG_CALENDAR_ROLLUP = f"""
WITH {ARCHIVE_CTES}
SELECT tagname, grain, date_trunc(nullif(grain, 'all'), device_time) AS period_start,
    count(*) AS n, avg(number) AS avg, min(number) AS value_min, max(number) AS value_max
FROM measured, unnest(['hour', 'day', 'month', 'year', 'all']) AS grains(grain)
GROUP BY ALL"""

CONFIDENCE_WEIGHTED_AVERAGES = f"""
WITH {ARCHIVE_CTES},
weighted AS (
    SELECT *, {number("confidence")} AS trust, if(trust BETWEEN 0 AND 100, trust, 0) AS weight
    FROM measured)
SELECT tagname, date_trunc('hour', device_time) AS hour_start, count(*) AS n,
    count(*) FILTER (weight > 0) AS trusted_n, avg(number) AS avg,
    sum(weight * number) / nullif(sum(weight), 0) AS weighted_avg
FROM weighted GROUP BY 1, 2"""

TAG_DISTRIBUTION_DRIFT = f"""
WITH {ARCHIVE_CTES},
sided AS (SELECT *, processed_at >= t - INTERVAL 240 MINUTES AS recent FROM numbers, latest),
shares AS (
    SELECT *,
        count(*) FILTER (recent) OVER so_far / count(*) FILTER (recent) OVER tag
        - count(*) FILTER (NOT recent) OVER so_far / count(*) FILTER (NOT recent) OVER tag AS gap
    FROM sided
    WINDOW tag AS (PARTITION BY tagname), so_far AS (PARTITION BY tagname ORDER BY number))
SELECT tagname, count(*) FILTER (recent) AS recent_n, count(*) FILTER (NOT recent) AS earlier_n,
    avg(number) FILTER (recent) AS recent_avg, avg(number) FILTER (NOT recent) AS earlier_avg,
    max(abs(gap)) AS distance
FROM shares GROUP BY tagname HAVING recent_n > 0 AND earlier_n > 0"""

APPROX_CHATTY_TAGS = """
SELECT make_date(year, month, day) AS processed_date, tagno, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY processed_date))::BIGINT AS day_rows
FROM tag_archive GROUP BY 1, 2 QUALIFY estimated_rows >= 0.005 * day_rows"""

_SEGMENT_CTES = """
points AS (SELECT tagname, device_time, avg(number) AS level FROM observed GROUP BY ALL),
segments AS (
    SELECT *, lead(device_time) OVER tag AS next_time, lead(level) OVER tag AS next_level
    FROM points WINDOW tag AS (PARTITION BY tagname ORDER BY device_time)
    QUALIFY next_time <= device_time + INTERVAL 240 MINUTES)"""

TIME_WEIGHTED_AVERAGES = f"""
WITH {ARCHIVE_CTES}, {_SEGMENT_CTES},
hours AS (
    SELECT *,
        unnest(range(date_trunc('hour', device_time), next_time, INTERVAL 1 HOUR)) AS hour_start
    FROM segments),
holds AS (
    SELECT *, date_diff('second', greatest(device_time, hour_start),
        least(next_time, hour_start + INTERVAL 1 HOUR)) AS seconds
    FROM hours)
SELECT tagname, hour_start, sum(seconds)::BIGINT AS covered_seconds,
    sum(seconds * level) / sum(seconds) AS avg
FROM holds GROUP BY 1, 2"""

MINUTE_RESAMPLE = f"""
WITH {ARCHIVE_CTES}, {_SEGMENT_CTES},
minutes AS (
    SELECT *,
        unnest(range(date_trunc('minute', device_time), next_time, INTERVAL 1 MINUTE)) AS grid_time
    FROM segments)
SELECT tagname, grid_time, level AS held,
    level + (next_level - level) * epoch(grid_time - device_time) / epoch(next_time - device_time)
        AS interpolated,
    date_diff('second', device_time, grid_time) AS age_seconds
FROM minutes WHERE grid_time > device_time
UNION ALL
SELECT tagname, device_time, level, level, 0 FROM points WHERE second(device_time) = 0"""

FLATLINE_RUNS = f"""
WITH {ARCHIVE_CTES},
times AS (
    SELECT tagname, device_time, CASE WHEN count(*) = 1 THEN min(number) END AS value_number
    FROM observed GROUP BY tagname, device_time),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY tagname ORDER BY device_time)
        - row_number() OVER (PARTITION BY tagname, value_number ORDER BY device_time) AS island
    FROM times)
SELECT tagname, min(device_time) AS run_start, max(device_time) AS run_end, count(*) AS points,
    value_number
FROM islands WHERE value_number IS NOT NULL GROUP BY tagname, value_number, island
HAVING points >= 5 AND run_end >= run_start + INTERVAL 30 MINUTES"""

SPIKE_READINGS = f"""
WITH {ARCHIVE_CTES}
SELECT tagname, device_time, number AS value_number, count(*) OVER history AS history_n,
    avg(number) OVER history AS history_avg, stddev_samp(number) OVER history AS history_sd
FROM observed
WINDOW history AS (PARTITION BY tagname ORDER BY device_time
    RANGE BETWEEN INTERVAL 240 MINUTES PRECEDING AND INTERVAL 1 SECOND PRECEDING)
QUALIFY history_n >= 10 AND min(number) OVER history < max(number) OVER history
    AND abs(number - history_avg) > 4 * history_sd"""
