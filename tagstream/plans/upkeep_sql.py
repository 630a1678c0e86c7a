"""DuckDB reference queries for the jobs in ``upkeep``."""

from tagstream.plans.sql_parts import ARCHIVE_CTES

# The compaction report, excluding the file count.
COMPACTED_PARTITIONS = f"""
WITH {ARCHIVE_CTES},
kept AS (
    SELECT year, month, day, hour, min(processed_at) AS processed_at, count(*) AS copies
    FROM typed GROUP BY year, month, day, hour, tagname, timestamp1, value, confidence)
SELECT year, month, day, hour, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT processed_at) AS batches_after
FROM kept GROUP BY ALL"""

ARCHIVE_RETENTION_ROLLUP = f"""
WITH {ARCHIVE_CTES},
expired AS (
    SELECT hour_start, tagname, timestamp1, value, confidence, number, count(*) AS copies
    FROM typed WHERE hour_start < (SELECT max(hour_start) FROM typed) - INTERVAL 4 HOURS
    GROUP BY ALL)
SELECT hour_start, tagname, sum(copies)::BIGINT AS row_count, count(number) AS n,
    sum(number) AS value_sum, min(number) AS value_min, max(number) AS value_max
FROM expired GROUP BY ALL"""

ARCHIVE_BY_DEVICE_HOUR = f"""
WITH {ARCHIVE_CTES}
SELECT date_trunc('hour', device_time) AS device_hour, count(*) AS row_count,
    count(*) FILTER (hour_start IS DISTINCT FROM date_trunc('hour', device_time)) AS moved_rows,
    count(DISTINCT hour_start) AS source_partitions, count(DISTINCT tagname) AS tags
FROM typed GROUP BY 1"""

ARCHIVE_REFRESH_NAMES = """
WITH stored AS (
    SELECT tagno, tagname AS old_name, count(*) AS row_count FROM tag_archive GROUP BY ALL),
mapped AS (
    SELECT tagid, list(DISTINCT tagname) AS names FROM tag_mapping
    WHERE tagname IS NOT NULL GROUP BY tagid)
SELECT tagno, old_name, if(len(names) = 1, names[1], old_name) AS new_name,
    CASE WHEN list_contains(names, old_name) THEN 'current'
        WHEN len(names) = 1 THEN 'renamed'
        WHEN len(names) > 1 THEN 'ambiguous'
        ELSE 'orphan' END AS status,
    row_count
FROM stored LEFT JOIN mapped ON tagno = tagid"""
