"""Exact DuckDB reference queries for the ``models`` jobs."""

from tagstream.plans.sql_parts import ARCHIVE_CTES, varies

WINDOW_CLASS_COMPARISON = f"""
WITH {ARCHIVE_CTES},
inputs AS (SELECT DISTINCT model_id, tagname, unnest([1, 5, 10, 240]) AS windowsec FROM model_tags),
pairs AS (
    SELECT sample_id, model_id, tagname, windowsec, assay, avg(number) AS mean
    FROM lab_samples JOIN inputs USING (model_id) JOIN measured USING (tagname)
    WHERE isfinite(assay) AND device_time BETWEEN sampled_at - to_minutes(windowsec) AND sampled_at
    GROUP BY ALL)
SELECT model_id, tagname, windowsec, count(*) AS pairs,
    CASE WHEN {varies("mean")} AND {varies("assay")} THEN corr(mean, assay) END AS correlation
FROM pairs GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

MODEL_TAG_CORRELATIONS = f"""
WITH {ARCHIVE_CTES},
series AS (
    SELECT model_id, tagname, floor(epoch(device_time) / 600) AS slice, avg(number) AS mean
    FROM measured JOIN (SELECT DISTINCT model_id, tagname FROM model_tags) USING (tagname)
    GROUP BY ALL)
SELECT model_id, a.tagname AS tag_a, b.tagname AS tag_b, count(*) AS intervals,
    CASE WHEN {varies("a.mean")} AND {varies("b.mean")} THEN corr(a.mean, b.mean) END AS correlation
FROM series AS a JOIN series AS b USING (model_id, slice)
WHERE a.tagname < b.tagname GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

# Compares all pairs exhaustively; the Spark job may miss a few.
ALL_SIMILAR_TAG_PAIRS = f"""
WITH {ARCHIVE_CTES},
means AS (
    SELECT tagname, date_trunc('hour', processed_at) AS hour_start, avg(number) AS mean
    FROM numbers GROUP BY ALL),
complete AS (
    SELECT * FROM means WHERE tagname IN (
        SELECT tagname FROM means GROUP BY tagname
        HAVING {varies("mean")} AND count(*) = (SELECT count(DISTINCT hour_start) FROM typed)))
SELECT a.tagname AS tag_a, b.tagname AS tag_b, corr(a.mean, b.mean) AS correlation
FROM complete AS a JOIN complete AS b USING (hour_start)
WHERE a.tagname < b.tagname GROUP BY 1, 2 HAVING correlation >= 0.95"""

# Expected output rows of the ML jobs, without the prediction columns.
HELD_OUT_SAMPLES = """
WITH trained AS (
    SELECT model_id, avg(assay) AS baseline FROM lab_samples SEMI JOIN model_tags USING (model_id)
    WHERE isfinite(assay) AND sampled_at < TIMESTAMP '2024-12-31 20:00:00'
    GROUP BY model_id HAVING count(*) >= 20)
SELECT sample_id, model_id, assay, baseline FROM lab_samples JOIN trained USING (model_id)
WHERE sampled_at >= TIMESTAMP '2024-12-31 20:00:00'"""

HELD_OUT_HOURS = f"""
WITH {ARCHIVE_CTES},
means AS (
    SELECT tagname, date_trunc('hour', processed_at) AS hour_start, avg(number) AS actual
    FROM numbers GROUP BY ALL),
trained AS (
    SELECT tagname, avg(actual) AS baseline FROM means
    WHERE hour_start < TIMESTAMP '2024-12-31 20:00:00' GROUP BY tagname HAVING count(*) >= 12)
FROM means JOIN trained USING (tagname) WHERE hour_start >= TIMESTAMP '2024-12-31 20:00:00'"""

_CELL_CTES = f"""{ARCHIVE_CTES},
inputs AS (SELECT model_id, tagname, min(slot) AS slot FROM model_tags GROUP BY ALL),
cells AS (
    SELECT tagname, time_bucket(INTERVAL 10 MINUTES, processed_at) AS interval_start,
        avg(number) AS cell
    FROM numbers GROUP BY ALL)"""

CELLS_TO_ESTIMATE = f"""
WITH {_CELL_CTES},
visible AS (
    FROM inputs JOIN cells USING (tagname) WHERE (epoch(interval_start) / 600 + slot) % 10 <> 0),
baselines AS (SELECT model_id, tagname, avg(cell) AS baseline FROM visible GROUP BY ALL),
intervals AS (SELECT DISTINCT model_id, interval_start FROM inputs JOIN cells USING (tagname))
SELECT model_id, tagname, interval_start, cell AS actual, baseline
FROM baselines JOIN intervals USING (model_id)
ANTI JOIN visible USING (model_id, tagname, interval_start)
LEFT JOIN cells USING (tagname, interval_start)"""

# Training input for the operating modes and the anomaly scores.
STANDARDISED_CELLS = f"""
WITH {_CELL_CTES},
scaling AS (
    SELECT tagname, avg(cell) AS center, stddev_pop(cell) AS scale
    FROM cells GROUP BY tagname HAVING {varies("cell")})
SELECT model_id, tagname, interval_start, (cell - center) / scale AS z
FROM inputs JOIN cells USING (tagname) JOIN scaling USING (tagname)"""
