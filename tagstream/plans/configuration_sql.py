"""DuckDB reference queries for the ``configuration`` jobs."""

from tagstream.plans.sql_parts import next_minute

DIMENSION_PROBLEMS = """
WITH problems(problem, subject, n) AS (
    SELECT 'several_names', tagid, nullif(count(DISTINCT tagname), 1)
    FROM tag_mapping GROUP BY tagid
    UNION ALL
    SELECT 'null_name', tagid, count(*) FROM tag_mapping WHERE tagname IS NULL GROUP BY tagid
    UNION ALL
    SELECT 'repeated_mapping', tagid, count(*) - count(DISTINCT [tagname])
    FROM tag_mapping GROUP BY tagid
    UNION ALL
    SELECT 'several_ids', tagname, nullif(count(DISTINCT tagid), 1)
    FROM tag_mapping GROUP BY tagname
    UNION ALL
    SELECT 'no_description', tagname, count(*)
    FROM tag_mapping ANTI JOIN tag_description USING (tagname) GROUP BY tagname
    UNION ALL
    SELECT 'no_mapping', tagname, count(*)
    FROM tag_description ANTI JOIN tag_mapping USING (tagname) GROUP BY tagname
    UNION ALL
    SELECT 'several_windows', tagname, nullif(count(DISTINCT windowsec), 1)
    FROM tag_description WHERE windowsec IN (1, 5, 10, 240) GROUP BY tagname
    UNION ALL
    SELECT 'unsupported_window', tagname, count(*)
    FROM tag_description WHERE coalesce(windowsec, 0) NOT IN (1, 5, 10, 240) GROUP BY tagname)
SELECT * FROM problems WHERE subject IS NOT NULL AND n > 0
UNION ALL
SELECT 'null_id', NULL, count(*) FROM tag_mapping WHERE tagid IS NULL HAVING count(*) > 0"""

COLUMN_NAME_COLLISIONS = """
SELECT tagname,
    translate(tagname, '.ABCDEFGHIJKLMNOPQRSTUVWXYZ', '_abcdefghijklmnopqrstuvwxyz') AS column_name,
    count(*) OVER (PARTITION BY column_name) AS names,
    count(*) OVER (PARTITION BY replace(tagname, '.', '_')) = 1 AS case_only
FROM (SELECT DISTINCT tagname FROM tag_mapping WHERE tagname IS NOT NULL)
QUALIFY names > 1"""

MAPPING_APPLY_EDITS = """
SELECT tagid, tagname, edited_at FROM mapping_edits
QUALIFY row_number() OVER (PARTITION BY tagid ORDER BY edited_at DESC, edit_id DESC) = 1
    AND tagname IS NOT NULL
UNION ALL
SELECT tagid, tagname, NULL FROM tag_mapping ANTI JOIN mapping_edits USING (tagid)"""

MAPPING_VERSIONS = f"""
WITH edits AS (SELECT *, {next_minute("edited_at")} AS since FROM mapping_edits),
versions AS (
    SELECT tagid, tagname, since AS valid_from FROM edits
    QUALIFY row_number() OVER (PARTITION BY tagid, since ORDER BY edited_at DESC, edit_id DESC) = 1
        AND tagname IS NOT NULL
    UNION ALL
    SELECT tagid, tagname, NULL FROM tag_mapping)
SELECT *, (
    SELECT min(since) FROM edits
    WHERE edits.tagid = versions.tagid AND (valid_from IS NULL OR since > valid_from)) AS valid_to
FROM versions"""

TAG_ALIAS_GROUPS = """
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT tagid, tagname FROM tag_mapping
        UNION SELECT tagid, tagname FROM mapping_edits
        UNION SELECT tagno, tagname FROM tag_archive)
    WHERE tagid IS NOT NULL AND tagname IS NOT NULL),
reached(origin, tagid) AS (
    SELECT tagid, tagid FROM links
    UNION
    SELECT origin, far.tagid
    FROM reached JOIN links AS near USING (tagid) JOIN links AS far ON near.tagname = far.tagname),
members AS (SELECT tagid, min(origin) AS group_id FROM reached GROUP BY tagid),
sizes AS (
    SELECT group_id, count(DISTINCT tagid) AS ids, count(DISTINCT tagname) AS names
    FROM members JOIN links USING (tagid) GROUP BY group_id)
SELECT tagid, group_id, ids, names FROM members JOIN sizes USING (group_id)"""
