"""DuckDB reference queries for the ``files`` jobs."""

from tagstream.plans.sql_parts import FILE_CTES, next_minute

XML_TAG_ELEMENTS = f"WITH {FILE_CTES} SELECT file_name, tagno, tagdata FROM elements"

XML_INGEST_TO_ARCHIVE = f"""
WITH {FILE_CTES}
SELECT tagno, tagname, timestamp1, value, confidence, batch_time::VARCHAR AS processed_timestamp,
    year(batch_time)::INT AS year, month(batch_time)::INT AS month,
    day(batch_time)::INT AS day, hour(batch_time)::INT AS hour
FROM named"""

XML_BULK_READINGS = (
    f"WITH {FILE_CTES} SELECT tagno, timestamp1, value, confidence FROM landed"
)

LANDING_FILE_AUDIT = rf"""
WITH {FILE_CTES},
parsed AS (SELECT file_name, count(*) AS sound, sum(len(tagdata)) AS n FROM elements GROUP BY 1)
SELECT file_name, strlen(content) AS size_bytes,
    len(regexp_extract_all(content, '\r\n|\r|\n|[^\r\n]$')) AS line_count,
    len(regexp_extract_all(content, '<tag[ \t\r\n/>]')) AS tag_starts,
    coalesce(sound, 0) AS sound_elements, coalesce(n, 0)::BIGINT AS readings,
    CASE WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
        WHEN tag_starts = 0 THEN 'no_tags'
        WHEN sound_elements < tag_starts THEN 'damaged'
        ELSE 'ok' END AS status
FROM files LEFT JOIN parsed USING (file_name)"""

RESENT_FILES = """
SELECT file_name, first(file_name) OVER earliest AS original_file,
    (epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER earliest)) // 1000000 AS delay_seconds,
    count(*) OVER (PARTITION BY content) AS copies
FROM tag_files WHERE content <> ''
WINDOW earliest AS (PARTITION BY content ORDER BY arrived_at, file_name)
QUALIFY file_name <> original_file"""

KEYWORD_LINE_GROUPS = r"""
WITH split AS (
    SELECT file_name, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM tag_files),
lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
SELECT word, file_name, count(*) AS matching_lines, min(number) AS first_line
FROM lines JOIN (VALUES ('1'), ('5'), ('10')) AS words(word) ON contains(line, word)
GROUP BY ALL"""

UNMAPPED_TAG_REPORT = f"""
WITH {FILE_CTES}
SELECT tagno, count(*) AS readings, count(DISTINCT file_name) AS files,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM landed ANTI JOIN tag_mapping ON tagno = tagid GROUP BY tagno"""

RECOVERED_UNMAPPED_READINGS = f"""
WITH {FILE_CTES},
present AS (
    FROM mapping_edits
    QUALIFY row_number() OVER (PARTITION BY tagid ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT tagno, tagname, timestamp1, value, confidence, landed.batch_time AS dropped_at,
    {next_minute("edited_at")} AS batch_time
FROM landed JOIN present ON tagno = tagid
WHERE tagname IS NOT NULL AND NOT coalesce(
    (SELECT earlier.tagname IS NOT NULL FROM mapping_edits AS earlier
     WHERE earlier.tagid = tagno AND earlier.edited_at <= landed.batch_time
     ORDER BY earlier.edited_at DESC, earlier.edit_id DESC LIMIT 1),
    EXISTS (FROM tag_mapping AS original WHERE original.tagid = tagno))"""

LISTED_TAG_INGEST = f"""
WITH {FILE_CTES}
SELECT tagno, tagname, timestamp1, value, confidence, batch_time
FROM named WHERE tagname IN (SELECT tagname FROM model_tags)"""

ARCHIVE_MERGE_NEW_READINGS = f"""
WITH {FILE_CTES}
SELECT first(tagno ORDER BY batch_time, tagno) AS tagno, tagname, timestamp1, value, confidence,
    min(batch_time)::VARCHAR AS processed_timestamp
FROM named ANTI JOIN tag_archive AS held
    ON (named.tagname, named.timestamp1, named.value, named.confidence)
    IS NOT DISTINCT FROM (held.tagname, held.timestamp1, held.value, held.confidence)
GROUP BY tagname, timestamp1, value, confidence"""
