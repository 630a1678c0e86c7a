"""Common table expressions for the DuckDB queries in the ``*_sql`` modules.

The queries favor readability over speed and share no logic with the Spark jobs. DuckDB has no XML
parser, so files are parsed with regular expressions that cover the formats the gateways send.
"""

from tagstream.functions.names import column_name
from tagstream.sources.tables import WANTED_TAGS

WANTED_TAGS_SQL = ", ".join(f"'{tag}'" for tag in WANTED_TAGS)


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, yielding null if invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) + 0 END"""


def next_minute(timestamp: str) -> str:
    """Return SQL that rounds a timestamp up to the minute, leaving whole minutes unchanged."""
    return f"date_trunc('minute', {timestamp} + INTERVAL 59999999 MICROSECONDS)"


def varies(column: str) -> str:
    """Return a SQL aggregate that checks whether a column varies beyond a relative tolerance."""
    return f"max({column}) - min({column}) > 1e-9 * max(abs({column}))"


_TYPED_COLUMNS = f"""
    {number("value")} AS number,
    CASE WHEN regexp_full_match(
        timestamp1, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} [0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?')
    THEN try_strptime(timestamp1, '%m/%d/%Y %H:%M:%S') END AS device_time"""

# `typed` parses the archive rows, `readings` deduplicates them and `measured` keeps the valid ones.
ARCHIVE_CTES = f"""
typed AS (
    SELECT *, processed_timestamp::TIMESTAMP AS processed_at,
        make_timestamp(year, month, day, hour, 0, 0) AS hour_start, {_TYPED_COLUMNS}
    FROM tag_archive),
latest AS (SELECT max(processed_at) AS t FROM typed),
batches AS (SELECT DISTINCT processed_at AS t FROM typed),
readings AS (
    SELECT tagname, timestamp1, value, confidence, number, device_time,
        min(processed_at) AS processed_at
    FROM typed GROUP BY ALL),
numbers AS (SELECT * FROM readings WHERE tagname IS NOT NULL AND number IS NOT NULL),
measured AS (SELECT * FROM numbers WHERE device_time IS NOT NULL),
observed AS (SELECT DISTINCT tagname, device_time, number FROM measured)"""


def _decode_xml_text(expr: str) -> str:
    decoded = f"regexp_replace({expr}, '\\r\\n?', chr(10), 'g')"
    for entity, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "''",
        "amp": "&",
    }.items():
        decoded = f"replace({decoded}, '&{entity};', '{character}')"
    return f"CASE WHEN starts_with({expr}, '<![CDATA[') THEN ({expr})[10:-4] ELSE {decoded} END"


def _extract_attribute(xml: str, name: str) -> str:
    pattern = f"""^<[^>]*\\s{name}=("[^"]*"|''[^'']*'')"""
    return _decode_xml_text(f"regexp_extract_all({xml}, '{pattern}', 1)[1][2:-2]")


def _extract_child_text(xml: str, name: str) -> str:
    expanded_xml = f"replace({xml}, '<{name}/>', '<{name}></{name}>')"
    return _decode_xml_text(
        f"regexp_extract_all({expanded_xml}, '(?s)<{name}>(.*?)</{name}>', 1)[1]"
    )


_TEXT_PATTERN = r"([^<&]|&(lt|gt|amp|quot|apos);|<!\[CDATA\[[^\]]*\]\]>)*"
_LEAF_PATTERN = "|".join(
    f"<{name}/>|<{name}>{_TEXT_PATTERN}</{name}>"
    for name in ("value", "confidence", "note")
)
_TAGDATA_PATTERN = rf"<tagdata[^<>]*/>|<tagdata[^<>]*>(\s|{_LEAF_PATTERN})*</tagdata>"
_WELL_FORMED_TAG_PATTERN = rf"<tag[^<>]*/>|<tag[^<>]*>(\s|{_TAGDATA_PATTERN})*</tag>"

# `elements` holds the well-formed XML elements, `landed` their readings, `named` the mapped readings.
FILE_CTES = rf"""
files AS (SELECT *, {next_minute("arrived_at")} AS batch_time FROM tag_files),
element_texts AS (
    SELECT * EXCLUDE (content), unnest(
        regexp_extract_all(content, '(?s)<tag(\s[^<>]*)?/>|<tag(\s[^<>]*)?>.*?</tag>')) AS xml
    FROM files),
elements AS (
    SELECT * EXCLUDE (xml), {_extract_attribute("xml", "tagno")} AS tagno,
        [{{'timestamp1': {_extract_attribute("data", "timestamp")},
           'value': {_extract_child_text("data", "value")},
           'confidence': {_extract_child_text("data", "confidence")}}}
         FOR data IN regexp_extract_all(xml, '(?s)<tagdata[^<>]*/>|<tagdata.*?</tagdata>')]
         AS tagdata
    FROM element_texts WHERE regexp_full_match(xml, '{_WELL_FORMED_TAG_PATTERN}')),
landed AS (SELECT * EXCLUDE (tagdata), unnest(tagdata, recursive := true) FROM elements),
named AS (
    SELECT landed.*, tagname, batch_time AS processed_at, {_TYPED_COLUMNS}
    FROM landed JOIN tag_mapping ON tagno = tagid)"""


def build_average_ctes(times_table: str, source_table: str = "typed") -> str:
    """Build the ``visible`` and ``averages`` CTEs for each timestamp ``t`` in ``times_table``."""
    return f"""
hours AS (
    SELECT date_trunc('hour', processed_at) AS start, min(processed_at) AS first_row
    FROM {source_table} GROUP BY 1),
reach AS (
    SELECT t,
        date_trunc('hour', t) - to_hours(coalesce(min(age) FILTER (start IS NULL), 5) - 1) AS since
    FROM {times_table} CROSS JOIN range(5) AS ages(age)
    LEFT JOIN hours ON start = date_trunc('hour', t) - to_hours(age) AND first_row <= t
    GROUP BY t),
visible AS NOT MATERIALIZED (SELECT * FROM reach JOIN {source_table} ON processed_at BETWEEN since AND t),
windowed AS NOT MATERIALIZED (
    SELECT DISTINCT t, tagname, timestamp1, value, confidence, number, windowsec,
        number IS NOT NULL AND (windowsec = 240
            OR coalesce(device_time >= date_trunc('second', t) - to_minutes(windowsec), false))
            AS counted
    FROM visible JOIN tag_description USING (tagname) WHERE windowsec IN (1, 5, 10, 240)),
averages AS (
    SELECT t, tagname, windowsec, avg(number) AS avg, count(*) AS n
    FROM windowed WHERE counted GROUP BY ALL)"""


_PIVOT_COLUMNS = ", ".join(
    f"sum(avg) FILTER (tagname = '{tag}') AS {column_name(tag)}" for tag in WANTED_TAGS
)

WIDE_ROWS_SELECT = f"""
SELECT t AS datetimeval, {_PIVOT_COLUMNS},
    year(t)::INT AS ts_year, month(t)::INT AS ts_month, day(t)::INT AS ts_day,
    hour(t)::INT AS ts_hour, minute(t)::INT AS ts_minute, count(*) AS alltagsinperiod
FROM averages WHERE tagname IN ({WANTED_TAGS_SQL}) GROUP BY t"""
