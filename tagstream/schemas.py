"""Schemas and plant-specific constants shared by all jobs."""

# Schema of one <tag> element. Spark's XML parser prefixes attribute names with an underscore.
TAG_ELEMENT_SCHEMA = "_tagno string, tagdata array<struct<_timestamp: string, value: string, confidence: string>>"

DATA_COLUMNS = (
    "tagno",
    "tagname",
    "timestamp1",
    "value",
    "confidence",
    "processed_timestamp",
)
PARTITION_COLUMNS = ("year", "month", "day", "hour")
ARCHIVE_DATA_SCHEMA = ", ".join(f"{name} string" for name in DATA_COLUMNS)
ARCHIVE_SCHEMA = ", ".join(
    [ARCHIVE_DATA_SCHEMA, *(f"{name} int" for name in PARTITION_COLUMNS)]
)

# Plant table schemas. A mapping edit replaces all rows for its tag ID; a null name deletes the ID.
TABLE_SCHEMAS = {
    "tag_archive": ARCHIVE_SCHEMA,
    "tag_files": "file_name string, arrived_at timestamp, content string",
    "tag_mapping": "tagid string, tagname string",
    "tag_description": "tagname string, windowsec int",
    "mapping_edits": "edit_id long, tagid string, tagname string, edited_at timestamp",
    "model_tags": "model_id long, slot int, tagname string",
    "lab_samples": "sample_id long, model_id long, sampled_at timestamp, assay double",
}

# Deduplication key: matching rows are the same reading, regardless of tag ID and processing time.
READING_KEY = ("tagname", "timestamp1", "value", "confidence")

# Averaging window lengths in minutes, even though the description table's column is `windowsec`.
WINDOW_CLASSES = (1, 5, 10, 240)

# The window class that averages the entire lookback and does not require a device time.
LOOKBACK_CLASS = 240

# A snapshot reads its own hourly partition and up to this many preceding ones.
LOOKBACK_HOURS = 4
