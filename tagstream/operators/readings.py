"""Shared transformations for deduplicating, parsing and filtering archive readings.

Deduplication aggregates on the full reading key, so a hot tag is distributed across all tasks and
partial aggregation reduces heavily duplicated readings before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, unix_seconds, xxhash64

from tagstream.functions.parsing import (
    to_device_time,
    to_number,
    to_processed_at,
    with_columns_evaluated_once,
)
from tagstream.schemas import DATA_COLUMNS, READING_KEY


def deduplicate_readings(archive: DataFrame) -> DataFrame:
    """Return the distinct readings, keeping only the ``READING_KEY`` columns."""
    return archive.select(*READING_KEY).distinct()


def deduplicate_keep_earliest(archive: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate readings within ``group_cols``, keeping the earliest ``processed_at``."""
    earliest = F.min(to_processed_at()).alias("processed_at")
    return archive.groupBy(*group_cols, *READING_KEY).agg(earliest)


def reading_hash() -> Column:
    """Return a 64-bit hash of the reading key. Null flags are included as xxhash64 skips nulls."""
    return xxhash64(*READING_KEY, *(isnull(name) for name in READING_KEY))


def deduplicate_with_counts(archive: DataFrame, *group_cols: str) -> DataFrame:
    """Keep each reading's earliest row within ``group_cols``, with its row count as ``copies``."""
    earliest = F.min(
        struct(to_processed_at().alias("at"), "processed_timestamp", "tagno")
    )
    # Spark uses sort aggregation for strings. Key-sorted rows compress well in shuffle and storage.
    return (
        archive.groupBy(*group_cols, *READING_KEY)
        .agg(earliest.alias("earliest"), count("*").alias("copies"))
        .select("*", "earliest.tagno", "earliest.processed_timestamp")
        .select(*DATA_COLUMNS, *group_cols, "copies")
    )


def named(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``tagname``."""
    return df.filter(col("tagname").isNotNull())


def filter_numeric_values(df: DataFrame) -> DataFrame:
    """Keep rows with a tag name and a numeric value, parsed into ``value_number``."""
    parsed = with_columns_evaluated_once(named(df), value_number=to_number())
    return parsed.filter(col("value_number").isNotNull())


def filter_valid_device_times(df: DataFrame) -> DataFrame:
    """Keep rows with a tag name and a valid device timestamp, parsed into ``device_time``."""
    parsed = with_columns_evaluated_once(named(df), device_time=to_device_time())
    return parsed.filter(col("device_time").isNotNull())


def get_valid_measurements(archive: DataFrame) -> DataFrame:
    """Return deduplicated readings with a tag name, a numeric value and a valid device time."""
    return filter_valid_device_times(
        filter_numeric_values(deduplicate_readings(archive))
    )


def get_distinct_observations(archive: DataFrame) -> DataFrame:
    """Return ``tagname``, device ``second`` and ``value_number``, deduplicated after parsing."""
    second = unix_seconds("device_time").alias("second")
    return (
        filter_valid_device_times(filter_numeric_values(archive))
        .select("tagname", second, "value_number")
        .distinct()
    )
