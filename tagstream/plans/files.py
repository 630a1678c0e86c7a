"""Batch jobs that parse, validate and load XML landing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagstream.functions.clock import next_batch_time
from tagstream.functions.parsing import to_processed_at
from tagstream.operators.file_checks import (
    audit_files,
    count_matches,
    find_duplicate_files,
    matching_lines,
)
from tagstream.operators.maintenance import append_new_readings
from tagstream.operators.mapping import (
    attach_names,
    filter_listed_tags,
    recover_unmapped,
    summarize_unmapped_tags,
)
from tagstream.schemas import DATA_COLUMNS, READING_KEY
from tagstream.sources.archive import Archive, to_archive_rows
from tagstream.sources.landing import write_landing_files, read_fragments
from tagstream.sources.tables import PlantTables
from tagstream.sources.tag_xml import (
    split_into_fragments,
    parse_file_readings,
    flatten,
    parse_fragments,
    scan_fragments,
    sound_elements,
    write_export,
)
from tagstream.sources.workspace import materialize, new_scratch_path


def _stage_and_read_fragments(plant: PlantTables) -> DataFrame:
    """Stage the stored files in a landing directory and read their XML fragments."""
    landing_dir = new_scratch_path(plant.spark, "landing")
    write_landing_files(plant.files, landing_dir)
    return read_fragments(plant.spark, landing_dir)


def _with_names_and_batch_time(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    return attach_names(readings, mapping).withColumn(
        "batch_time", next_batch_time("arrived_at")
    )


def xml_tag_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid tag element as a nested row with its file name, even if it has no data."""
    elements = sound_elements(_stage_and_read_fragments(PlantTables(spark, data_dir)))
    return elements.select("file_name", "tagno", "tagdata")


def xml_ingest_to_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Parse the landing files, join tag names and append the readings to the hourly archive."""
    plant = PlantTables(spark, data_dir)
    archive = Archive(spark, archive_dir or new_scratch_path(spark, "archive"))
    readings = flatten(parse_fragments(_stage_and_read_fragments(plant)))
    archive.append(to_archive_rows(_with_names_and_batch_time(readings, plant.mapping)))
    return archive.read()


def xml_bulk_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all valid elements to a single file and read it back in parallel splits."""
    elements = sound_elements(split_into_fragments(PlantTables(spark, data_dir).files))
    path = write_export(elements, new_scratch_path(spark, "export"), "export.xml")
    return flatten(parse_fragments(scan_fragments(spark, path).drop("source")))


def landing_file_audit(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Audit every file before ingestion and copy malformed files to the quarantine directory."""
    files = PlantTables(spark, data_dir).files
    audit = materialize(audit_files(files))
    malformed = files.join(
        audit.filter(col("status") == "damaged"), "file_name", "semi"
    )
    malformed.write.mode("append").parquet(
        quarantine_dir or new_scratch_path(spark, "quarantine")
    )
    return audit


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were delivered more than once."""
    return find_duplicate_files(PlantTables(spark, data_dir).files)


def keyword_line_groups(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("1", "5", "10"),
    output_dir: str | None = None,
) -> DataFrame:
    """Write raw lines that contain a keyword, partitioned by keyword, and count them per file."""
    matches = matching_lines(PlantTables(spark, data_dir).files, words)
    output_dir = output_dir or new_scratch_path(spark, "keyword_lines")
    matches.write.partitionBy("word").parquet(output_dir)
    return count_matches(spark.read.schema(matches.schema).parquet(output_dir))


def unmapped_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tag IDs missing from the mapping, whose readings would be dropped at ingestion."""
    plant = PlantTables(spark, data_dir)
    return summarize_unmapped_tags(
        parse_fragments(split_into_fragments(plant.files)), plant.mapping
    )


def recovered_unmapped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings dropped as unmapped, using the tag name from a later mapping edit.

    ``batch_time`` comes from the edit, so they can be appended without changing earlier snapshots.
    """
    plant = PlantTables(spark, data_dir)
    elements = sound_elements(split_into_fragments(plant.files))
    with_batch_time = elements.select(
        "tagno", "tagdata", next_batch_time("arrived_at").alias("batch_time")
    )
    recovered = flatten(recover_unmapped(with_batch_time, plant.mapping, plant.edits))
    return recovered.select("tagno", *READING_KEY, "dropped_at", "batch_time")


def listed_tag_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only the readings of tags used by at least one model."""
    plant = PlantTables(spark, data_dir)
    readings = _with_names_and_batch_time(
        parse_file_readings(plant.files),
        filter_listed_tags(plant.mapping, plant.model_tags),
    )
    archive = Archive.in_scratch(spark)
    archive.append(to_archive_rows(readings))
    return archive.read().select(
        "tagno", *READING_KEY, to_processed_at().alias("batch_time")
    )


def archive_merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files into a copy of the archive, skipping duplicates, and return the new rows."""
    plant = PlantTables(spark, data_dir).fitted()
    archive = Archive.copy_of(plant.archive)
    inserted = append_new_readings(
        archive,
        _with_names_and_batch_time(parse_file_readings(plant.files), plant.mapping),
    )
    return inserted.select(*DATA_COLUMNS)
